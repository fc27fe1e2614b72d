-- Shortest, exact mean and longest stay per doctor group.
WITH s AS (
  SELECT doctor, date_diff('day', admit_date, discharge_date) AS stay FROM encounters
), g AS (
  SELECT lower(doctor) AS k, min(doctor) AS doctor, count(*) AS rows, min(stay) AS mn,
         sum(stay)::HUGEINT AS n, count(stay)::HUGEINT AS d, max(stay) AS mx
  FROM s GROUP BY 1
)
SELECT doctor, rows::BIGINT AS total_patients, mn::INTEGER AS min_recovery_days,
       CAST(sign(n) * ((200 * abs(n) + d) // nullif(2 * d, 0)) AS DOUBLE) / 100 AS avg_recovery_days,
       mx::INTEGER AS max_recovery_days
FROM g
ORDER BY avg_recovery_days DESC NULLS LAST, k NULLS FIRST
