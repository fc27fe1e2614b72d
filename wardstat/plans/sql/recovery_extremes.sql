-- Doctor groups whose patients stay longest and shortest on average, ties kept.
WITH s AS (
  SELECT doctor, date_diff('day', admit_date, discharge_date) AS stay FROM encounters
), g AS (
  SELECT min(doctor) AS doctor, sum(stay)::HUGEINT AS n, count(stay)::HUGEINT AS d
  FROM s GROUP BY lower(doctor)
), r AS (
  SELECT doctor, CAST(sign(n) * ((200 * abs(n) + d) // nullif(2 * d, 0)) AS DOUBLE) / 100 AS avg_recovery_days FROM g
), c AS (SELECT * FROM r WHERE doctor IS NOT NULL AND avg_recovery_days IS NOT NULL)
SELECT 'highest' AS extreme, doctor, avg_recovery_days FROM c WHERE avg_recovery_days = (SELECT max(avg_recovery_days) FROM c)
UNION ALL
SELECT 'lowest' AS extreme, doctor, avg_recovery_days FROM c WHERE avg_recovery_days = (SELECT min(avg_recovery_days) FROM c)
