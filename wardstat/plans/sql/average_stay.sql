-- Exact mean stay per diagnosis group.
WITH s AS (
  SELECT diagnosis, date_diff('day', admit_date, discharge_date) AS stay FROM encounters
), g AS (
  SELECT lower(diagnosis) AS k, min(diagnosis) AS diagnosis,
         sum(stay)::HUGEINT AS n, count(stay)::HUGEINT AS d
  FROM s GROUP BY 1
)
SELECT diagnosis,
       CAST(sign(n) * ((200 * abs(n) + d) // nullif(2 * d, 0)) AS DOUBLE) / 100 AS avg_stay
FROM g
