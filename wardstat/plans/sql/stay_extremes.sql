-- Diagnosis groups with the longest and shortest exact mean stay, ties kept.
WITH s AS (
  SELECT diagnosis, date_diff('day', admit_date, discharge_date) AS stay FROM encounters
), g AS (
  SELECT min(diagnosis) AS diagnosis, sum(stay)::HUGEINT AS n, count(stay)::HUGEINT AS d
  FROM s GROUP BY lower(diagnosis)
), r AS (
  SELECT diagnosis, CAST(sign(n) * ((200 * abs(n) + d) // nullif(2 * d, 0)) AS DOUBLE) / 100 AS avg_stay FROM g
), c AS (SELECT * FROM r WHERE diagnosis IS NOT NULL AND avg_stay IS NOT NULL)
SELECT 'highest' AS extreme, diagnosis, avg_stay FROM c WHERE avg_stay = (SELECT max(avg_stay) FROM c)
UNION ALL
SELECT 'lowest' AS extreme, diagnosis, avg_stay FROM c WHERE avg_stay = (SELECT min(avg_stay) FROM c)
