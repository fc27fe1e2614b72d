-- Top five diagnosis groups and each one's exact share of their total.
WITH g AS (
  SELECT lower(diagnosis) AS k, min(diagnosis) AS diagnosis, count(diagnosis)::BIGINT AS diagnosis_count
  FROM encounters GROUP BY 1
), t AS (
  SELECT * FROM g ORDER BY diagnosis_count DESC, k NULLS FIRST LIMIT 5
), s AS (
  SELECT *, (100 * diagnosis_count)::HUGEINT AS n, (sum(diagnosis_count) OVER ())::HUGEINT AS d FROM t
)
SELECT diagnosis, diagnosis_count,
       CAST(sign(n) * ((200 * abs(n) + d) // nullif(2 * d, 0)) AS DOUBLE) / 100 AS share_percentage
FROM s
