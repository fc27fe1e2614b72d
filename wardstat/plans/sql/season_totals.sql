-- Admissions per season over all years and overall, with exact shares of all rows.
WITH g AS (
  SELECT CASE WHEN month(admit_date) IN (12, 1, 2) THEN 'Winter'
              WHEN month(admit_date) IN (3, 4, 5) THEN 'Summer'
              WHEN month(admit_date) IN (6, 7, 8) THEN 'Monsoon'
              WHEN month(admit_date) IN (9, 10, 11) THEN 'Autumn' END AS season,
         count(*)::HUGEINT AS n
  FROM encounters GROUP BY 1
), t AS (SELECT count(*)::HUGEINT AS tot FROM encounters)
SELECT 'season' AS level, season, n::BIGINT AS admissions,
       CAST((20000 * n + (SELECT tot FROM t)) // nullif(2 * (SELECT tot FROM t), 0) AS DOUBLE) / 100 AS share_percentage
FROM g
UNION ALL
SELECT 'all', NULL, tot::BIGINT, CAST((20000 * tot + tot) // nullif(2 * tot, 0) AS DOUBLE) / 100 FROM t
