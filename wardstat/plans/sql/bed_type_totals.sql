-- Admissions per bed type group and overall, with exact shares of all rows.
WITH g AS (
  SELECT min(bed_occupancy) AS bed_occupancy, count(*)::HUGEINT AS n FROM encounters GROUP BY lower(bed_occupancy)
), t AS (SELECT count(*)::HUGEINT AS tot FROM encounters)
SELECT 'bed_type' AS level, bed_occupancy, n::BIGINT AS admissions,
       CAST((20000 * n + (SELECT tot FROM t)) // nullif(2 * (SELECT tot FROM t), 0) AS DOUBLE) / 100 AS share_percentage
FROM g
UNION ALL
SELECT 'all', NULL, tot::BIGINT, CAST((20000 * tot + tot) // nullif(2 * tot, 0) AS DOUBLE) / 100 FROM t
