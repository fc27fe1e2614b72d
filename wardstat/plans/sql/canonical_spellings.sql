-- Per text column and lower-cased value: smallest spelling, variants and rows.
WITH c AS (
  SELECT 'diagnosis' AS column_name, diagnosis AS value FROM encounters WHERE diagnosis IS NOT NULL
  UNION ALL SELECT 'bed_occupancy' AS column_name, bed_occupancy AS value FROM encounters WHERE bed_occupancy IS NOT NULL
  UNION ALL SELECT 'test' AS column_name, test AS value FROM encounters WHERE test IS NOT NULL
  UNION ALL SELECT 'doctor' AS column_name, doctor AS value FROM encounters WHERE doctor IS NOT NULL
)
SELECT column_name, lower(value) AS folded, min(value) AS spelling, count(DISTINCT value)::BIGINT AS variants,
       count(*)::BIGINT AS row_count
FROM c GROUP BY 1, 2
