-- Five diagnosis groups (ignoring case) with the most non-null rows.
WITH g AS (
  SELECT lower(diagnosis) AS k, min(diagnosis) AS diagnosis, count(diagnosis)::BIGINT AS diagnosis_count
  FROM encounters GROUP BY 1
)
SELECT diagnosis, diagnosis_count FROM g
ORDER BY diagnosis_count DESC, k NULLS FIRST
LIMIT 5
