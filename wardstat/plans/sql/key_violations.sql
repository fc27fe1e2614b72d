-- Keys that block a load: repeated over all lines, already stored, or blank.
WITH k AS (
  SELECT source_file, CASE WHEN regexp_full_match(patient_id, '[+-]?[0-9]+') THEN TRY_CAST(patient_id AS BIGINT) END AS k FROM encounter_rows
), per AS (
  SELECT k, count(*) AS lines, count(DISTINCT source_file) AS files FROM k WHERE k IS NOT NULL GROUP BY k
)
SELECT k AS patient_id, 'repeated' AS kind, lines::BIGINT AS lines, files::BIGINT AS files FROM per WHERE lines >= 2
UNION ALL
SELECT k, 'stored', lines::BIGINT, files::BIGINT FROM per WHERE k IN (SELECT patient_id FROM encounters)
UNION ALL
SELECT NULL::BIGINT, 'blank', count(*)::BIGINT, count(DISTINCT source_file)::BIGINT FROM k WHERE k IS NULL HAVING count(*) > 0
