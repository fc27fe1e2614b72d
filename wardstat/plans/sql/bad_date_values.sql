-- Distinct unparseable date texts per date column, with lines and distinct files.
WITH c AS (
  SELECT source_file, 'admit_date' AS column_name, admit_date AS raw_value FROM encounter_rows
  UNION ALL SELECT source_file, 'discharge_date' AS column_name, discharge_date AS raw_value FROM encounter_rows
  UNION ALL SELECT source_file, 'followup_date' AS column_name, followup_date AS raw_value FROM encounter_rows
)
SELECT column_name, raw_value, count(*)::BIGINT AS lines, count(DISTINCT source_file)::BIGINT AS files
FROM c WHERE (NOT (raw_value IS NULL OR raw_value IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND (CASE WHEN regexp_full_match(raw_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(raw_value, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(raw_value, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(raw_value, '%m/%d/%Y') AS DATE) END) IS NULL)
GROUP BY 1, 2
