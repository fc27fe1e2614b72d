-- The three dates parsed per line; date_error for bad admit or discharge text.
SELECT source_file, patient_id,
  CASE WHEN regexp_full_match(admit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(admit_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(admit_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(admit_date, '%m/%d/%Y') AS DATE) END AS admit_date,
  CASE WHEN regexp_full_match(discharge_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(discharge_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(discharge_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(discharge_date, '%m/%d/%Y') AS DATE) END AS discharge_date,
  CASE WHEN regexp_full_match(followup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(followup_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(followup_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(followup_date, '%m/%d/%Y') AS DATE) END AS followup_date,
  ((NOT (admit_date IS NULL OR admit_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND (CASE WHEN regexp_full_match(admit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(admit_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(admit_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(admit_date, '%m/%d/%Y') AS DATE) END) IS NULL) OR (NOT (discharge_date IS NULL OR discharge_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND (CASE WHEN regexp_full_match(discharge_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(discharge_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(discharge_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(discharge_date, '%m/%d/%Y') AS DATE) END) IS NULL)) AS date_error
FROM encounter_rows
