-- Per field, lines holding a value once NULL tokens count as missing.
SELECT 'patient_id' AS column_name, count_if(NOT (patient_id IS NULL OR patient_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled, count(*)::BIGINT AS total_lines FROM encounter_rows
UNION ALL
SELECT 'admit_date' AS column_name, count_if(NOT (admit_date IS NULL OR admit_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled, count(*)::BIGINT AS total_lines FROM encounter_rows
UNION ALL
SELECT 'discharge_date' AS column_name, count_if(NOT (discharge_date IS NULL OR discharge_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled, count(*)::BIGINT AS total_lines FROM encounter_rows
UNION ALL
SELECT 'diagnosis' AS column_name, count_if(NOT (diagnosis IS NULL OR diagnosis IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled, count(*)::BIGINT AS total_lines FROM encounter_rows
UNION ALL
SELECT 'bed_occupancy' AS column_name, count_if(NOT (bed_occupancy IS NULL OR bed_occupancy IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled, count(*)::BIGINT AS total_lines FROM encounter_rows
UNION ALL
SELECT 'test' AS column_name, count_if(NOT (test IS NULL OR test IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled, count(*)::BIGINT AS total_lines FROM encounter_rows
UNION ALL
SELECT 'doctor' AS column_name, count_if(NOT (doctor IS NULL OR doctor IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled, count(*)::BIGINT AS total_lines FROM encounter_rows
UNION ALL
SELECT 'followup_date' AS column_name, count_if(NOT (followup_date IS NULL OR followup_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled, count(*)::BIGINT AS total_lines FROM encounter_rows
UNION ALL
SELECT 'feedback' AS column_name, count_if(NOT (feedback IS NULL OR feedback IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled, count(*)::BIGINT AS total_lines FROM encounter_rows
UNION ALL
SELECT 'billing_amount' AS column_name, count_if(NOT (billing_amount IS NULL OR billing_amount IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled, count(*)::BIGINT AS total_lines FROM encounter_rows
UNION ALL
SELECT 'health_insurance_amount' AS column_name, count_if(NOT (health_insurance_amount IS NULL OR health_insurance_amount IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))::BIGINT AS filled, count(*)::BIGINT AS total_lines FROM encounter_rows
