-- Lines breaking a type, length or key rule, with all their problem codes.
WITH f AS (
  SELECT source_file, patient_id, CASE WHEN regexp_full_match(patient_id, '[+-]?[0-9]+') THEN TRY_CAST(patient_id AS BIGINT) END AS k,
         ((NOT (admit_date IS NULL OR admit_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND (CASE WHEN regexp_full_match(admit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(admit_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(admit_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(admit_date, '%m/%d/%Y') AS DATE) END) IS NULL) OR (NOT (discharge_date IS NULL OR discharge_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND (CASE WHEN regexp_full_match(discharge_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(discharge_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(discharge_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(discharge_date, '%m/%d/%Y') AS DATE) END) IS NULL)) AS bad_date,
         ((NOT (billing_amount IS NULL OR billing_amount IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND (CASE WHEN round(CASE WHEN regexp_full_match(billing_amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(billing_amount AS DECIMAL(38,10)) END) BETWEEN -2147483648 AND 2147483647 THEN CAST(round(CASE WHEN regexp_full_match(billing_amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(billing_amount AS DECIMAL(38,10)) END) AS INTEGER) END) IS NULL) OR (NOT (health_insurance_amount IS NULL OR health_insurance_amount IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND (CASE WHEN round(CASE WHEN regexp_full_match(health_insurance_amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(health_insurance_amount AS DECIMAL(38,10)) END) BETWEEN -2147483648 AND 2147483647 THEN CAST(round(CASE WHEN regexp_full_match(health_insurance_amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(health_insurance_amount AS DECIMAL(38,10)) END) AS INTEGER) END) IS NULL) OR (NOT (feedback IS NULL OR feedback IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND (CASE WHEN regexp_full_match(feedback, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(feedback AS DECIMAL(38,10)) END) IS NULL)) AS bad_number,
         (coalesce(length(CASE WHEN NOT (bed_occupancy IS NULL OR bed_occupancy IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN bed_occupancy END) > 20, false) OR coalesce(length(CASE WHEN NOT (diagnosis IS NULL OR diagnosis IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN diagnosis END) > 50, false) OR coalesce(length(CASE WHEN NOT (test IS NULL OR test IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN test END) > 50, false) OR coalesce(length(CASE WHEN NOT (doctor IS NULL OR doctor IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN doctor END) > 50, false)) AS too_long
  FROM encounter_rows
), r AS (
  SELECT *, CASE WHEN k IS NOT NULL THEN count(*) OVER (PARTITION BY source_file, k) END AS n,
         k IN (SELECT patient_id FROM encounters) AS stored
  FROM f
), p AS (
  SELECT source_file, patient_id,
         list_sort(list_filter([CASE WHEN bad_date THEN 'bad_date' END, CASE WHEN bad_number THEN 'bad_number' END,
                                CASE WHEN too_long THEN 'too_long' END, CASE WHEN k IS NULL THEN 'blank_key' END,
                                CASE WHEN n > 1 THEN 'repeated_key' END, CASE WHEN coalesce(stored, false) THEN 'stored_key' END],
                               lambda x: x IS NOT NULL)) AS problems
  FROM r
)
SELECT * FROM p WHERE len(problems) > 0
