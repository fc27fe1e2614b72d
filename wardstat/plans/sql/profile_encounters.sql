-- Per stored column: its type, filled rows and all rows.
SELECT 'patient_id' AS column_name, 'bigint' AS data_type, count(patient_id)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM encounters
UNION ALL
SELECT 'admit_date' AS column_name, 'date' AS data_type, count(admit_date)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM encounters
UNION ALL
SELECT 'discharge_date' AS column_name, 'date' AS data_type, count(discharge_date)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM encounters
UNION ALL
SELECT 'diagnosis' AS column_name, 'string' AS data_type, count(diagnosis)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM encounters
UNION ALL
SELECT 'bed_occupancy' AS column_name, 'string' AS data_type, count(bed_occupancy)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM encounters
UNION ALL
SELECT 'test' AS column_name, 'string' AS data_type, count(test)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM encounters
UNION ALL
SELECT 'doctor' AS column_name, 'string' AS data_type, count(doctor)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM encounters
UNION ALL
SELECT 'followup_date' AS column_name, 'date' AS data_type, count(followup_date)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM encounters
UNION ALL
SELECT 'feedback' AS column_name, 'float' AS data_type, count(feedback)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM encounters
UNION ALL
SELECT 'billing_amount' AS column_name, 'int' AS data_type, count(billing_amount)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM encounters
UNION ALL
SELECT 'health_insurance_amount' AS column_name, 'int' AS data_type, count(health_insurance_amount)::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM encounters
