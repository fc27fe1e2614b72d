-- Header names per file and position, mapped to the canonical column names.
WITH p AS (
  SELECT source_file, unnest(generate_series(1, len(string_split(header, ',')))) AS field_position,
         string_split(header, ',') AS names
  FROM csv_files
), n AS (
  SELECT source_file, field_position::INTEGER AS field_position, names[field_position] AS header_name,
         replace(lower(trim(names[field_position], ' ')), ' ', '_') AS norm
  FROM p
)
SELECT source_file, field_position, header_name,
       CASE WHEN norm IN ('patient_id', 'admit_date', 'discharge_date', 'diagnosis', 'bed_occupancy', 'test', 'doctor', 'followup_date', 'feedback', 'billing_amount', 'health_insurance_amount') THEN norm END AS column_name
FROM n
