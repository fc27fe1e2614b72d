-- The stored rows with each text value replaced by its case group's smallest spelling.
SELECT
  patient_id,
  admit_date,
  discharge_date,
  min(diagnosis) OVER (PARTITION BY lower(diagnosis)) AS diagnosis,
  min(bed_occupancy) OVER (PARTITION BY lower(bed_occupancy)) AS bed_occupancy,
  min(test) OVER (PARTITION BY lower(test)) AS test,
  min(doctor) OVER (PARTITION BY lower(doctor)) AS doctor,
  followup_date,
  feedback,
  billing_amount,
  health_insurance_amount
FROM encounters
