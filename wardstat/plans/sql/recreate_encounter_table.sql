SELECT patient_id, admit_date, discharge_date, diagnosis, bed_occupancy, test, doctor, followup_date,
  feedback, billing_amount, health_insurance_amount
FROM encounters
