SELECT patient_id, diagnosis, doctor, discharge_date, CAST(discharge_date + 30 AS DATE) AS due_date
FROM encounters
WHERE discharge_date + 30 < DATE '2024-12-31'
  AND (followup_date IS NULL OR followup_date > discharge_date + 30)
