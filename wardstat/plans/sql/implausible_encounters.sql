SELECT patient_id, problems
FROM (
  SELECT patient_id, list_filter([
    CASE WHEN discharge_date < admit_date THEN 'discharge_before_admit' END,
    CASE WHEN followup_date < discharge_date THEN 'followup_before_discharge' END,
    CASE WHEN admit_date > DATE '2025-12-31' OR discharge_date > DATE '2025-12-31' OR followup_date > DATE '2025-12-31' THEN 'future_date' END,
    CASE WHEN health_insurance_amount > billing_amount THEN 'insured_above_billed' END
  ], lambda p: p IS NOT NULL) AS problems
  FROM encounters
)
WHERE len(problems) > 0
