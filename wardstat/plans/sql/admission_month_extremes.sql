-- Busiest and quietest known admission months, ties kept.
WITH m AS (
  SELECT strftime(admit_date, '%Y-%m') AS month, count(*)::BIGINT AS monthly_patient_admissions
  FROM encounters WHERE admit_date IS NOT NULL GROUP BY 1
)
SELECT 'highest' AS extreme, month, monthly_patient_admissions FROM m
WHERE monthly_patient_admissions = (SELECT max(monthly_patient_admissions) FROM m)
UNION ALL
SELECT 'lowest' AS extreme, month, monthly_patient_admissions FROM m
WHERE monthly_patient_admissions = (SELECT min(monthly_patient_admissions) FROM m)
