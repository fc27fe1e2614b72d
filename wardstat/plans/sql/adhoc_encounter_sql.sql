-- The default ad hoc query: admissions per admit month.
SELECT strftime(admit_date, '%Y-%m') AS month,
       count(*)::BIGINT AS monthly_patient_admissions
FROM encounters
GROUP BY 1
ORDER BY 1 NULLS FIRST
