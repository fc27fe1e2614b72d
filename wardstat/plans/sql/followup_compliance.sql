-- Rows with and without follow-up per diagnosis group.
SELECT min(diagnosis) AS diagnosis,
       CASE WHEN followup_date IS NOT NULL THEN 'Followup present' ELSE 'No Followup' END AS followup_status,
       count(*)::BIGINT AS patient_count
FROM encounters
GROUP BY lower(diagnosis), 2
