-- The six stored rows with the smallest keys.
SELECT * FROM encounters ORDER BY patient_id LIMIT 6
