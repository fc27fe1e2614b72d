-- Admissions per admit month and diagnosis group (ignoring case).
SELECT strftime(admit_date, '%Y-%m') AS month, min(diagnosis) AS diagnosis,
       count(*)::BIGINT AS admissions
FROM encounters
GROUP BY 1, lower(diagnosis)
ORDER BY 1 NULLS FIRST, lower(min(diagnosis)) NULLS FIRST
