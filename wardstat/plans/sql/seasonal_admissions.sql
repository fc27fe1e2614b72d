-- Admissions per admit year and season; December is winter of its own year.
SELECT year(admit_date)::INTEGER AS years,
       CASE WHEN month(admit_date) IN (12, 1, 2) THEN 'Winter'
            WHEN month(admit_date) IN (3, 4, 5) THEN 'Summer'
            WHEN month(admit_date) IN (6, 7, 8) THEN 'Monsoon'
            WHEN month(admit_date) IN (9, 10, 11) THEN 'Autumn' END AS season,
       count(*)::BIGINT AS seasonal_admissions
FROM encounters
GROUP BY 1, 2
