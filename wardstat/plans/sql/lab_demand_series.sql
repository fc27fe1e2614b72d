-- Yearly counts of the five named tests as long rows, known years only.
WITH y AS (
  SELECT year(admit_date)::INTEGER AS years,
         count_if(lower(test) = 'blood test')::BIGINT AS blood_test,
         count_if(lower(test) = 'mri')::BIGINT AS mri,
         count_if(lower(test) = 'ct scan')::BIGINT AS ct_scan,
         count_if(lower(test) = 'x-ray')::BIGINT AS x_ray,
         count_if(lower(test) = 'ultrasound')::BIGINT AS ultrasound
  FROM encounters WHERE admit_date IS NOT NULL GROUP BY 1
)
SELECT years, 'Blood test' AS series, blood_test AS value FROM y
UNION ALL SELECT years, 'MRI', mri FROM y
UNION ALL SELECT years, 'CT Scan', ct_scan FROM y
UNION ALL SELECT years, 'X Ray', x_ray FROM y
UNION ALL SELECT years, 'Ultrasound', ultrasound FROM y
