-- Named tests (ignoring case) per admit year, with all rows of the year.
SELECT year(admit_date)::INTEGER AS years,
       count_if(lower(test) = 'blood test')::BIGINT AS blood_test,
       count_if(lower(test) = 'mri')::BIGINT AS mri,
       count_if(lower(test) = 'ct scan')::BIGINT AS ct_scan,
       count_if(lower(test) = 'x-ray')::BIGINT AS x_ray,
       count_if(lower(test) = 'ultrasound')::BIGINT AS ultrasound,
       count(*)::BIGINT AS number_of_tests
FROM encounters
GROUP BY 1
