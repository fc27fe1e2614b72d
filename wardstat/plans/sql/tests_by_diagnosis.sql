-- Named tests (ignoring case) per diagnosis group, with all rows of the group.
SELECT min(diagnosis) AS diagnosis,
       count_if(lower(test) = 'blood test')::BIGINT AS blood_test,
       count_if(lower(test) = 'mri')::BIGINT AS mri,
       count_if(lower(test) = 'ct scan')::BIGINT AS ct_scan,
       count_if(lower(test) = 'x-ray')::BIGINT AS x_ray,
       count_if(lower(test) = 'ultrasound')::BIGINT AS ultrasound,
       count(*)::BIGINT AS total_tests
FROM encounters
GROUP BY lower(diagnosis)
ORDER BY total_tests DESC, lower(min(diagnosis)) NULLS FIRST
