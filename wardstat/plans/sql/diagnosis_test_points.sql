-- One point per diagnosis group and named test, with axis positions and a label.
WITH ct AS (
  SELECT min(diagnosis) AS diagnosis,
         count_if(lower(test) = 'blood test') AS blood_test,
         count_if(lower(test) = 'mri') AS mri,
         count_if(lower(test) = 'ct scan') AS ct_scan,
         count_if(lower(test) = 'x-ray') AS x_ray,
         count_if(lower(test) = 'ultrasound') AS ultrasound,
         count(*) AS total_tests
  FROM encounters GROUP BY lower(diagnosis)
), r AS (
  SELECT *, (row_number() OVER (ORDER BY total_tests DESC, lower(diagnosis) NULLS FIRST) - 1)::INTEGER AS diagnosis_m
  FROM ct
), u AS (
  SELECT diagnosis, diagnosis_m, 'BLOOD_TEST' AS tests, blood_test AS v, 0 AS p FROM r
  UNION ALL SELECT diagnosis, diagnosis_m, 'MRI', mri, 1 FROM r
  UNION ALL SELECT diagnosis, diagnosis_m, 'CT_SCAN', ct_scan, 2 FROM r
  UNION ALL SELECT diagnosis, diagnosis_m, 'X_RAY', x_ray, 3 FROM r
  UNION ALL SELECT diagnosis, diagnosis_m, 'ULTRASOUND', ultrasound, 4 FROM r
)
SELECT diagnosis, tests, v::BIGINT AS total_tests, diagnosis_m, p::INTEGER AS tests_m,
       coalesce(diagnosis, 'None') || ' | ' || tests || ' | ' || CAST(v AS VARCHAR) AS label
FROM u
