-- Distinct patients and exact mean rating per admit year and doctor group.
WITH g AS (
  SELECT year(admit_date)::INTEGER AS years, lower(doctor) AS k, min(doctor) AS doctor,
         count(DISTINCT patient_id) AS p,
         sum(CAST(round(feedback * 100) AS BIGINT))::HUGEINT AS n,
         (count(feedback) * 100)::HUGEINT AS d
  FROM encounters GROUP BY 1, 2
)
SELECT years, doctor, p::BIGINT AS patients_attended,
       CAST(sign(n) * ((200 * abs(n) + d) // nullif(2 * d, 0)) AS DOUBLE) / 100 AS average_feedback
FROM g
ORDER BY years NULLS FIRST, patients_attended DESC, k NULLS FIRST
