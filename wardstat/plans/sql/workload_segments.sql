-- Per doctor group, 2022 and 2024 patients stacked into one bar, 2022 first.
WITH g AS (
  SELECT year(admit_date)::INTEGER AS years, lower(doctor) AS k, min(doctor) AS doctor,
         count(DISTINCT patient_id) AS p,
         sum(CAST(round(feedback * 100) AS BIGINT))::HUGEINT AS n,
         (count(feedback) * 100)::HUGEINT AS d
  FROM encounters GROUP BY 1, 2
), w AS (
  SELECT years, doctor, p::BIGINT AS patients_attended,
         CAST(sign(n) * ((200 * abs(n) + d) // nullif(2 * d, 0)) AS DOUBLE) / 100 AS average_feedback
  FROM g
), r AS (SELECT * FROM w WHERE years IN (2022, 2024) AND doctor IS NOT NULL)
SELECT doctor, years, patients_attended AS value,
       coalesce(sum(patients_attended) OVER (PARTITION BY lower(doctor) ORDER BY years
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS seg_start,
       (coalesce(sum(patients_attended) OVER (PARTITION BY lower(doctor) ORDER BY years
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + patients_attended)::BIGINT AS seg_end,
       sum(patients_attended) OVER (PARTITION BY lower(doctor))::BIGINT AS bar_total
FROM r
