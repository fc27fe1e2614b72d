-- Rows per doctor and diagnosis group, with the diagnosis's share of the doctor's rows.
WITH g AS (
  SELECT lower(doctor) AS dk, min(doctor) AS doctor, min(diagnosis) AS diagnosis,
         count(*)::HUGEINT AS n
  FROM encounters GROUP BY lower(doctor), lower(diagnosis)
), d AS (
  SELECT dk, min(doctor) AS doctor, sum(n)::HUGEINT AS t FROM g GROUP BY dk
)
SELECT d.doctor, g.diagnosis, g.n::BIGINT AS diagnosis_rows, d.t::BIGINT AS doctor_rows,
       CAST((20000 * g.n + d.t) // (2 * d.t) AS DOUBLE) / 100 AS diagnosis_share_percentage
FROM g JOIN d ON g.dk IS NOT DISTINCT FROM d.dk
ORDER BY lower(d.doctor) NULLS FIRST, diagnosis_rows DESC, lower(g.diagnosis) NULLS FIRST
