-- Admissions by admit month and discharges by discharge month per bed type, fully joined.
WITH a AS (
  SELECT strftime(admit_date, '%Y-%m') AS month, lower(bed_occupancy) AS k,
         min(bed_occupancy) AS bed, count(*) AS n
  FROM encounters GROUP BY 1, 2
), d AS (
  SELECT strftime(discharge_date, '%Y-%m') AS month, lower(bed_occupancy) AS k,
         min(bed_occupancy) AS bed, count(*) AS n
  FROM encounters GROUP BY 1, 2
)
SELECT coalesce(a.month, d.month) AS month,
       coalesce(a.bed, d.bed) AS bed_occupancy,
       coalesce(a.n, 0)::BIGINT AS total_monthly_admissions,
       coalesce(d.n, 0)::BIGINT AS total_monthly_discharges
FROM a FULL JOIN d ON a.month = d.month AND a.k = d.k
ORDER BY 1 NULLS FIRST, lower(coalesce(a.bed, d.bed)) NULLS FIRST
