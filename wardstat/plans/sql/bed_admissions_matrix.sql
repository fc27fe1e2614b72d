-- Monthly bed-type counts with one column per named bed type (ignoring case), gaps as 0.
WITH a AS (
  SELECT strftime(admit_date, '%Y-%m') AS month, lower(bed_occupancy) AS k,
         min(bed_occupancy) AS bed, count(*) AS n
  FROM encounters GROUP BY 1, 2
), d AS (
  SELECT strftime(discharge_date, '%Y-%m') AS month, lower(bed_occupancy) AS k,
         min(bed_occupancy) AS bed, count(*) AS n
  FROM encounters GROUP BY 1, 2
), f AS (
  SELECT coalesce(a.month, d.month) AS month, coalesce(a.bed, d.bed) AS bed_occupancy,
         coalesce(a.n, 0) AS adm, coalesce(d.n, 0) AS dis
  FROM a FULL JOIN d ON a.month = d.month AND a.k = d.k
), known AS (SELECT * FROM f WHERE month IS NOT NULL AND bed_occupancy IS NOT NULL)
SELECT month,
       coalesce(sum(CASE WHEN lower(bed_occupancy) = 'general' THEN adm END), 0)::BIGINT AS general,
       coalesce(sum(CASE WHEN lower(bed_occupancy) = 'icu' THEN adm END), 0)::BIGINT AS icu,
       coalesce(sum(CASE WHEN lower(bed_occupancy) = 'private' THEN adm END), 0)::BIGINT AS private
FROM known GROUP BY month ORDER BY month
