-- Stacked segments of each month's admission and discharge bars, bed types in folded-name order.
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
), known AS (SELECT * FROM f WHERE month IS NOT NULL AND bed_occupancy IS NOT NULL), long AS (
  SELECT month, 'admissions' AS measure, bed_occupancy, adm AS value FROM known
  UNION ALL
  SELECT month, 'discharges' AS measure, bed_occupancy, dis AS value FROM known
)
SELECT month, measure, bed_occupancy, value::BIGINT AS value,
       coalesce(sum(value) OVER (PARTITION BY month, measure ORDER BY lower(bed_occupancy), bed_occupancy
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS seg_start,
       (coalesce(sum(value) OVER (PARTITION BY month, measure ORDER BY lower(bed_occupancy), bed_occupancy
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + value)::BIGINT AS seg_end,
       sum(value) OVER (PARTITION BY month, measure)::BIGINT AS bar_total
FROM long
