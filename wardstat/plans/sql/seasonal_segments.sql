-- Each admit year's bar stacked by season in calendar order (Winter, Summer, Monsoon, Autumn).
WITH s AS (
  SELECT year(admit_date)::INTEGER AS years,
         CASE WHEN month(admit_date) IN (12, 1, 2) THEN 'Winter'
              WHEN month(admit_date) IN (3, 4, 5) THEN 'Summer'
              WHEN month(admit_date) IN (6, 7, 8) THEN 'Monsoon'
              WHEN month(admit_date) IN (9, 10, 11) THEN 'Autumn' END AS season,
         count(*)::BIGINT AS value
  FROM encounters GROUP BY 1, 2
), r AS (
  SELECT *, list_position(['Winter', 'Summer', 'Monsoon', 'Autumn'], season) AS o
  FROM s WHERE years IS NOT NULL AND season IS NOT NULL
)
SELECT years, season, value,
       coalesce(sum(value) OVER (PARTITION BY years ORDER BY o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS seg_start,
       (coalesce(sum(value) OVER (PARTITION BY years ORDER BY o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + value)::BIGINT AS seg_end,
       sum(value) OVER (PARTITION BY years)::BIGINT AS bar_total
FROM r
