-- net_revenue_by_year plus an overall row; the overall mean is over rows.
WITH g AS (
  SELECT 'year' AS level, year(admit_date)::INTEGER AS years, count(*) AS rows,
         sum(billing_amount::BIGINT - health_insurance_amount::BIGINT)::HUGEINT AS n,
         count(billing_amount::BIGINT - health_insurance_amount::BIGINT)::HUGEINT AS d
  FROM encounters GROUP BY 2
  UNION ALL
  SELECT 'all', NULL, count(*), sum(billing_amount::BIGINT - health_insurance_amount::BIGINT)::HUGEINT,
         count(billing_amount::BIGINT - health_insurance_amount::BIGINT)::HUGEINT
  FROM encounters
)
SELECT level, years, rows::BIGINT AS total_patients, n::BIGINT AS net_revenue,
       CAST(sign(n) * ((20000 * abs(n) + d) // nullif(2 * d, 0)) AS DOUBLE) / 10000 AS avg_revenue_per_patient
FROM g
