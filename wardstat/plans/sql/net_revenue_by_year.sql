-- Net revenue (bill minus insurance) per admit year, with its exact mean to four places.
WITH g AS (
  SELECT year(admit_date)::INTEGER AS years, count(*) AS rows,
         sum(billing_amount::BIGINT - health_insurance_amount::BIGINT)::HUGEINT AS n,
         count(billing_amount::BIGINT - health_insurance_amount::BIGINT)::HUGEINT AS d
  FROM encounters GROUP BY 1
)
SELECT years, rows::BIGINT AS total_patients, n::BIGINT AS net_revenue,
       CAST(sign(n) * ((20000 * abs(n) + d) // nullif(2 * d, 0)) AS DOUBLE) / 10000 AS avg_revenue_per_patient
FROM g
ORDER BY years NULLS FIRST
