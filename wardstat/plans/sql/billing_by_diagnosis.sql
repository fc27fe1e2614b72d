-- Billing total and exact mean per admit year and diagnosis group.
WITH g AS (
  SELECT year(admit_date)::INTEGER AS years, lower(diagnosis) AS k, min(diagnosis) AS diagnosis,
         sum(billing_amount)::HUGEINT AS n, count(billing_amount)::HUGEINT AS d, count(*) AS rows
  FROM encounters GROUP BY 1, 2
)
SELECT years, diagnosis, n::BIGINT AS total_billing, rows::BIGINT AS number_of_visits,
       CAST(sign(n) * ((200 * abs(n) + d) // nullif(2 * d, 0)) AS DOUBLE) / 100 AS average_billing_per_visit
FROM g
ORDER BY average_billing_per_visit DESC NULLS LAST, years NULLS FIRST, k NULLS FIRST
