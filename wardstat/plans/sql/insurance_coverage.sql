-- Billed and insured totals per diagnosis group and the exact coverage percentage.
WITH g AS (
  SELECT lower(diagnosis) AS k, min(diagnosis) AS diagnosis,
         sum(billing_amount)::HUGEINT AS bill, sum(health_insurance_amount)::HUGEINT AS ins,
         count(*) AS rows
  FROM encounters GROUP BY 1
)
SELECT diagnosis, bill::BIGINT AS total_billing_amount, ins::BIGINT AS total_insurance_covered,
       rows::BIGINT AS number_of_patients,
       CAST(sign(100 * ins) * ((200 * abs(100 * ins) + bill) // nullif(2 * bill, 0)) AS DOUBLE) / 100
         AS coverage_percentage
FROM g
ORDER BY coverage_percentage DESC NULLS LAST, k NULLS FIRST
