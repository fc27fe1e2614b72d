-- insurance_coverage per diagnosis group plus an overall row from the totals.
WITH g AS (
  SELECT 'diagnosis' AS level, min(diagnosis) AS diagnosis, sum(billing_amount)::HUGEINT AS bill,
         sum(health_insurance_amount)::HUGEINT AS ins, count(*) AS rows
  FROM encounters GROUP BY lower(diagnosis)
  UNION ALL
  SELECT 'all', NULL, sum(billing_amount)::HUGEINT, sum(health_insurance_amount)::HUGEINT, count(*)
  FROM encounters
)
SELECT level, diagnosis, bill::BIGINT AS total_billing_amount, ins::BIGINT AS total_insurance_covered,
       rows::BIGINT AS number_of_patients,
       CAST(sign(100 * ins) * ((200 * abs(100 * ins) + bill) // nullif(2 * bill, 0)) AS DOUBLE) / 100 AS coverage_percentage
FROM g
