-- Billed and insured totals per diagnosis group as long rows.
WITH g AS (
  SELECT min(diagnosis) AS diagnosis, sum(billing_amount)::BIGINT AS bill,
         sum(health_insurance_amount)::BIGINT AS ins
  FROM encounters GROUP BY lower(diagnosis)
)
SELECT diagnosis, 'Billed Amount' AS series, bill AS value FROM g
UNION ALL
SELECT diagnosis, 'Insured Amount' AS series, ins AS value FROM g
