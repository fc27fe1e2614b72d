-- Per admit year: rows, distinct doctors ignoring case, money figures, coverage, exact mean rating.
WITH g AS (
  SELECT year(admit_date)::INTEGER AS years, count(*) AS rows, count(DISTINCT lower(doctor)) AS docs,
         sum(billing_amount)::HUGEINT AS bill, sum(health_insurance_amount)::HUGEINT AS ins,
         sum(billing_amount::BIGINT - health_insurance_amount::BIGINT)::BIGINT AS net,
         sum(CAST(round(feedback * 100) AS BIGINT))::HUGEINT AS fn, (count(feedback) * 100)::HUGEINT AS fd
  FROM encounters GROUP BY 1
)
SELECT years, rows::BIGINT AS admissions, docs::BIGINT AS doctors, bill::BIGINT AS total_billing,
       ins::BIGINT AS total_insured, net AS net_revenue,
       CAST(sign(100 * ins) * ((200 * abs(100 * ins) + bill) // nullif(2 * bill, 0)) AS DOUBLE) / 100 AS coverage_percentage,
       CAST(sign(fn) * ((200 * abs(fn) + fd) // nullif(2 * fd, 0)) AS DOUBLE) / 100 AS average_feedback
FROM g
ORDER BY years NULLS FIRST
