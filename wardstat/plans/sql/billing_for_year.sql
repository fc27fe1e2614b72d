-- Billing of admit year 2023 per diagnosis group; axis ceiling 1.1 x the largest total of all years.
WITH g AS (
  SELECT year(admit_date)::INTEGER AS years, lower(diagnosis) AS k, min(diagnosis) AS diagnosis,
         sum(billing_amount)::HUGEINT AS n, count(billing_amount)::HUGEINT AS d, count(*) AS rows
  FROM encounters GROUP BY 1, 2
), b AS (
  SELECT years, diagnosis, n::BIGINT AS total_billing, rows::BIGINT AS number_of_visits,
         CAST(sign(n) * ((200 * abs(n) + d) // nullif(2 * d, 0)) AS DOUBLE) / 100 AS average_billing_per_visit
  FROM g
), w AS (SELECT *, CAST(max(total_billing) OVER () * 1.1 AS DOUBLE) AS axis_max FROM b)
SELECT * FROM w WHERE years = 2023
