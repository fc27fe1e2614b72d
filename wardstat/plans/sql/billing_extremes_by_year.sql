-- Per admit year, the diagnosis groups billed most and least in total, ties kept.
WITH g AS (
  SELECT year(admit_date)::INTEGER AS years, lower(diagnosis) AS k, min(diagnosis) AS diagnosis,
         sum(billing_amount)::HUGEINT AS n, count(billing_amount)::HUGEINT AS d, count(*) AS rows
  FROM encounters GROUP BY 1, 2
), b AS (
  SELECT years, diagnosis, n::BIGINT AS total_billing, rows::BIGINT AS number_of_visits,
         CAST(sign(n) * ((200 * abs(n) + d) // nullif(2 * d, 0)) AS DOUBLE) / 100 AS average_billing_per_visit
  FROM g
), c AS (
  SELECT years, diagnosis, total_billing,
         max(total_billing) OVER (PARTITION BY years) AS hi, min(total_billing) OVER (PARTITION BY years) AS lo
  FROM b WHERE years IS NOT NULL AND diagnosis IS NOT NULL AND total_billing IS NOT NULL
)
SELECT years, 'highest' AS extreme, diagnosis, total_billing FROM c WHERE total_billing = hi
UNION ALL
SELECT years, 'lowest' AS extreme, diagnosis, total_billing FROM c WHERE total_billing = lo
