-- Per known month: admissions, discharges, exact mean stay and billing of that month's admissions.
WITH a AS (
  SELECT strftime(admit_date, '%Y-%m') AS month, count(*) AS adm,
         sum(date_diff('day', admit_date, discharge_date))::HUGEINT AS sn,
         count(date_diff('day', admit_date, discharge_date))::HUGEINT AS sd,
         sum(billing_amount)::BIGINT AS bill
  FROM encounters WHERE admit_date IS NOT NULL GROUP BY 1
), d AS (
  SELECT strftime(discharge_date, '%Y-%m') AS month, count(*) AS dis
  FROM encounters WHERE discharge_date IS NOT NULL GROUP BY 1
)
SELECT coalesce(a.month, d.month) AS month, coalesce(adm, 0)::BIGINT AS admissions,
       coalesce(dis, 0)::BIGINT AS discharges,
       CAST(sign(sn) * ((200 * abs(sn) + sd) // nullif(2 * sd, 0)) AS DOUBLE) / 100 AS avg_stay,
       bill AS total_billing
FROM a FULL JOIN d ON a.month = d.month
ORDER BY 1
