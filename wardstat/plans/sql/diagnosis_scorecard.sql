-- Per diagnosis group: rows, exact mean and max stay, billing, coverage, follow-ups, late share.
WITH s AS (
  SELECT *, date_diff('day', admit_date, discharge_date) AS stay,
         date_diff('day', discharge_date, followup_date) AS dl
  FROM encounters
), g AS (
  SELECT min(diagnosis) AS diagnosis, count(*) AS rows, sum(stay)::HUGEINT AS sn, count(stay)::HUGEINT AS sd,
         max(stay) AS mx, sum(billing_amount)::HUGEINT AS bill, sum(health_insurance_amount)::HUGEINT AS ins,
         count(followup_date) AS fu, count(dl)::HUGEINT AS both_n, count_if(dl > 30)::HUGEINT AS late
  FROM s GROUP BY lower(diagnosis)
)
SELECT diagnosis, rows::BIGINT AS encounters,
       CAST(sign(sn) * ((200 * abs(sn) + sd) // nullif(2 * sd, 0)) AS DOUBLE) / 100 AS avg_stay,
       mx::INTEGER AS max_stay, bill::BIGINT AS total_billing,
       CAST(sign(100 * ins) * ((200 * abs(100 * ins) + bill) // nullif(2 * bill, 0)) AS DOUBLE) / 100 AS coverage_percentage,
       fu::BIGINT AS followup_present,
       CAST(sign(late) * ((20000 * abs(late) + both_n) // nullif(2 * both_n, 0)) AS DOUBLE) / 100 AS late_followup_percentage
FROM g
