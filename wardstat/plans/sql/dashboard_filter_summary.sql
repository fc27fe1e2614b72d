SELECT strftime(admit_date, '%Y-%m') AS month,
  min(diagnosis) AS diagnosis, min(bed_occupancy) AS bed_occupancy, min(test) AS test,
  count(*) AS encounters,
  count(discharge_date - admit_date) AS stays,
  sum(discharge_date - admit_date)::BIGINT AS stay_days,
  max(discharge_date - admit_date)::INT AS max_stay,
  count(billing_amount) AS bills,
  sum(billing_amount)::BIGINT AS total_billing,
  sum(health_insurance_amount)::BIGINT AS total_insurance,
  count(billing_amount - health_insurance_amount) AS net_bills,
  sum(billing_amount::BIGINT - health_insurance_amount)::BIGINT AS net_revenue,
  count(followup_date) AS followups,
  count(followup_date - discharge_date) AS timed_followups,
  sum(followup_date - discharge_date)::BIGINT AS delay_days,
  count(*) FILTER (followup_date - discharge_date < 30) AS early_followups,
  count(*) FILTER (followup_date - discharge_date > 30) AS late_followups
FROM encounters
GROUP BY 1, lower(diagnosis), lower(bed_occupancy), lower(test)
