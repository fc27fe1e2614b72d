-- Follow-ups per diagnosis group in delay bands around the 30-day window.
WITH b AS (
  SELECT diagnosis, date_diff('day', discharge_date, followup_date) AS dl
  FROM encounters WHERE followup_date IS NOT NULL AND discharge_date IS NOT NULL
)
SELECT min(diagnosis) AS diagnosis,
       count(*)::BIGINT AS total_followups,
       count_if(dl < 0)::BIGINT AS before_discharge,
       count_if(dl >= 0 AND dl < 30)::BIGINT AS within_window,
       count_if(dl = 30)::BIGINT AS on_window_day,
       count_if(dl > 30)::BIGINT AS after_window
FROM b GROUP BY lower(diagnosis)
ORDER BY lower(min(diagnosis)) NULLS FIRST
