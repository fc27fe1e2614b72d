-- Follow-up delay per diagnosis group; early is under 30 days, late over 30.
WITH b AS (
  SELECT diagnosis, date_diff('day', discharge_date, followup_date) AS dl
  FROM encounters WHERE followup_date IS NOT NULL AND discharge_date IS NOT NULL
), g AS (
  SELECT lower(diagnosis) AS k, min(diagnosis) AS diagnosis, sum(dl)::HUGEINT AS s,
         count(*)::HUGEINT AS n, count_if(dl > 30)::HUGEINT AS late, count_if(dl < 30)::HUGEINT AS early
  FROM b GROUP BY 1
)
SELECT diagnosis,
       CAST(sign(s) * ((200 * abs(s) + n) // nullif(2 * n, 0)) AS DOUBLE) / 100 AS avg_followup_delay,
       n::BIGINT AS total_followups,
       late::BIGINT AS late_followups,
       CAST(sign(early) * ((20000 * abs(early) + n) // nullif(2 * n, 0)) AS DOUBLE) / 100 AS early_followup_percentage,
       CAST(sign(late) * ((20000 * abs(late) + n) // nullif(2 * n, 0)) AS DOUBLE) / 100 AS late_followup_percentage
FROM g
ORDER BY late_followup_percentage DESC NULLS LAST, k NULLS FIRST
