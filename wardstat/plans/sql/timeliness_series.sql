-- Early and late follow-up percentages per diagnosis group as long rows.
WITH b AS (
  SELECT diagnosis, date_diff('day', discharge_date, followup_date) AS dl
  FROM encounters WHERE followup_date IS NOT NULL AND discharge_date IS NOT NULL
), g AS (
  SELECT min(diagnosis) AS diagnosis, count(*)::HUGEINT AS n,
         count_if(dl > 30)::HUGEINT AS late, count_if(dl < 30)::HUGEINT AS early
  FROM b GROUP BY lower(diagnosis)
)
SELECT diagnosis, 'Early' AS series,
       CAST(sign(early) * ((20000 * abs(early) + n) // nullif(2 * n, 0)) AS DOUBLE) / 100 AS value FROM g
UNION ALL
SELECT diagnosis, 'Late' AS series,
       CAST(sign(late) * ((20000 * abs(late) + n) // nullif(2 * n, 0)) AS DOUBLE) / 100 AS value FROM g
