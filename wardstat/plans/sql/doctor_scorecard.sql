-- Per doctor group over all years: rows, distinct patients, top ratings, exact mean rating and stay.
WITH s AS (
  SELECT *, date_diff('day', admit_date, discharge_date) AS stay FROM encounters
), g AS (
  SELECT min(doctor) AS doctor, count(*) AS rows, count(DISTINCT patient_id) AS p,
         count_if(feedback = 5) AS five, sum(CAST(round(feedback * 100) AS BIGINT))::HUGEINT AS fn,
         (count(feedback) * 100)::HUGEINT AS fd, sum(stay)::HUGEINT AS sn, count(stay)::HUGEINT AS sd,
         max(stay) AS mx
  FROM s GROUP BY lower(doctor)
)
SELECT doctor, rows::BIGINT AS total_patients, p::BIGINT AS distinct_patients, five::BIGINT AS five_star_ratings,
       CAST(sign(fn) * ((200 * abs(fn) + fd) // nullif(2 * fd, 0)) AS DOUBLE) / 100 AS average_feedback,
       CAST(sign(sn) * ((200 * abs(sn) + sd) // nullif(2 * sd, 0)) AS DOUBLE) / 100 AS avg_recovery_days,
       mx::INTEGER AS max_recovery_days
FROM g
