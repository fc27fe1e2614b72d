-- Doctors by number of top (5) ratings, with the distinct diagnoses behind them.
WITH p AS (
  SELECT lower(doctor) AS dk, lower(diagnosis) AS xk, min(doctor) AS doctor,
         min(diagnosis) AS diagnosis, count(*) AS n
  FROM encounters WHERE feedback = 5 GROUP BY 1, 2
)
SELECT min(doctor) AS doctor,
       string_agg(diagnosis, ',' ORDER BY xk) FILTER (WHERE diagnosis IS NOT NULL) AS diagnosis,
       CAST(5.0 AS FLOAT) AS feedback,
       sum(n)::BIGINT AS number_of_ratings
FROM p GROUP BY dk
ORDER BY number_of_ratings DESC, dk NULLS FIRST
