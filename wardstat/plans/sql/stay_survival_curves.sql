WITH known AS (
    SELECT lower(diagnosis) AS k, diagnosis, discharge_date IS NOT NULL AND discharge_date <= DATE '2024-12-31' AS gone,
           date_diff('day', admit_date, CASE WHEN discharge_date <= DATE '2024-12-31' THEN discharge_date ELSE DATE '2024-12-31' END) AS days
    FROM encounters
    WHERE admit_date <= DATE '2024-12-31' AND (discharge_date IS NULL OR discharge_date >= admit_date)
), lengths AS (
    SELECT k, days, count(*) AS n, count(*) FILTER (gone) AS discharged FROM known GROUP BY k, days
), base AS (
    SELECT k, days, discharged, sum(n) OVER (PARTITION BY k ORDER BY days DESC) AS in_hospital FROM lengths
)
SELECT (SELECT min(diagnosis) FROM known WHERE known.k IS NOT DISTINCT FROM base.k) AS diagnosis,
       CAST(days AS INTEGER) AS days, CAST(in_hospital AS BIGINT) AS in_hospital, discharged,
       product(1 - discharged / in_hospital) OVER (PARTITION BY k ORDER BY days) AS share_staying
FROM base
WHERE discharged > 0
