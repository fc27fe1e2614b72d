WITH stays AS (
    SELECT lower(doctor) AS k, doctor, date_diff('day', admit_date, discharge_date) AS stay,
           avg(date_diff('day', admit_date, discharge_date)) OVER (PARTITION BY lower(diagnosis), lower(bed_occupancy)) AS expected
    FROM encounters
    WHERE admit_date IS NOT NULL AND discharge_date IS NOT NULL
)
SELECT min(doctor) AS doctor, count(*) AS patients, avg(stay) AS avg_stay, avg(expected) AS expected_stay,
       avg(stay) / nullif(avg(expected), 0) AS stay_ratio
FROM stays
GROUP BY k
