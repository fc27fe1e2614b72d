WITH rows_by_month AS (
    SELECT strftime(admit_date, '%Y-%m') AS month, strftime(admit_date, '%Y') AS year, lower(diagnosis) AS diagnosis,
           lower(bed_occupancy) AS bed_occupancy, lower(test) AS test, date_diff('day', admit_date, discharge_date) AS stay, feedback,
           count(*) OVER (PARTITION BY strftime(admit_date, '%Y-%m'), lower(diagnosis), lower(bed_occupancy), lower(test)) AS n
    FROM encounters
), rest AS (
    SELECT *, count(*) OVER (PARTITION BY year, diagnosis, bed_occupancy, test) AS m FROM rows_by_month WHERE n < 10
)
SELECT month AS period, diagnosis, bed_occupancy, test, CAST(stay AS INTEGER) AS stay, feedback FROM rows_by_month WHERE n >= 10
UNION ALL
SELECT year, diagnosis, bed_occupancy, test, CAST(stay AS INTEGER), feedback FROM rest WHERE m >= 10
