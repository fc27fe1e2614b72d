-- Occupied beds per bed type group and day, each stay covering its admit through discharge
-- days; every day from the group's first admission to its last discharge is listed.
WITH s AS (
  SELECT lower(bed_occupancy) AS k, bed_occupancy, admit_date, discharge_date
  FROM encounters
  WHERE admit_date IS NOT NULL AND discharge_date IS NOT NULL AND discharge_date >= admit_date
), cal AS (
  SELECT k, min(bed_occupancy) AS bed_occupancy,
         unnest(generate_series(min(admit_date), max(discharge_date), INTERVAL 1 DAY))::DATE AS day
  FROM s GROUP BY k
), occ AS (
  SELECT k, unnest(generate_series(admit_date, discharge_date, INTERVAL 1 DAY))::DATE AS day FROM s
)
SELECT cal.day, cal.bed_occupancy, count(occ.day)::BIGINT AS occupied_beds
FROM cal LEFT JOIN occ ON cal.k IS NOT DISTINCT FROM occ.k AND cal.day = occ.day
GROUP BY cal.k, cal.day, cal.bed_occupancy
ORDER BY lower(cal.bed_occupancy) NULLS FIRST, cal.day
