WITH texts AS (
    SELECT source_file, unnest([admit_date, discharge_date, followup_date]) AS text FROM encounter_rows
), kept AS (
    SELECT source_file,
           CASE WHEN text NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>',
                                  'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN text END AS text
    FROM texts
), counts AS (
    SELECT source_file, count(text) AS dates,
           count(*) FILTER (regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(text, '%Y-%m-%d') IS NOT NULL) AS iso,
           count(*) FILTER (regexp_full_match(text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(text, '%m/%d/%Y') IS NOT NULL) AS month_first,
           count(*) FILTER (regexp_full_match(text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(text, '%d/%m/%Y') IS NOT NULL) AS day_first
    FROM kept
    GROUP BY source_file
)
SELECT source_file, dates, iso, month_first, day_first,
       CASE WHEN greatest(iso, month_first, day_first) = 0 THEN 'none'
            WHEN iso > greatest(month_first, day_first) THEN 'iso'
            WHEN month_first > greatest(iso, day_first) THEN 'month_first'
            WHEN day_first > greatest(iso, month_first) THEN 'day_first'
            ELSE 'ambiguous' END AS layout
FROM counts
