WITH cells AS (
    SELECT 'diagnosis' AS column_name, diagnosis AS text FROM encounter_rows
    UNION ALL SELECT 'bed_occupancy', bed_occupancy FROM encounter_rows
    UNION ALL SELECT 'test', test FROM encounter_rows
    UNION ALL SELECT 'doctor', doctor FROM encounter_rows
), spellings AS (
    SELECT column_name, lower(text) AS value, count(*) AS lines
    FROM cells
    WHERE text NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>',
                       'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
    GROUP BY ALL
), letters AS (
    -- Distances count bytes here, so letters beyond ASCII are replaced by capital ones.
    SELECT *, translate(value, 'áéíóúüñçèàâêîôûäößãï' || chr(769) || chr(771) || chr(776), 'ABCDEFGHIJKLMNOPQRSTUVW') AS plain FROM spellings
)
SELECT a.column_name, a.value, b.value AS likely_meant, CAST(levenshtein(a.plain, b.plain) AS INTEGER) AS distance,
       a.lines AS value_lines, b.lines AS meant_lines
FROM letters a
JOIN letters b ON a.column_name = b.column_name AND (a.lines, a.value) < (b.lines, b.value)
              AND abs(length(a.value) - length(b.value)) <= 2 AND levenshtein(a.plain, b.plain) <= 2
