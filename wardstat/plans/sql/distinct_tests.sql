-- Distinct test values, case variants merged, null kept.
SELECT min(test) AS test FROM encounters GROUP BY lower(test)
