-- Rows per test group (ignoring case).
SELECT min(test) AS test, count(*)::BIGINT AS test_count
FROM encounters GROUP BY lower(test)
ORDER BY test_count DESC, lower(min(test)) NULLS FIRST
