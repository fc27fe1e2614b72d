-- Most and least used test groups, ties kept.
WITH g AS (
  SELECT min(test) AS test, count(*)::BIGINT AS test_count FROM encounters GROUP BY lower(test)
), c AS (SELECT * FROM g WHERE test IS NOT NULL)
SELECT 'highest' AS extreme, test, test_count FROM c WHERE test_count = (SELECT max(test_count) FROM c)
UNION ALL
SELECT 'lowest' AS extreme, test, test_count FROM c WHERE test_count = (SELECT min(test_count) FROM c)
