-- Columns of the stored table in order, with Spark's type names.
SELECT ordinal_position::INTEGER AS column_position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DATE' THEN 'date' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'FLOAT' THEN 'float' WHEN 'INTEGER' THEN 'int' END AS data_type
FROM information_schema.columns WHERE table_name = 'encounters'
