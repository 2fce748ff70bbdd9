-- Rows and columns of each written raw table (the input, unchanged).
SELECT 'customers_raw' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 5 AS column_count FROM customers_raw
UNION ALL SELECT 'usage_raw', CAST(count(*) AS BIGINT), 3 FROM usage_raw
