SELECT 'row_counts' AS check_type, CAST((SELECT count(*) FROM customers_raw) AS BIGINT) AS customers_raw_rows,
       CAST((SELECT count(*) FROM usage_raw) AS BIGINT) AS usage_raw_rows
