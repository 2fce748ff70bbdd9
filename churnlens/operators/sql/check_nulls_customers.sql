SELECT 'null_checks_customers' AS check_type, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE customerid IS NULL) AS BIGINT) AS null_customerid,
       CAST(count(*) FILTER (WHERE signup_date IS NULL) AS BIGINT) AS null_signup_date,
       CAST(count(*) FILTER (WHERE channel IS NULL) AS BIGINT) AS null_channel
FROM customers_raw
