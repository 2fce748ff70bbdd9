SELECT 'null_checks_usage' AS check_type, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE CUSTOMERID IS NULL) AS BIGINT) AS null_customerid,
       CAST(count(*) FILTER (WHERE action_type_id IS NULL) AS BIGINT) AS null_action_type_id,
       CAST(count(*) FILTER (WHERE total_usage IS NULL) AS BIGINT) AS null_total_usage
FROM usage_raw
