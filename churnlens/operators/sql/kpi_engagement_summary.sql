-- Valid customers left-joined to their usage rows.
WITH j AS (SELECT v.customerid, u.total_usage FROM ({valid_customers}) v
           LEFT JOIN ({fct_usage_clean}) u ON v.customerid = u.customerid)
SELECT CAST(count(DISTINCT customerid) FILTER (WHERE total_usage > 0) AS BIGINT) AS active_users,
       CAST(count(DISTINCT customerid) AS BIGINT) AS total_customers,
       count(DISTINCT customerid) FILTER (WHERE total_usage > 0) / NULLIF(count(DISTINCT customerid), 0)::DOUBLE
         AS active_usage_penetration,
       avg(total_usage) FILTER (WHERE total_usage > 0) AS avg_usage_per_active_user
FROM j
