SELECT CAST(timezone('UTC', event_time) AS DATE) AS activity_date, CAST(count(DISTINCT customerid) AS BIGINT) AS active_users
FROM usage_events WHERE customerid IS NOT NULL AND usage_count > 0 GROUP BY 1
