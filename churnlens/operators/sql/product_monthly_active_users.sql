-- Events, active users and usage per product key and month, one row per event id.
SELECT {product_key:product_name} AS product_key,
       CAST(date_trunc('month', CAST(event_time AS DATE)) AS DATE) AS month_start,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT customerid) FILTER (WHERE usage_count > 0) AS BIGINT) AS active_users,
       CAST(sum(usage_count) AS BIGINT) AS usage
FROM ({events_dedup}) e GROUP BY 1, 2
