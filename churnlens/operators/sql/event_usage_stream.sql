-- Final usage totals: each event id once, from its first-arrived copy; NULL customers and actions left out.
SELECT customerid, action_type_id, CAST(coalesce(sum(usage_count), 0) AS BIGINT) AS total_usage,
       CAST(count(*) AS BIGINT) AS events, min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM ({events_dedup}) e WHERE customerid IS NOT NULL AND action_type_id IS NOT NULL
GROUP BY customerid, action_type_id
