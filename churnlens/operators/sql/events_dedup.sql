-- One row per event id, from its earliest-ingested copy (ties: smallest values, NULL first).
SELECT event_id, customerid, product_name, action_type_id, timezone('UTC', event_time) AS event_time, usage_count,
       timezone('UTC', ingested_at) AS ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY event_id
                                   ORDER BY ingested_at, customerid NULLS FIRST, product_name NULLS FIRST,
                                            action_type_id NULLS FIRST, event_time NULLS FIRST,
                                            usage_count NULLS FIRST) AS rn
      FROM usage_events)
WHERE rn = 1
