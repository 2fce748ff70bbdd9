-- Event rows that break a rule, with the first rule broken.
WITH r AS (
  SELECT e.event_id, e.ingested_at,
    CASE WHEN e.customerid IS NULL THEN 'missing_customer'
         WHEN NOT EXISTS (SELECT 1 FROM customers_raw c WHERE c.customerid = e.customerid) THEN 'unknown_customer'
         WHEN e.action_type_id IS NULL THEN 'missing_action'
         WHEN NOT EXISTS (SELECT 1 FROM action_labels l WHERE l.action_type_id = e.action_type_id) THEN 'unknown_action'
         WHEN e.usage_count IS NULL THEN 'missing_count'
         WHEN e.usage_count < 0 THEN 'negative_count'
         WHEN e.ingested_at < e.event_time THEN 'arrived_before_event' END AS reason
  FROM usage_events e)
SELECT event_id, timezone('UTC', ingested_at) AS ingested_at, reason FROM r WHERE reason IS NOT NULL
