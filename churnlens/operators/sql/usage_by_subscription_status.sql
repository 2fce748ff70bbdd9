-- Events, customers and usage per subscription status at the time of the event, and action.
WITH c AS (SELECT customerid, min(signup_date) AS s, min(first_subscription_date) AS p, min(cancel_date) AS x
           FROM ({valid_customers}) v WHERE customerid IS NOT NULL GROUP BY 1),
e AS (SELECT d.*, CASE WHEN x <= CAST(event_time AS DATE) THEN 'cancelled' WHEN p <= CAST(event_time AS DATE) THEN 'paid'
                       WHEN s <= CAST(event_time AS DATE) THEN 'trial' ELSE 'none' END AS status
      FROM ({events_dedup}) d LEFT JOIN c ON c.customerid = d.customerid)
SELECT status, action_type_id, count(*) AS events, count(DISTINCT customerid) FILTER (WHERE usage_count > 0) AS customers,
       CAST(coalesce(sum(usage_count), 0) AS BIGINT) AS total_usage
FROM e GROUP BY 1, 2
