-- Churn within 180 days of subscribing, by the core actions taken up in the first 30.
WITH f AS (
  SELECT row_number() OVER () AS id, customerid, channel, first_subscription_date AS s,
         coalesce(cancel_date <= first_subscription_date + 180, false) AS churned
  FROM ({subscriber_rows}) r
  WHERE first_subscription_date BETWEEN (SELECT min(CAST(event_time AS DATE)) FROM usage_events) AND DATE '2026-04-11' - 180
    AND (cancel_date IS NULL OR cancel_date > first_subscription_date + 30)),
u AS (SELECT id, f.channel, churned, coalesce(sum(usage_count) FILTER (WHERE action_type_id = 1), 0) > 0 AS one,
             coalesce(sum(usage_count) FILTER (WHERE action_type_id = 3), 0) > 0 AS three
      FROM f LEFT JOIN ({events_dedup}) e ON e.customerid = f.customerid AND CAST(event_time AS DATE) BETWEEN s AND s + 30
      GROUP BY 1, 2, 3),
g AS (SELECT *, CASE WHEN one AND three THEN 'both' WHEN one THEN 'action_1_only' WHEN three THEN 'action_3_only'
                     ELSE 'none' END AS adopted FROM u),
rates AS (SELECT adopted, channel, avg(churned::INT) AS rate, (SELECT count(*) FROM u WHERE u.channel = g.channel) AS weight
          FROM g GROUP BY 1, 2)
SELECT adopted, count(*) AS subscribers, count(*) FILTER (WHERE churned) AS churned, avg(churned::INT) AS churn_rate,
       (SELECT sum(rate * weight) / sum(weight) FROM rates WHERE rates.adopted = g.adopted) AS adjusted_churn_rate
FROM g GROUP BY 1
