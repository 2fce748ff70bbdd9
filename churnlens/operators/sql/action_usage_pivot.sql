-- Subscribers with raw usage summed per action (each usage row once per subscriber row of its id).
WITH l AS (SELECT row_number() OVER () AS rid, * FROM ({churn_labels}) x),
p AS (SELECT l.rid, u.action_type_id, sum(u.total_usage) AS s
      FROM l JOIN l AS l2 ON l.customerid = l2.customerid
      JOIN usage_raw u ON u.CUSTOMERID = l2.customerid GROUP BY l.rid, u.action_type_id)
SELECT l.customerid, l.signup_date, l.channel, l.first_subscription_date, l.cancel_date, l.churn_proxy,
       CAST(coalesce(sum(p.s) FILTER (WHERE p.action_type_id = 1), 0) AS BIGINT) AS action_usage_1,
       CAST(coalesce(sum(p.s) FILTER (WHERE p.action_type_id = 2), 0) AS BIGINT) AS action_usage_2,
       CAST(coalesce(sum(p.s) FILTER (WHERE p.action_type_id = 3), 0) AS BIGINT) AS action_usage_3,
       CAST(coalesce(sum(p.s) FILTER (WHERE p.action_type_id = 4), 0) AS BIGINT) AS action_usage_4,
       CAST(coalesce(sum(p.s) FILTER (WHERE p.action_type_id = 5), 0) AS BIGINT) AS action_usage_5,
       CAST(coalesce(sum(p.s) FILTER (WHERE p.action_type_id = 6), 0) AS BIGINT) AS action_usage_6,
       CAST(coalesce(sum(p.s) FILTER (WHERE p.action_type_id = 7), 0) AS BIGINT) AS action_usage_7,
       CAST(coalesce(sum(p.s) FILTER (WHERE p.action_type_id = 8), 0) AS BIGINT) AS action_usage_8
FROM l LEFT JOIN p ON l.rid = p.rid
GROUP BY l.rid, l.customerid, l.signup_date, l.channel, l.first_subscription_date, l.cancel_date, l.churn_proxy
