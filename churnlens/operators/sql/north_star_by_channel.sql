-- Per-channel shares with the overall North Star share.
WITH d AS ({kpi_north_star_subscriber_detail})
SELECT channel, CAST(count(customerid) AS BIGINT) AS subscribers,
       avg(CASE WHEN north_star_both_core THEN 1.0 ELSE 0.0 END) AS north_star,
       avg(CASE WHEN adopted_action_1 THEN 1.0 ELSE 0.0 END) AS adopt_action_1,
       avg(CASE WHEN adopted_action_3 THEN 1.0 ELSE 0.0 END) AS adopt_action_3,
       avg(CASE WHEN has_cancel_date THEN 1.0 ELSE 0.0 END) AS churn_proxy,
       (SELECT avg(CASE WHEN north_star_both_core THEN 1.0 ELSE 0.0 END) FROM d) AS overall_north_star
FROM d GROUP BY channel
