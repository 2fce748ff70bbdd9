-- Subscriber rows and flag shares.
SELECT CAST(count(*) AS BIGINT) AS subscribers,
       avg(CASE WHEN north_star_both_core THEN 1.0 ELSE 0.0 END) AS north_star,
       avg(CASE WHEN adopted_action_1 THEN 1.0 ELSE 0.0 END) AS adopt_action_1,
       avg(CASE WHEN adopted_action_3 THEN 1.0 ELSE 0.0 END) AS adopt_action_3,
       avg(CASE WHEN has_cancel_date THEN 1.0 ELSE 0.0 END) AS churn_proxy
FROM ({kpi_north_star_subscriber_detail}) d
