-- Churn summary over valid customers.
WITH v AS ({valid_customers}),
s AS (SELECT count(DISTINCT customerid) FILTER (WHERE first_subscription_date IS NOT NULL) AS subs,
             count(DISTINCT customerid) FILTER (WHERE cancel_date IS NOT NULL) AS churned,
             count(DISTINCT customerid) FILTER (WHERE cancel_date IS NOT NULL AND first_subscription_date IS NOT NULL
                                                AND date_diff('day', first_subscription_date, cancel_date) <= 30) AS early
      FROM v)
SELECT CAST(subs AS BIGINT) AS total_subscribers, CAST(churned AS BIGINT) AS churned_customers,
       churned / NULLIF(subs, 0)::DOUBLE AS churn_rate, CAST(early AS BIGINT) AS early_churn_customers,
       early / NULLIF(subs, 0)::DOUBLE AS early_churn_rate, CAST(subs - churned AS BIGINT) AS net_subscriber_growth
FROM s
