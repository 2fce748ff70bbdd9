-- Early churn for windows of 15, 30 and 45 days.
WITH v AS ({valid_customers}), w AS (SELECT unnest([15, 30, 45]) AS window_days)
SELECT CAST(w.window_days AS INTEGER) AS window_days,
       CAST((SELECT count(DISTINCT customerid) FROM v WHERE first_subscription_date IS NOT NULL) AS BIGINT)
         AS total_subscribers,
       CAST(count(DISTINCT v.customerid) AS BIGINT) AS early_churn_customers,
       count(DISTINCT v.customerid) / NULLIF((SELECT count(DISTINCT customerid) FROM v
                                              WHERE first_subscription_date IS NOT NULL), 0)::DOUBLE
         AS early_churn_rate
FROM w LEFT JOIN v ON v.cancel_date IS NOT NULL AND v.first_subscription_date IS NOT NULL
                  AND date_diff('day', v.first_subscription_date, v.cancel_date) <= w.window_days
GROUP BY w.window_days
