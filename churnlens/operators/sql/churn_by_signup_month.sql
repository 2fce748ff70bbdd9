-- Churn KPIs per signup month of valid customers.
WITH v AS (SELECT *, CAST(date_trunc('month', signup_date) AS DATE) AS signup_month
           FROM ({valid_customers}) x WHERE signup_date IS NOT NULL AND customerid IS NOT NULL),
s AS (SELECT signup_month,
             count(DISTINCT customerid) FILTER (WHERE first_subscription_date IS NOT NULL) AS subs,
             count(DISTINCT customerid) FILTER (WHERE cancel_date IS NOT NULL) AS churned,
             count(DISTINCT customerid) FILTER (WHERE cancel_date IS NOT NULL AND first_subscription_date IS NOT NULL
                                                AND date_diff('day', first_subscription_date, cancel_date) <= 30) AS early
      FROM v GROUP BY signup_month)
SELECT signup_month, CAST(subs AS BIGINT) AS total_subscribers, CAST(churned AS BIGINT) AS churned_customers,
       churned / NULLIF(subs, 0)::DOUBLE AS churn_rate, CAST(early AS BIGINT) AS early_churn_customers,
       early / NULLIF(subs, 0)::DOUBLE AS early_churn_rate
FROM s
