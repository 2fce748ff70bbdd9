-- Spend per normalised channel and month against that month's signups and subscribers.
WITH spend AS (SELECT {channel_label:channel} AS channel, CAST(date_trunc('month', spend_month) AS DATE) AS month_start,
                      sum(spend_usd) AS spend_usd FROM channel_spend GROUP BY 1, 2),
d AS (SELECT channel, CAST(date_trunc('month', signup_date) AS DATE) AS month_start, customerid, first_subscription_date
      FROM ({dim_customers_clean}) x WHERE signup_date IS NOT NULL),
acq AS (SELECT channel, month_start, count(DISTINCT customerid) AS new_signups,
               count(DISTINCT customerid) FILTER (WHERE first_subscription_date IS NOT NULL) AS new_subscribers
        FROM d GROUP BY 1, 2),
keys AS (SELECT channel, month_start FROM spend UNION SELECT channel, month_start FROM acq)
SELECT k.channel, k.month_start, CAST(coalesce(s.spend_usd, 0) AS DECIMAL(24, 2)) AS spend_usd,
       CAST(coalesce(a.new_signups, 0) AS BIGINT) AS new_signups,
       CAST(coalesce(a.new_subscribers, 0) AS BIGINT) AS new_subscribers,
       CAST(coalesce(s.spend_usd, 0) AS DOUBLE) / NULLIF(coalesce(a.new_signups, 0), 0) AS cost_per_signup,
       CAST(coalesce(s.spend_usd, 0) AS DOUBLE) / NULLIF(coalesce(a.new_subscribers, 0), 0) AS cost_per_subscriber
FROM keys k LEFT JOIN spend s ON s.channel = k.channel AND s.month_start = k.month_start
LEFT JOIN acq a ON a.channel = k.channel AND a.month_start = k.month_start
