-- Revenue to date of the customers each channel signed up in a month, against its spend.
WITH placed AS (
  SELECT customerid, channel, month_start FROM (
    SELECT customerid, {channel_label:channel} AS channel, CAST(date_trunc('month', signup_date) AS DATE) AS month_start,
           row_number() OVER (PARTITION BY customerid ORDER BY signup_date, {channel_label:channel}) AS rn
    FROM customers_raw WHERE customerid IS NOT NULL AND signup_date IS NOT NULL) WHERE rn = 1),
earned AS (
  SELECT channel, month_start, count(DISTINCT p.customerid) AS customers, sum(revenue_usd) AS revenue_usd
  FROM placed p LEFT JOIN subscription_revenue r ON r.customerid = p.customerid GROUP BY 1, 2),
spend AS (SELECT {channel_label:channel} AS channel, CAST(date_trunc('month', spend_month) AS DATE) AS month_start,
                 sum(spend_usd) AS spend_usd FROM channel_spend GROUP BY 1, 2)
SELECT coalesce(s.channel, e.channel) AS channel, coalesce(s.month_start, e.month_start) AS month_start,
       CAST(coalesce(spend_usd, 0) AS DECIMAL(24, 2)) AS spend_usd, CAST(coalesce(customers, 0) AS BIGINT) AS customers,
       CAST(coalesce(revenue_usd, 0) AS DECIMAL(24, 2)) AS revenue_usd,
       CAST(coalesce(revenue_usd, 0) - spend_usd AS DOUBLE) / NULLIF(CAST(spend_usd AS DOUBLE), 0) AS roi
FROM spend s FULL JOIN earned e ON s.channel = e.channel AND s.month_start = e.month_start
