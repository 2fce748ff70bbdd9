-- Raw subscribers with a NULL channel as Unknown and the churn label.
SELECT customerid, signup_date, coalesce(channel, 'Unknown') AS channel, first_subscription_date, cancel_date,
       CAST(cancel_date IS NOT NULL AS INTEGER) AS churn_proxy
FROM customers_raw WHERE first_subscription_date IS NOT NULL
