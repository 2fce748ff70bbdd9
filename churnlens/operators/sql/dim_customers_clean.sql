-- Every customer row, label normalised, three data-quality flags.
SELECT customerid, signup_date, {channel_label:channel} AS channel, first_subscription_date, cancel_date,
       signup_date IS NULL AS dq_missing_signup_date,
       coalesce(first_subscription_date < signup_date, false) AS dq_subscription_before_signup,
       coalesce(cancel_date < first_subscription_date, false) AS dq_cancel_before_subscription
FROM customers_raw
