-- Cleaned customer rows with neither date-order flag.
SELECT * FROM ({dim_customers_clean}) d
WHERE NOT dq_subscription_before_signup AND NOT dq_cancel_before_subscription
