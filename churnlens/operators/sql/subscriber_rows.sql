-- Valid customer rows with a first subscription date.
SELECT * FROM ({valid_customers}) v WHERE first_subscription_date IS NOT NULL
