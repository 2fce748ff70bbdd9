-- Signups, converted customers, conversion rate and exact lower median of days to convert.
WITH kept AS (SELECT * FROM ({dim_customers_clean}) d WHERE NOT dq_subscription_before_signup)
SELECT CAST(count(DISTINCT customerid) AS BIGINT) AS total_signups,
       CAST(count(DISTINCT customerid) FILTER (WHERE first_subscription_date IS NOT NULL) AS BIGINT)
         AS converted_customers,
       count(DISTINCT customerid) FILTER (WHERE first_subscription_date IS NOT NULL)
         / NULLIF(count(DISTINCT customerid), 0)::DOUBLE AS trial_to_paid_conversion_rate,
       (SELECT CAST(quantile_disc(date_diff('day', signup_date, first_subscription_date), 0.5) AS BIGINT)
        FROM kept WHERE signup_date IS NOT NULL AND first_subscription_date IS NOT NULL)
         AS median_days_to_convert
FROM kept
