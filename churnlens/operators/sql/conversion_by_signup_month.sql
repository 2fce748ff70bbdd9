-- Conversion KPIs per signup month.
WITH d AS (SELECT *, date_trunc('month', signup_date)::DATE AS signup_month
           FROM ({dim_customers_clean}) x WHERE signup_date IS NOT NULL),
months AS (SELECT DISTINCT signup_month FROM d),
kept AS (SELECT * FROM d WHERE NOT dq_subscription_before_signup),
agg AS (SELECT signup_month, count(DISTINCT customerid) AS t,
               count(DISTINCT customerid) FILTER (WHERE first_subscription_date IS NOT NULL) AS c,
               quantile_disc(date_diff('day', signup_date, first_subscription_date), 0.5)
                 FILTER (WHERE first_subscription_date IS NOT NULL) AS m
        FROM kept GROUP BY signup_month)
SELECT months.signup_month, CAST(coalesce(t, 0) AS BIGINT) AS total_signups,
       CAST(coalesce(c, 0) AS BIGINT) AS converted_customers,
       coalesce(c, 0) / NULLIF(coalesce(t, 0), 0)::DOUBLE AS trial_to_paid_conversion_rate,
       CAST(m AS BIGINT) AS median_days_to_convert
FROM months LEFT JOIN agg ON months.signup_month = agg.signup_month
