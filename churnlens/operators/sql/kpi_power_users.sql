-- Customers whose summed usage reaches the exact discrete 75th percentile.
WITH j AS (SELECT u.customerid, u.total_usage FROM ({fct_usage_clean}) u
           JOIN ({valid_customers}) v ON v.customerid = u.customerid),
s AS (SELECT customerid, sum(total_usage) AS usage_sum FROM j GROUP BY customerid),
t AS (SELECT quantile_disc(usage_sum, 0.75) AS p FROM s)
SELECT CAST((SELECT p FROM t) AS BIGINT) AS p75_usage,
       CAST(count(*) FILTER (WHERE usage_sum >= (SELECT p FROM t)) AS BIGINT) AS power_users,
       CAST(count(*) AS BIGINT) AS active_usage_customers,
       count(*) FILTER (WHERE usage_sum >= (SELECT p FROM t)) / NULLIF(count(*), 0)::DOUBLE AS power_user_rate
FROM s HAVING count(*) > 0
