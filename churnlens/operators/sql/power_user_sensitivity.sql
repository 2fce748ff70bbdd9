-- Power users at the exact discrete 70th, 75th and 90th percentiles.
WITH j AS (SELECT u.customerid, u.total_usage FROM ({fct_usage_clean}) u
           JOIN ({valid_customers}) v ON v.customerid = u.customerid),
s AS (SELECT customerid, sum(total_usage) AS usage_sum FROM j GROUP BY customerid),
qs AS (SELECT quantile_disc(usage_sum, [0.70, 0.75, 0.90]) AS th FROM s),
t AS (SELECT unnest([0.70, 0.75, 0.90]) AS quantile, unnest(th) AS threshold FROM qs)
SELECT CAST(t.quantile AS DOUBLE) AS quantile, CAST(t.threshold AS BIGINT) AS threshold,
       CAST(count(*) FILTER (WHERE s.usage_sum >= t.threshold) AS BIGINT) AS power_users,
       CAST(count(*) AS BIGINT) AS active_usage_customers,
       count(*) FILTER (WHERE s.usage_sum >= t.threshold) / NULLIF(count(*), 0)::DOUBLE AS power_user_rate
FROM t JOIN s ON true GROUP BY t.quantile, t.threshold
