-- Per channel and action: adopters among the channel's valid customers.
WITH v AS (SELECT DISTINCT channel, customerid FROM ({valid_customers}) x WHERE customerid IS NOT NULL),
sizes AS (SELECT channel, count(*) AS n FROM v GROUP BY channel),
j AS (SELECT v.channel, u.action_type_id, u.customerid, u.total_usage FROM ({fct_usage_clean}) u
      JOIN v ON v.customerid = u.customerid)
SELECT j.channel, j.action_type_id,
       CAST(count(DISTINCT j.customerid) FILTER (WHERE j.total_usage > 0) AS BIGINT) AS adopting_customers,
       CAST(sizes.n AS BIGINT) AS channel_customers,
       count(DISTINCT j.customerid) FILTER (WHERE j.total_usage > 0) / sizes.n::DOUBLE AS feature_adoption_rate
FROM j JOIN sizes ON j.channel = sizes.channel
GROUP BY j.channel, j.action_type_id, sizes.n
