-- Shares of distinct ids per raw channel must sum to one.
WITH c AS (SELECT channel, count(DISTINCT customerid) AS n FROM customers_raw GROUP BY channel),
s AS (SELECT sum(n / NULLIF((SELECT sum(n) FROM c), 0)::DOUBLE) AS share_sum FROM c)
SELECT 'reconciliation_channel_share' AS check_type, share_sum AS signup_share_sum,
       abs(share_sum - 1.0) AS abs_delta_from_1
FROM s
