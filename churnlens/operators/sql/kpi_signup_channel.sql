-- Distinct signups per normalised channel and their share of the summed counts.
WITH c AS (SELECT channel, CAST(count(DISTINCT customerid) AS BIGINT) AS new_signups
           FROM ({dim_customers_clean}) d GROUP BY channel)
SELECT channel, new_signups,
       new_signups / NULLIF((SELECT sum(new_signups) FROM c), 0)::DOUBLE AS signup_share
FROM c
