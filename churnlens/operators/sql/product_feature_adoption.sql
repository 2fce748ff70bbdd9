-- Share of a product's users with positive summed usage of each action.
WITH e AS (SELECT {product_key:product_name} AS product_key, customerid, action_type_id, usage_count
           FROM ({events_dedup}) x WHERE customerid IS NOT NULL),
users AS (SELECT product_key, count(DISTINCT customerid) AS users FROM e GROUP BY product_key),
sums AS (SELECT product_key, action_type_id, customerid, sum(usage_count) AS s FROM e
         WHERE action_type_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT sums.product_key, sums.action_type_id, CAST(count(*) FILTER (WHERE s > 0) AS BIGINT) AS adopters,
       CAST(users.users AS BIGINT) AS users, count(*) FILTER (WHERE s > 0) / users.users::DOUBLE AS adoption_rate
FROM sums JOIN users ON sums.product_key = users.product_key
GROUP BY sums.product_key, sums.action_type_id, users.users
