-- Distinct usage keys (NULL counted once) and how many match a customer.
WITH k AS (SELECT DISTINCT CUSTOMERID AS k FROM usage_raw),
m AS (SELECT k.k, EXISTS (SELECT 1 FROM customers_raw c WHERE c.customerid = k.k) AS matched FROM k)
SELECT 'join_integrity' AS check_type, CAST(count(*) AS BIGINT) AS distinct_usage_keys,
       CAST(count(*) FILTER (WHERE matched) AS BIGINT) AS matched_usage_keys,
       CAST(count(*) - count(*) FILTER (WHERE matched) AS BIGINT) AS unmatched_usage_keys,
       (count(*) - count(*) FILTER (WHERE matched)) / NULLIF(count(*), 0)::DOUBLE AS unmatched_usage_key_rate
FROM m
