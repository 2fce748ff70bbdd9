-- Per action among valid customers' usage: distinct adopters over all valid customers.
WITH v AS ({valid_customers}),
total AS (SELECT count(DISTINCT customerid) AS n FROM v),
j AS (SELECT u.customerid, u.action_type_id, u.total_usage FROM ({fct_usage_clean}) u
      JOIN v ON v.customerid = u.customerid)
SELECT action_type_id,
       CAST(count(DISTINCT customerid) FILTER (WHERE total_usage > 0) AS BIGINT) AS adopting_customers,
       CAST((SELECT n FROM total) AS BIGINT) AS total_customers,
       count(DISTINCT customerid) FILTER (WHERE total_usage > 0) / NULLIF((SELECT n FROM total), 0)::DOUBLE
         AS feature_adoption_rate
FROM j GROUP BY action_type_id
