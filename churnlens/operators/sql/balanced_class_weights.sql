-- n / (2 * n_c) per training row.
WITH t AS (SELECT customerid, churn_proxy FROM ({churn_feature_table}) f WHERE tenure_days_since_signup IS NOT NULL),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE churn_proxy = 1) AS n1, count(*) FILTER (WHERE churn_proxy = 0) AS n0 FROM t)
SELECT customerid, churn_proxy, CASE WHEN churn_proxy = 1 THEN n / (2.0 * n1) ELSE n / (2.0 * n0) END AS class_weight
FROM t, c
