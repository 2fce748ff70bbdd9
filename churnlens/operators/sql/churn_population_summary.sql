-- Churn study population and the actions seen in subscribers' usage.
SELECT CAST(count(*) AS BIGINT) AS subscribers, CAST(count(*) FILTER (WHERE churn_proxy = 1) AS BIGINT) AS churned,
       CAST(count(*) FILTER (WHERE churn_proxy = 0) AS BIGINT) AS not_churned,
       (SELECT coalesce(list(DISTINCT action_type_id ORDER BY action_type_id), [])::BIGINT[] FROM usage_raw
        WHERE action_type_id IS NOT NULL AND CUSTOMERID IN (SELECT customerid FROM ({churn_labels}) y)) AS actions_observed
FROM ({churn_labels}) x
