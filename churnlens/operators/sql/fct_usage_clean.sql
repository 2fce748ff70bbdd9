-- Every usage row with negative totals clamped to zero and two flags on the raw total.
SELECT CUSTOMERID AS customerid, action_type_id,
       CASE WHEN total_usage < 0 THEN 0 ELSE total_usage END AS total_usage,
       total_usage IS NULL AS dq_missing_total_usage,
       total_usage < 0 AS dq_negative_total_usage
FROM usage_raw
