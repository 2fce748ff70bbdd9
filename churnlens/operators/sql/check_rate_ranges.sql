-- Rate range check of the six KPI views.
WITH r AS (
  SELECT 'kpi_signup_channel' AS view_name, signup_share AS rate, 1 AS w FROM ({kpi_signup_channel}) a
  UNION ALL SELECT 'kpi_conversion', trial_to_paid_conversion_rate, 1 FROM ({kpi_conversion}) b
  UNION ALL SELECT 'kpi_churn', churn_rate, 1 FROM ({kpi_churn}) c
  UNION ALL SELECT 'kpi_churn', early_churn_rate, 0 FROM ({kpi_churn}) c2
  UNION ALL SELECT 'kpi_engagement_summary', active_usage_penetration, 1 FROM ({kpi_engagement_summary}) d
  UNION ALL SELECT 'kpi_feature_adoption', feature_adoption_rate, 1 FROM ({kpi_feature_adoption}) e
  UNION ALL SELECT 'kpi_power_users', power_user_rate, 1 FROM ({kpi_power_users}) f)
SELECT view_name, CAST(sum(w) AS BIGINT) AS row_count, min(rate) AS min_rate, max(rate) AS max_rate,
       CAST(count(*) FILTER (WHERE rate < 0 OR rate > 1) AS BIGINT) AS out_of_range_rates
FROM r GROUP BY view_name
UNION ALL
SELECT 'kpi_power_users', 0, NULL, NULL, 0 WHERE NOT EXISTS (SELECT 1 FROM ({kpi_power_users}) g)
