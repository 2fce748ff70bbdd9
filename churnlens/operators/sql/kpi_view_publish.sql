-- Rows each published view returns right after publishing.
SELECT 'dim_customers_clean' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM ({dim_customers_clean}) a
UNION ALL SELECT 'fct_usage_clean', count(*) FROM ({fct_usage_clean}) b
UNION ALL SELECT 'kpi_signup_channel', count(*) FROM ({kpi_signup_channel}) c
UNION ALL SELECT 'kpi_conversion', count(*) FROM ({kpi_conversion}) d
UNION ALL SELECT 'kpi_churn', count(*) FROM ({kpi_churn}) e
UNION ALL SELECT 'kpi_engagement_summary', count(*) FROM ({kpi_engagement_summary}) f
UNION ALL SELECT 'kpi_feature_adoption', count(*) FROM ({kpi_feature_adoption}) g
UNION ALL SELECT 'kpi_power_users', count(*) FROM ({kpi_power_users}) h
UNION ALL SELECT 'kpi_north_star_subscriber_detail', count(*) FROM ({kpi_north_star_subscriber_detail}) i
