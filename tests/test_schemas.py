"""Every named query keeps its published output columns and types."""

from __future__ import annotations

import pytest

from churnlens.plans import queries

SCHEMAS = {
    "channel_normalize": "raw_channel string, channel string",
    "dim_customers_clean": "customerid bigint, signup_date date, channel string, first_subscription_date date, cancel_date date, dq_missing_signup_date boolean, dq_subscription_before_signup boolean, dq_cancel_before_subscription boolean",
    "fct_usage_clean": "customerid bigint, action_type_id bigint, total_usage bigint, dq_missing_total_usage boolean, dq_negative_total_usage boolean",
    "valid_customers": "customerid bigint, signup_date date, channel string, first_subscription_date date, cancel_date date, dq_missing_signup_date boolean, dq_subscription_before_signup boolean, dq_cancel_before_subscription boolean",
    "subscriber_rows": "customerid bigint, signup_date date, channel string, first_subscription_date date, cancel_date date, dq_missing_signup_date boolean, dq_subscription_before_signup boolean, dq_cancel_before_subscription boolean",
    "signup_period_filter": "customerid bigint, signup_date date, channel string, first_subscription_date date, cancel_date date, dq_missing_signup_date boolean, dq_subscription_before_signup boolean, dq_cancel_before_subscription boolean",
    "kpi_signup_channel": "channel string, new_signups bigint, signup_share double",
    "signup_channel_approx": "channel string, new_signups bigint, signup_share double",
    "kpi_conversion": "total_signups bigint, converted_customers bigint, trial_to_paid_conversion_rate double, median_days_to_convert bigint",
    "conversion_median_approx": "total_signups bigint, converted_customers bigint, trial_to_paid_conversion_rate double, median_days_to_convert bigint",
    "conversion_by_signup_month": "signup_month date, total_signups bigint, converted_customers bigint, trial_to_paid_conversion_rate double, median_days_to_convert bigint",
    "kpi_churn": "total_subscribers bigint, churned_customers bigint, churn_rate double, early_churn_customers bigint, early_churn_rate double, net_subscriber_growth bigint",
    "early_churn_sensitivity": "window_days int, total_subscribers bigint, early_churn_customers bigint, early_churn_rate double",
    "churn_by_signup_month": "signup_month date, total_subscribers bigint, churned_customers bigint, churn_rate double, early_churn_customers bigint, early_churn_rate double",
    "feature_adoption_by_channel": "channel string, action_type_id bigint, adopting_customers bigint, channel_customers bigint, feature_adoption_rate double",
    "kpi_engagement_summary": "active_users bigint, total_customers bigint, active_usage_penetration double, avg_usage_per_active_user double",
    "kpi_feature_adoption": "action_type_id bigint, adopting_customers bigint, total_customers bigint, feature_adoption_rate double",
    "feature_adoption_labelled": "action_type_id bigint, action_label string, adopting_customers bigint, total_customers bigint, feature_adoption_rate double",
    "kpi_power_users": "p75_usage bigint, power_users bigint, active_usage_customers bigint, power_user_rate double",
    "power_users_approx": "p75_usage bigint, power_users bigint, active_usage_customers bigint, power_user_rate double",
    "power_user_sensitivity": "quantile double, threshold bigint, power_users bigint, active_usage_customers bigint, power_user_rate double",
    "kpi_north_star_subscriber_detail": "customerid bigint, channel string, has_cancel_date boolean, adopted_action_1 boolean, adopted_action_3 boolean, north_star_both_core boolean",
    "channel_filter": "customerid bigint, channel string, has_cancel_date boolean, adopted_action_1 boolean, adopted_action_3 boolean, north_star_both_core boolean",
    "channel_options": "channel string",
    "north_star_headline": "subscribers bigint, north_star double, adopt_action_1 double, adopt_action_3 double, churn_proxy double",
    "north_star_by_channel": "channel string, subscribers bigint, north_star double, adopt_action_1 double, adopt_action_3 double, churn_proxy double, overall_north_star double",
    "subscriber_volume_by_channel": "channel string, subscribers bigint",
    "north_star_by_churn": "north_star_not_churned double, north_star_churned double, churn_proxy double",
    "subscriber_preview": "customerid bigint, channel string, north_star_both_core boolean",
    "check_row_counts": "check_type string, customers_raw_rows bigint, usage_raw_rows bigint",
    "check_nulls_customers": "check_type string, total_rows bigint, null_customerid bigint, null_signup_date bigint, null_channel bigint",
    "check_nulls_usage": "check_type string, total_rows bigint, null_customerid bigint, null_action_type_id bigint, null_total_usage bigint",
    "check_join_integrity": "check_type string, distinct_usage_keys bigint, matched_usage_keys bigint, unmatched_usage_keys bigint, unmatched_usage_key_rate double",
    "check_channel_share": "check_type string, signup_share_sum double, abs_delta_from_1 double",
    "check_rate_ranges": "view_name string, row_count bigint, min_rate double, max_rate double, out_of_range_rates bigint",
    "validation_report": "check string, status string, run_date date",
    "churn_labels": "customerid bigint, signup_date date, channel string, first_subscription_date date, cancel_date date, churn_proxy int",
    "action_usage_pivot": "customerid bigint, signup_date date, channel string, first_subscription_date date, cancel_date date, churn_proxy int, action_usage_1 bigint, action_usage_2 bigint, action_usage_3 bigint, action_usage_4 bigint, action_usage_5 bigint, action_usage_6 bigint, action_usage_7 bigint, action_usage_8 bigint",
    "churn_feature_table": "customerid bigint, signup_date date, channel string, first_subscription_date date, cancel_date date, churn_proxy int, action_usage_1 bigint, action_usage_2 bigint, action_usage_3 bigint, action_usage_4 bigint, action_usage_5 bigint, action_usage_6 bigint, action_usage_7 bigint, action_usage_8 bigint, action_adopt_1 int, action_adopt_2 int, action_adopt_3 int, action_adopt_4 int, action_adopt_5 int, action_adopt_6 int, action_adopt_7 int, action_adopt_8 int, tenure_days_since_signup bigint",
    "churn_population_summary": "subscribers bigint, churned bigint, not_churned bigint, actions_observed array<bigint>",
    "adoption_lift": "action_type_id bigint, adopters_churned bigint, adopters_not_churned bigint, p_adopt_given_churned double, p_adopt_given_not_churned double, lift double",
    "feature_standardize": "customerid bigint, churn_proxy int, z_action_adopt_1 double, z_action_adopt_2 double, z_action_adopt_3 double, z_action_adopt_4 double, z_action_adopt_5 double, z_action_adopt_6 double, z_action_adopt_7 double, z_action_adopt_8 double, z_tenure_days_since_signup double",
    "channel_one_hot": "customerid bigint, channel string, channel_onehot array<double>",
    "balanced_class_weights": "customerid bigint, churn_proxy int, class_weight double",
    "churn_model_fit": "feature string, coefficient double",
    "churn_scores": "customerid bigint, churn_proxy int, churn_probability double",
    "churn_model_auc": "train_auc double",
    "adjusted_odds_ratios": "action_type_id bigint, adjusted_or_churn_proxy double",
    "events_dedup": "event_id bigint, customerid bigint, product_name string, action_type_id bigint, event_time timestamp, usage_count bigint, ingested_at timestamp",
    "event_quarantine": "event_id bigint, ingested_at timestamp, reason string",
    "late_event_profile": "bucket string, row_count bigint, distinct_events bigint, max_lateness_seconds bigint",
    "daily_active_users": "activity_date date, active_users bigint",
    "weekly_active_users": "week_start date, active_users bigint",
    "monthly_active_users": "month_start date, active_users bigint",
    "monthly_active_users_approx": "month_start date, active_users bigint",
    "dau_mau_stickiness": "month_start date, mau bigint, avg_dau double, stickiness double",
    "cohort_retention": "cohort_month date, activity_month date, month_offset int, cohort_size bigint, active_customers bigint, retention_rate double",
    "product_monthly_active_users": "product_key string, month_start date, events bigint, active_users bigint, usage bigint",
    "product_feature_adoption": "product_key string, action_type_id bigint, adopters bigint, users bigint, adoption_rate double",
    "north_star_weekly_trend": "week_start date, active_subscribers bigint, both_core bigint, north_star_rate double",
    "channel_cac": "channel string, month_start date, spend_usd decimal(24,2), new_signups bigint, new_subscribers bigint, cost_per_signup double, cost_per_subscriber double",
    "csv_strict_load": "file_name string, kind string, data_lines bigint, status string, first_bad_line bigint",
    "landing_line_audit": "file_name string, line_no bigint, reason string, column_name string",
    "customer_csv_lenient_load": "file_name string, line_no bigint, customerid bigint, signup_date date, channel string, first_subscription_date date, cancel_date date",
    "usage_csv_header_load": "file_name string, line_no bigint, customerid bigint, action_type_id bigint, total_usage bigint",
    "refresh_batch": "check_type string, metric string, value double",
    "raw_table_replace": "table_name string, row_count bigint, column_count int",
    "kpi_view_publish": "view_name string, row_count bigint",
    "north_star_dashboard": "slice string, channel string, metric string, value double",
    "churn_driver_study": "section string, item string, value double",
    "event_usage_stream": "customerid bigint, action_type_id bigint, total_usage bigint, events bigint, first_event_time timestamp, last_event_time timestamp",
    "active_users_stream": "activity_date date, active_users bigint",
    "automated_refresh": "customers_file string, usage_file string, refreshed boolean, failed_checks array<string>",
    "new_customer_churn_scores": "file_name string, line_no bigint, customerid bigint, churn_probability double",
    "published_north_star_dashboard": "slice string, channel string, customerid bigint, metric string, value double",
    "channel_roi": "channel string, month_start date, spend_usd decimal(24,2), customers bigint, revenue_usd decimal(24,2), roi double",
    "monthly_engagement_kpis": "month_start date, active_users bigint, total_customers bigint, active_usage_penetration double, avg_usage_per_active_user double, p75_usage bigint, power_users bigint, active_usage_customers bigint, power_user_rate double",
    "core_action_onboarding": "cohort_month date, milestone string, customers bigint, reached bigint, reach_rate double, median_days bigint",
    "validation_history": "dataset string, check_name string, run_date date, status string, first_failing_date date",
    "usage_totals_compaction": "customerid bigint, action_type_id bigint, total_usage bigint, events bigint, first_event_time timestamp, last_event_time timestamp",
    "churn_model_persisted": "feature string, coefficient double, feature_mean double, feature_deviation double",
}


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_output_schema(spark, data_root, name):
    df = getattr(queries, name)(spark, f"{data_root}/sf0.001")
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == SCHEMAS[name]
