"""Published SQL views: the two cleaning views and the seven KPI views.

They are catalog views (``CREATE OR REPLACE VIEW``) over the raw tables of a
database, so any SQL or BI client of the catalog can read them by name, and
they follow the raw tables at read time. Their definitions mirror the
DataFrame operators in ``churnlens.operators`` (the tests check that both
return the same rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.functions.text import normalize_channel_sql

VALID = "NOT dq_subscription_before_signup AND NOT dq_cancel_before_subscription"


def _rate(num: str, den: str) -> str:
    return f"try_divide(CAST({num} AS DOUBLE), CAST({den} AS DOUBLE))"


# Shares at which the power-user view cuts the distinct usage sums into ranges
# of about equal size. They spread the work and do not affect the result.
RANGE_SHARES = ", ".join(f"{i / 200}" for i in range(1, 200))


def view_definitions(db: str) -> dict[str, str]:
    """View name to its SELECT, in publishing order (cleaning views first)."""
    dim, fct = f"{db}.dim_customers_clean", f"{db}.fct_usage_clean"
    k = f"SELECT customerid, count(*) AS k FROM {dim} WHERE {VALID} AND customerid IS NOT NULL GROUP BY customerid"
    return {
        "dim_customers_clean": f"""
SELECT CAST(customerid AS BIGINT) AS customerid, signup_date,
       {normalize_channel_sql('channel')} AS channel,
       first_subscription_date, cancel_date,
       signup_date IS NULL AS dq_missing_signup_date,
       coalesce(first_subscription_date < signup_date, false) AS dq_subscription_before_signup,
       coalesce(cancel_date < first_subscription_date, false) AS dq_cancel_before_subscription
FROM {db}.customers_raw""",
        "fct_usage_clean": f"""
SELECT CAST(CUSTOMERID AS BIGINT) AS customerid, CAST(action_type_id AS BIGINT) AS action_type_id,
       CAST(CASE WHEN total_usage < 0 THEN 0 ELSE total_usage END AS BIGINT) AS total_usage,
       total_usage IS NULL AS dq_missing_total_usage,
       total_usage < 0 AS dq_negative_total_usage
FROM {db}.usage_raw""",
        "kpi_signup_channel": f"""
WITH counts AS (SELECT channel, count(DISTINCT customerid) AS new_signups FROM {dim} GROUP BY channel)
SELECT channel, new_signups,
       {_rate('new_signups', '(SELECT sum(new_signups) FROM counts)')} AS signup_share
FROM counts""",
        "kpi_conversion": f"""
WITH kept AS (SELECT * FROM {dim} WHERE NOT dq_subscription_before_signup),
per_id AS (SELECT customerid, max(first_subscription_date IS NOT NULL) AS converted
           FROM kept WHERE customerid IS NOT NULL GROUP BY customerid)
SELECT count(*) AS total_signups, count_if(converted) AS converted_customers,
       {_rate('count_if(converted)', 'count(*)')} AS trial_to_paid_conversion_rate,
       (SELECT CAST(percentile_disc(0.5) WITHIN GROUP
                    (ORDER BY datediff(first_subscription_date, signup_date)) AS BIGINT)
        FROM kept WHERE first_subscription_date IS NOT NULL AND signup_date IS NOT NULL)
         AS median_days_to_convert
FROM per_id""",
        "kpi_churn": f"""
WITH per_id AS (
  SELECT customerid, max(first_subscription_date IS NOT NULL) AS subscribed,
         max(cancel_date IS NOT NULL) AS churned,
         min(datediff(cancel_date, first_subscription_date)) AS min_gap
  FROM {dim} WHERE {VALID} AND customerid IS NOT NULL GROUP BY customerid),
agg AS (SELECT count_if(subscribed) AS s, count_if(churned) AS c, count_if(min_gap <= 30) AS e FROM per_id)
SELECT s AS total_subscribers, c AS churned_customers, {_rate('c', 's')} AS churn_rate,
       e AS early_churn_customers, {_rate('e', 's')} AS early_churn_rate, s - c AS net_subscriber_growth
FROM agg""",
        "kpi_engagement_summary": f"""
WITH k AS ({k}),
pos AS (SELECT customerid, sum(total_usage) AS pos_sum, count(*) AS pos_rows
        FROM {fct} WHERE customerid IS NOT NULL AND total_usage > 0 GROUP BY customerid),
j AS (SELECT k.k, pos.pos_sum, pos.pos_rows FROM k LEFT JOIN pos ON k.customerid = pos.customerid)
SELECT count(pos_rows) AS active_users, count(*) AS total_customers,
       {_rate('count(pos_rows)', 'count(*)')} AS active_usage_penetration,
       {_rate('sum(CAST(k * pos_sum AS DECIMAL(38,0)))', 'sum(k * pos_rows)')} AS avg_usage_per_active_user
FROM j""",
        "kpi_feature_adoption": f"""
WITH valid_ids AS (SELECT DISTINCT customerid FROM {dim} WHERE {VALID} AND customerid IS NOT NULL),
per_pair AS (SELECT customerid, action_type_id, max(total_usage > 0) AS positive
             FROM {fct} WHERE customerid IS NOT NULL GROUP BY customerid, action_type_id),
adopted AS (SELECT action_type_id, count_if(coalesce(positive, false)) AS adopting_customers
            FROM per_pair LEFT SEMI JOIN valid_ids ON per_pair.customerid = valid_ids.customerid
            GROUP BY action_type_id)
SELECT action_type_id, adopting_customers, (SELECT count(*) FROM valid_ids) AS total_customers,
       {_rate('adopting_customers', '(SELECT count(*) FROM valid_ids)')} AS feature_adoption_rate
FROM adopted""",
        "kpi_power_users": f"""
WITH k AS ({k}),
s AS (SELECT customerid, sum(total_usage) AS s FROM {fct} WHERE customerid IS NOT NULL GROUP BY customerid),
sums AS (SELECT k.k * s.s AS usage_sum FROM k JOIN s ON k.customerid = s.customerid),
counted AS (SELECT usage_sum, count(*) AS n FROM sums GROUP BY usage_sum),
cuts AS (SELECT percentile_approx(usage_sum, array({RANGE_SHARES}), 2000) AS marks FROM counted),
marked AS (SELECT usage_sum, n, (SELECT marks FROM cuts) AS marks FROM counted WHERE usage_sum IS NOT NULL),
ranged AS (SELECT usage_sum, n, size(filter(marks, m -> m < usage_sum)) AS part FROM marked),
earlier AS (SELECT part, sum(sum(n)) OVER (ORDER BY part) - sum(n) AS before, sum(sum(n)) OVER () AS total
            FROM ranged GROUP BY part),
running AS (SELECT usage_sum, n, total, before + sum(n) OVER (PARTITION BY part ORDER BY usage_sum) AS upto
            FROM ranged JOIN earlier USING (part)),
top AS (SELECT CAST(min(usage_sum) AS BIGINT) AS p75, coalesce(sum(n), 0) AS power,
               (SELECT sum(n) FROM counted) AS active
        FROM running WHERE upto * 4 >= total * 3)
SELECT p75 AS p75_usage, power AS power_users, active AS active_usage_customers,
       {_rate('power', 'active')} AS power_user_rate
FROM top WHERE active > 0""",
        "kpi_north_star_subscriber_detail": f"""
WITH sums AS (
  SELECT customerid, sum(CASE WHEN action_type_id = 1 THEN total_usage END) AS s1,
         sum(CASE WHEN action_type_id = 3 THEN total_usage END) AS s3
  FROM {fct} WHERE customerid IS NOT NULL AND action_type_id IN (1, 3) GROUP BY customerid)
SELECT d.customerid, d.channel, d.cancel_date IS NOT NULL AS has_cancel_date,
       coalesce(sums.s1 > 0, false) AS adopted_action_1, coalesce(sums.s3 > 0, false) AS adopted_action_3,
       coalesce(sums.s1 > 0, false) AND coalesce(sums.s3 > 0, false) AS north_star_both_core
FROM {dim} d LEFT JOIN sums ON d.customerid = sums.customerid
WHERE NOT d.dq_subscription_before_signup AND NOT d.dq_cancel_before_subscription
  AND d.first_subscription_date IS NOT NULL""",
    }


def publish_views(spark: SparkSession, database: str) -> list[str]:
    """Create or replace every view in ``database``; cleaning views first."""
    names = []
    for name, body in view_definitions(database).items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {body}")
        names.append(name)
    return names


def view_row_counts(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """One row per view: its name and the number of rows it returns now."""
    parts = [f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {database}.{n}" for n in names]
    return spark.sql(" UNION ALL ".join(parts))
