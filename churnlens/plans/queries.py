"""Named queries over a folder of stored tables.

Each function takes a session and the folder holding the tables
(``customers_raw.parquet``, ``usage_raw.parquet`` and so on) and returns a
DataFrame. Queries are lazy except for small inputs to their plans (range
boundaries, thresholds, category lists), which are fetched while the plan is
built; the jobs that write (tables, views, streams, the model store) do so
when called.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from churnlens.operators import (cleaning, cohorts, drivers, events, kpis, lifecycle, model, north_star, spend,
                                 validation)
from churnlens.plans import jobs
from churnlens.session import checkpoint_root, new_state_dir
from churnlens.sources import landing, sinks, tables
from churnlens.streaming import active_users, feed, sessions, usage_totals


def _dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dim_customers_clean(tables.customers_raw(spark, data_dir))


def _fct(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fct_usage_clean(tables.usage_raw(spark, data_dir))


def _detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_north_star_subscriber_detail(_dim(spark, data_dir), _fct(spark, data_dir))


# Cleaning ------------------------------------------------------------------

def channel_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw channel text with the label it reports under."""
    return cleaning.channel_mapping(tables.customers_raw(spark, data_dir))


def dim_customers_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer row with its channel label and three date-order/missing-date flags."""
    return _dim(spark, data_dir)


def fct_usage_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usage row with negative totals clamped to 0 and flags for missing and negative totals."""
    return _fct(spark, data_dir)


def valid_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows kept by the KPI views: no date-order flag set."""
    return cleaning.valid_customers(_dim(spark, data_dir))


def subscriber_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid customer rows that have a first subscription date."""
    return cleaning.subscriber_rows(_dim(spark, data_dir))


def signup_period_filter(spark: SparkSession, data_dir: str,
                         start: str = "2024-01-01", end: str = "2025-01-01") -> DataFrame:
    """Cleaned customers who signed up in [start, end); the filter reaches the Parquet scan."""
    return cleaning.filter_signup_period(_dim(spark, data_dir), start, end)


# KPI views -----------------------------------------------------------------

def kpi_signup_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """New signups and signup share per channel over all customer rows."""
    return kpis.kpi_signup_channel(_dim(spark, data_dir))


def signup_channel_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The acquisition mix with sketched distinct counts, for very large customer tables."""
    return kpis.kpi_signup_channel(_dim(spark, data_dir), approximate=True)


def kpi_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signups, converted customers, conversion rate and the exact median days to convert."""
    return kpis.kpi_conversion(_dim(spark, data_dir))


def conversion_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conversion summary with a sketched median, for very large inputs."""
    return kpis.kpi_conversion(_dim(spark, data_dir), approximate=True)


def conversion_by_signup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conversion summary for each signup month."""
    return kpis.conversion_by_signup_month(_dim(spark, data_dir))


def kpi_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers, churned and early-churned customers, their rates and net growth."""
    return kpis.kpi_churn(_dim(spark, data_dir))


def early_churn_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early churn for 15-, 30- and 45-day windows."""
    return kpis.early_churn_sensitivity(_dim(spark, data_dir))


def churn_by_signup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn and early churn per signup-month cohort."""
    return kpis.churn_by_signup_month(_dim(spark, data_dir))


def feature_adoption_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adoption of each action among each channel's valid customers."""
    return kpis.feature_adoption_by_channel(_dim(spark, data_dir), _fct(spark, data_dir))


def kpi_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users, penetration and mean positive usage per customer-action row."""
    return kpis.kpi_engagement_summary(_dim(spark, data_dir), _fct(spark, data_dir))


def kpi_feature_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with positive usage of each action over all valid customers."""
    return kpis.kpi_feature_adoption(_dim(spark, data_dir), _fct(spark, data_dir))


def feature_adoption_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature adoption with the readable action name."""
    return kpis.feature_adoption_labelled(kpi_feature_adoption(spark, data_dir),
                                          tables.action_labels(spark, data_dir))


def kpi_power_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose summed usage reaches the exact 75th percentile."""
    return kpis.kpi_power_users(_dim(spark, data_dir), _fct(spark, data_dir))


def power_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power users against a sketched 75th percentile, counted exactly."""
    return kpis.kpi_power_users(_dim(spark, data_dir), _fct(spark, data_dir), approximate=True)


def power_user_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power users at the 70th, 75th and 90th percentiles."""
    return kpis.power_user_sensitivity(_dim(spark, data_dir), _fct(spark, data_dir))


def kpi_north_star_subscriber_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per valid subscriber with cancel flag and core-action adoption."""
    return _detail(spark, data_dir)


# Dashboard slices ----------------------------------------------------------

def channel_filter(spark: SparkSession, data_dir: str, channels: list[str] | None = None) -> DataFrame:
    """North Star detail rows of the chosen channels (all by default)."""
    return north_star.filter_channels(_detail(spark, data_dir), channels)


def channel_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channels a dashboard user can choose, sorted."""
    return north_star.channel_options(_detail(spark, data_dir))


def north_star_headline(spark: SparkSession, data_dir: str, channels: list[str] | None = None) -> DataFrame:
    """Subscriber rows, North Star share, core-action shares and churn proxy."""
    return north_star.north_star_headline(channel_filter(spark, data_dir, channels))


def north_star_by_channel(spark: SparkSession, data_dir: str, channels: list[str] | None = None) -> DataFrame:
    """The headline shares per channel, with the overall North Star share."""
    return north_star.north_star_by_channel(channel_filter(spark, data_dir, channels))


def subscriber_volume_by_channel(spark: SparkSession, data_dir: str,
                                 channels: list[str] | None = None) -> DataFrame:
    """Subscriber rows per channel."""
    return north_star.subscriber_volume_by_channel(channel_filter(spark, data_dir, channels))


def north_star_by_churn(spark: SparkSession, data_dir: str, channels: list[str] | None = None) -> DataFrame:
    """North Star share without and with a cancel date, and the churn proxy."""
    return north_star.north_star_by_churn(channel_filter(spark, data_dir, channels))


def subscriber_preview(spark: SparkSession, data_dir: str, channels: list[str] | None = None) -> DataFrame:
    """The first 200 subscriber rows by customer id."""
    return north_star.subscriber_preview(channel_filter(spark, data_dir, channels))


# Data checks ---------------------------------------------------------------

def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of both raw tables."""
    return validation.check_row_counts(tables.customers_raw(spark, data_dir), tables.usage_raw(spark, data_dir))


def check_nulls_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of customer key, signup date and channel."""
    return validation.check_nulls_customers(tables.customers_raw(spark, data_dir))


def check_nulls_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of usage key, action and total."""
    return validation.check_nulls_usage(tables.usage_raw(spark, data_dir))


def check_join_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct usage keys, how many match a customer, and the unmatched rate."""
    return validation.check_join_integrity(tables.customers_raw(spark, data_dir),
                                           tables.usage_raw(spark, data_dir))


def check_channel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw-channel signup shares summed, and their distance from 1."""
    return validation.check_channel_share(tables.customers_raw(spark, data_dir))


def kpi_views(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The six KPI views whose rates are range-checked."""
    return _rated_views(_dim(spark, data_dir), _fct(spark, data_dir))


def _rated_views(dim: DataFrame, fct: DataFrame) -> dict[str, DataFrame]:
    return {
        "kpi_signup_channel": kpis.kpi_signup_channel(dim),
        "kpi_conversion": kpis.kpi_conversion(dim),
        "kpi_churn": kpis.kpi_churn(dim),
        "kpi_engagement_summary": kpis.kpi_engagement_summary(dim, fct),
        "kpi_feature_adoption": kpis.kpi_feature_adoption(dim, fct),
        "kpi_power_users": kpis.kpi_power_users(dim, fct),
    }


def check_rate_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per KPI view: rows, smallest and largest rate, rates outside [0, 1]."""
    return validation.check_rate_ranges(kpi_views(spark, data_dir))


def validation_report(spark: SparkSession, data_dir: str, run_date: str | None = None) -> DataFrame:
    """PASS/FAIL per data check and overall, stamped with the run date, and
    appended to the validation history under the checkpoint folder."""
    day = run_date or dt.datetime.now(dt.timezone.utc).date().isoformat()
    report = validation.validation_report(tables.customers_raw(spark, data_dir), tables.usage_raw(spark, data_dir),
                                          check_rate_ranges(spark, data_dir), day)
    # Each data folder has a history of its own.
    history = f"{checkpoint_root(spark)}/validation-history/{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"
    jobs.record_validation(report, history)
    return sinks.read_validation_history(spark, history).where(F.col("run_date") == F.lit(day).cast("date"))


def validation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged status of each data check by run date, with the first date it failed."""
    return validation.validation_history(tables.validation_log(spark, data_dir))


# Churn-driver analysis -----------------------------------------------------

def _actions(spark: SparkSession, data_dir: str) -> list[int]:
    return drivers.action_ids(tables.action_labels(spark, data_dir))


def _features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[int]]:
    acts = _actions(spark, data_dir)
    return drivers.churn_feature_table(tables.customers_raw(spark, data_dir),
                                       tables.usage_raw(spark, data_dir), acts), acts


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw subscriber rows with the churn label (cancel date present)."""
    return drivers.churn_labels(tables.customers_raw(spark, data_dir))


def action_usage_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers with raw usage summed into one column per action."""
    return drivers.action_usage_pivot(churn_labels(spark, data_dir), tables.usage_raw(spark, data_dir),
                                      _actions(spark, data_dir))


def churn_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pivot plus adoption flags and tenure in days."""
    return _features(spark, data_dir)[0]


def churn_population_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers, churned, not churned and the actions seen in their usage."""
    return drivers.churn_population_summary(churn_labels(spark, data_dir), tables.usage_raw(spark, data_dir))


def adoption_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per action: adoption among churned and retained subscribers and the difference."""
    features, acts = _features(spark, data_dir)
    return drivers.adoption_lift(features, acts)


def feature_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the adoption flags and tenure over the training rows."""
    features, acts = _features(spark, data_dir)
    return drivers.feature_standardize(features, acts)


def channel_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw channel one-hot encoded over the training rows' categories."""
    return drivers.channel_one_hot(_features(spark, data_dir)[0])


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights that balance churned and retained training rows."""
    return drivers.balanced_weights(_features(spark, data_dir)[0])


def _fit(spark: SparkSession, data_dir: str):
    """The churn model fitted on the present data, and its features."""
    features, acts = _features(spark, data_dir)
    return model.fit_churn_model(features, acts), features


def _model_folder(spark: SparkSession, data_dir: str) -> str:
    """Where models of the present tables lie. A hash over all rows names it, so
    changed rows never meet an older model."""
    inputs = [tables.customers_raw(spark, data_dir), tables.usage_raw(spark, data_dir),
              tables.action_labels(spark, data_dir)]
    sums = [df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")),
                   F.sum(F.hash(*df.columns).cast("long"))).first() for df in inputs]
    name = hashlib.sha256(repr([tuple(map(str, s)) for s in sums]).encode()).hexdigest()[:24]
    return f"{checkpoint_root(spark)}/churn-models/{name}"


def _fit_and_save(spark: SparkSession, data_dir: str) -> model.ChurnModel:
    """Fit and save the churn model; what is returned was read back from the saved copy."""
    path = _fit(spark, data_dir)[0].save(spark, _model_folder(spark, data_dir))
    return model.ChurnModel.load(spark, path)


def churn_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the churn model fitted on the present data; the model is
    saved, with its scaling and channels, under the checkpoint folder."""
    return model.model_coefficients(spark, _fit_and_save(spark, data_dir))


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of every training row."""
    fitted, features = _fit(spark, data_dir)
    return model.score_churn(fitted, features)


def churn_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the model on its training rows."""
    return model.roc_auc(churn_scores(spark, data_dir))


def adjusted_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratio of churn per standard deviation of each adoption flag."""
    return model.adjusted_odds_ratios(spark, _fit(spark, data_dir)[0])


def churn_model_persisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients, means and deviations read back from the saved churn model."""
    return _fit_and_save(spark, data_dir).parameters(spark)


def new_customer_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of the subscribers in the dropped CSV files, by the saved
    model of the present tables (fitted and saved now if there is none)."""
    checked = _checked_lines(spark, data_dir)
    usage = landing.usage_by_header(checked).select(
        F.col("customerid").alias("CUSTOMERID"), "action_type_id", "total_usage")
    customers = landing.customers_lenient(checked)
    path = model.newest_saved(spark, _model_folder(spark, data_dir))
    fitted = model.ChurnModel.load(spark, path) if path else _fit_and_save(spark, data_dir)
    return model.score_new_customers(fitted, customers, usage).select(
        "file_name", "line_no", "customerid", "churn_probability")


# Event-level usage -----------------------------------------------------------

def _deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.events_dedup(tables.usage_events(spark, data_dir))


def events_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event id, from its first-arrived copy."""
    return _deduped(spark, data_dir)


def event_quarantine(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Event rows that break a validation rule, with the first rule broken.

    They are appended to the table ``quarantine`` in the folder ``output`` (by
    default a new one under the checkpoint folder), and all other rows,
    unchanged, to ``events`` there."""
    bad = jobs.quarantine_events(tables.usage_events(spark, data_dir), tables.customers_raw(spark, data_dir),
                                 tables.action_labels(spark, data_dir), output or new_state_dir(spark, "event-check"))
    return bad.select("event_id", "ingested_at", "reason")


def late_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct events and largest lateness per lateness bucket."""
    return events.late_event_profile(tables.usage_events(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active customers per UTC date."""
    return events.daily_active_users(tables.usage_events(spark, data_dir))


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active customers per ISO week."""
    return events.weekly_active_users(tables.usage_events(spark, data_dir))


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active customers per calendar month."""
    return events.monthly_active_users(tables.usage_events(spark, data_dir))


def monthly_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly active users with a sketch, for very large event volumes."""
    return events.monthly_active_users(tables.usage_events(spark, data_dir), approximate=True)


def dau_mau_stickiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily over monthly active users, per month."""
    return events.dau_mau_stickiness(tables.usage_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each signup-month cohort active in each later month."""
    return events.cohort_retention(tables.customers_raw(spark, data_dir), tables.usage_events(spark, data_dir))


def product_monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, active users and usage per product and month."""
    return events.product_monthly_active_users(_deduped(spark, data_dir))


def product_feature_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each product's users with positive usage of each action."""
    return events.product_feature_adoption(_deduped(spark, data_dir))


def north_star_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly share of active subscribers who used both core actions."""
    return events.north_star_weekly_trend(_detail(spark, data_dir), _deduped(spark, data_dir))


def channel_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, signups, subscribers and acquisition cost per channel and month."""
    return spend.channel_cac(tables.channel_spend(spark, data_dir), _dim(spark, data_dir))


def channel_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue to date of the customers each channel signed up in a month, against its spend."""
    return spend.channel_roi(tables.channel_spend(spark, data_dir), tables.customers_raw(spark, data_dir),
                             tables.subscription_revenue(spark, data_dir))


def monthly_engagement_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement and power users of each month, from event-level usage."""
    return cohorts.monthly_engagement_kpis(tables.customers_raw(spark, data_dir), _deduped(spark, data_dir))


def core_action_onboarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each signup month that reaches the core actions, and the median days taken."""
    return cohorts.core_action_onboarding(tables.customers_raw(spark, data_dir), tables.usage_events(spark, data_dir),
                                          _deduped(spark, data_dir))


# Subscriptions over time -------------------------------------------------------

def churn_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of subscriptions still running after n days, per channel."""
    return lifecycle.churn_survival_curve(tables.customers_raw(spark, data_dir))


def active_user_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, retained, returned and lost active users per channel and month."""
    return lifecycle.active_user_growth(tables.customers_raw(spark, data_dir), _deduped(spark, data_dir))


def usage_by_subscription_status(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """What trial, paying and cancelled customers use.

    Every event is written with its customer's status at that time to ``events``
    in the folder ``output`` (by default a new one under the checkpoint folder)."""
    path = f"{output or new_state_dir(spark, 'usage-by-status')}/events"
    lifecycle.events_with_status(tables.customers_raw(spark, data_dir), _deduped(spark, data_dir)).write.parquet(path)
    return lifecycle.usage_by_status(spark.read.parquet(path))


def early_core_action_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later churn of subscribers by the core actions of their first 30 days."""
    return lifecycle.early_core_action_retention(tables.customers_raw(spark, data_dir),
                                                 tables.usage_events(spark, data_dir), _deduped(spark, data_dir))


def churn_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each present subscriber's probability of cancelling within the next 90 days."""
    actions = drivers.action_ids(tables.action_labels(spark, data_dir))
    snapshots = lifecycle.subscriber_snapshots(tables.customers_raw(spark, data_dir), _deduped(spark, data_dir), actions)
    return lifecycle.churn_early_warning(snapshots.checkpoint(), actions)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed amounts that no subscription explains, and subscribers never billed."""
    return spend.revenue_reconciliation(tables.customers_raw(spark, data_dir),
                                        tables.subscription_revenue(spark, data_dir))


# CSV drops -------------------------------------------------------------------

def _checked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.stage_lines(tables.landing_lines(spark, data_dir), new_state_dir(spark, "checked-lines"))


def csv_strict_load(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Per dropped CSV file: loaded whole or rejected at its first bad line.

    The typed rows of loaded files are appended to ``customers`` and ``usage`` in
    the folder ``output`` (by default a new one under the checkpoint folder)."""
    return jobs.load_landing_files(tables.landing_lines(spark, data_dir), output or new_state_dir(spark, "landing"))


def landing_line_audit(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every bad line of the dropped CSV files with its reason.

    They are also appended, with their raw text, to ``bad_lines`` in the folder
    ``output`` (by default a new one under the checkpoint folder)."""
    found = jobs.quarantine_bad_lines(tables.landing_lines(spark, data_dir),
                                      output or new_state_dir(spark, "landing-audit"))
    return found.select("file_name", "line_no", "reason", "column_name")


def customer_csv_lenient_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notebook-style typed customers from the dropped customer files."""
    return landing.customers_lenient(_checked_lines(spark, data_dir))


def usage_csv_header_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage rows bound by header name from the dropped usage files."""
    return landing.usage_by_header(_checked_lines(spark, data_dir))


# Jobs that write --------------------------------------------------------------

def _first_loaded(checked: DataFrame, kind: str) -> str:
    row = (landing.file_status(checked).where((F.col("kind") == kind) & (F.col("status") == "loaded"))
           .agg(F.min("file_name")).first())
    if row[0] is None:
        raise ValueError(f"there is no {kind} file without bad lines")
    return row[0]


def refresh_batch(spark: SparkSession, data_dir: str, database: str = "churnlens_refresh",
                  customers_file: str | None = None, usage_file: str | None = None) -> DataFrame:
    """Refresh from one customers file and one usage file of the landing
    lines (by default the first of each kind that loads cleanly)."""
    location = new_state_dir(spark, database)
    checked = _checked_lines(spark, data_dir)
    return jobs.refresh(spark, checked, customers_file or _first_loaded(checked, "customers"),
                        usage_file or _first_loaded(checked, "usage"), database, location)


def automated_refresh(spark: SparkSession, data_dir: str, database: str = "churnlens_automated") -> DataFrame:
    """Refresh from every delivery of dropped files in turn, with the checks that failed."""
    today = dt.datetime.now(dt.timezone.utc).date().isoformat()

    def report(customers: DataFrame, usage: DataFrame) -> DataFrame:
        views = _rated_views(cleaning.dim_customers_clean(customers), cleaning.fct_usage_clean(usage))
        return validation.validation_report(customers, usage, validation.check_rate_ranges(views), today)

    return jobs.refresh_deliveries(spark, tables.landing_lines(spark, data_dir), database,
                                   new_state_dir(spark, database), report)


def raw_table_replace(spark: SparkSession, data_dir: str, database: str = "churnlens_raw") -> DataFrame:
    """Writes the raw tables into a catalog database and reports their sizes."""
    return sinks.replace_raw_tables(spark, tables.customers_raw(spark, data_dir), tables.usage_raw(spark, data_dir),
                                    database, new_state_dir(spark, database))


def kpi_view_publish(spark: SparkSession, data_dir: str, database: str = "churnlens_kpi") -> DataFrame:
    """Publishes the cleaning and KPI views and reports their row counts."""
    return jobs.publish_kpi_views(spark, tables.customers_raw(spark, data_dir), tables.usage_raw(spark, data_dir),
                                  database, new_state_dir(spark, database))


def north_star_dashboard(spark: SparkSession, data_dir: str, channels: list[str] | None = None) -> DataFrame:
    """The dashboard's headline, per-channel and churn-split figures in long form."""
    dashboard = jobs.NorthStarDashboard(_detail(spark, data_dir), channels)
    try:
        # A small result: checkpoint it to the shared folder, then release the cache.
        return dashboard.summary().checkpoint(eager=True)
    finally:
        dashboard.close()


def published_north_star_dashboard(spark: SparkSession, data_dir: str, channels: list[str] | None = None,
                                   database: str = "churnlens_dashboard") -> DataFrame:
    """All dashboard slices, served from the published North Star view."""
    kpi_view_publish(spark, data_dir, database)
    view = f"{database}.kpi_north_star_subscriber_detail"
    dashboard = jobs.NorthStarDashboard(lambda: tables.scan_view(spark, view), channels)
    try:
        return dashboard.figures().checkpoint(eager=True)
    finally:
        dashboard.close()


def churn_driver_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn-driver analysis end to end, summarised."""
    return jobs.churn_driver_study(tables.customers_raw(spark, data_dir), tables.usage_raw(spark, data_dir),
                                   tables.action_labels(spark, data_dir))


# Streams -----------------------------------------------------------------------

def _replayed(spark: SparkSession, data_dir: str, purpose: str, start) -> str:
    state = new_state_dir(spark, purpose)
    feed.replay(tables.usage_events(spark, data_dir), state, start)
    return state


def event_usage_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event table through the usage-totals stream and read the
    resulting totals table."""
    state = _replayed(spark, data_dir, "usage-totals", usage_totals.start_usage_totals)
    return usage_totals.read_usage_totals(spark, state)


def usage_totals_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usage stream's totals table after compaction: one stored row per customer and action."""
    state = _replayed(spark, data_dir, "usage-compaction", usage_totals.start_usage_totals)
    return usage_totals.compact_usage_totals(spark, state)


def active_users_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event table through the streaming daily-active-users job."""
    state = _replayed(spark, data_dir, "active-users", active_users.start_active_users)
    return active_users.read_daily_active_users(spark, state)


def usage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event table through the session stream and read the stored sessions."""
    state = _replayed(spark, data_dir, "usage-sessions", sessions.start_usage_sessions)
    return sessions.read_usage_sessions(spark, state)
