"""Data checks on the raw tables and the PASS/FAIL report built from them."""

from __future__ import annotations

import datetime as dt

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from churnlens.functions.dates import utc_date
from churnlens.functions.text import trim_unicode


def _rate(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _nulls(col: str) -> Column:
    return F.count_if(F.col(col).isNull())


def check_row_counts(customers_raw: DataFrame, usage_raw: DataFrame) -> DataFrame:
    """Row counts of both raw tables, repeated and NULL rows included."""
    usage_rows = usage_raw.select(F.count(F.lit(1))).scalar()
    return customers_raw.agg(F.count(F.lit(1)).alias("customers_raw_rows")).select(
        F.lit("row_counts").alias("check_type"), "customers_raw_rows",
        usage_rows.alias("usage_raw_rows"))


def check_nulls_customers(customers_raw: DataFrame) -> DataFrame:
    """NULL counts of key, signup date and channel (blank text is not NULL)."""
    return customers_raw.agg(
        F.lit("null_checks_customers").alias("check_type"), F.count(F.lit(1)).alias("total_rows"),
        _nulls("customerid").alias("null_customerid"), _nulls("signup_date").alias("null_signup_date"),
        _nulls("channel").alias("null_channel"))


def check_nulls_usage(usage_raw: DataFrame) -> DataFrame:
    """NULL counts of key, action and total."""
    return usage_raw.agg(
        F.lit("null_checks_usage").alias("check_type"), F.count(F.lit(1)).alias("total_rows"),
        _nulls("CUSTOMERID").alias("null_customerid"), _nulls("action_type_id").alias("null_action_type_id"),
        _nulls("total_usage").alias("null_total_usage"))


def check_join_integrity(customers_raw: DataFrame, usage_raw: DataFrame) -> DataFrame:
    """Distinct usage keys (NULL is one key) and how many match a customer."""
    keys = usage_raw.select(F.col("CUSTOMERID").alias("k")).distinct()
    known = (customers_raw.where(F.col("customerid").isNotNull())
             .select(F.col("customerid").alias("k")).distinct().withColumn("matched", F.lit(True)))
    agg = keys.join(known, "k", "left").agg(
        F.count(F.lit(1)).alias("distinct_usage_keys"),
        F.count_if(F.col("matched")).alias("matched_usage_keys"))
    unmatched = F.col("distinct_usage_keys") - F.col("matched_usage_keys")
    return agg.select(F.lit("join_integrity").alias("check_type"), "distinct_usage_keys",
                      "matched_usage_keys", unmatched.alias("unmatched_usage_keys"),
                      _rate(unmatched, F.col("distinct_usage_keys")).alias("unmatched_usage_key_rate"))


def check_channel_share(customers_raw: DataFrame) -> DataFrame:
    """Shares of distinct ids per raw channel text must sum to one."""
    counts = (customers_raw.select("channel", "customerid").distinct()
              .groupBy("channel").agg(F.count("customerid").alias("n")))
    total = counts.select(F.sum("n")).scalar()
    share_sum = counts.agg(F.sum(_rate(F.col("n"), total)).alias("signup_share_sum"))
    return share_sum.select(F.lit("reconciliation_channel_share").alias("check_type"),
                            "signup_share_sum",
                            F.abs(F.col("signup_share_sum") - F.lit(1.0)).alias("abs_delta_from_1"))


# Rate columns of the six KPI views checked for the [0, 1] range.
RATE_COLUMNS = {
    "kpi_signup_channel": ["signup_share"],
    "kpi_conversion": ["trial_to_paid_conversion_rate"],
    "kpi_churn": ["churn_rate", "early_churn_rate"],
    "kpi_engagement_summary": ["active_usage_penetration"],
    "kpi_feature_adoption": ["feature_adoption_rate"],
    "kpi_power_users": ["power_user_rate"],
}


def check_rate_ranges(views: dict[str, DataFrame]) -> DataFrame:
    """Per KPI view: rows, smallest and largest rate, and rates outside [0, 1]."""
    parts = []
    for name, cols in RATE_COLUMNS.items():
        rates = F.array(*[F.col(c).cast("double") for c in cols])
        valid = F.filter(rates, lambda r: r.isNotNull())
        per_row = views[name].select(
            F.array_min(valid).alias("lo"), F.array_max(valid).alias("hi"),
            F.size(F.filter(valid, lambda r: (r < 0) | (r > 1))).alias("bad"))
        parts.append(per_row.agg(
            F.lit(name).alias("view_name"), F.count(F.lit(1)).alias("row_count"),
            F.min("lo").alias("min_rate"), F.max("hi").alias("max_rate"),
            F.coalesce(F.sum("bad"), F.lit(0)).cast("long").alias("out_of_range_rates")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _passed(measures: DataFrame, **checks: Column) -> DataFrame:
    """One row for each check on a one-row table of measures; a NULL measure fails."""
    return measures.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check"), F.coalesce(ok, F.lit(False)).alias("passed"))
        for name, ok in checks.items()])))


def validation_report(customers_raw: DataFrame, usage_raw: DataFrame, rate_ranges: DataFrame,
                      run_date: dt.date | str, null_tolerance: float = 0.0,
                      unmatched_tolerance: float = 0.0) -> DataFrame:
    """PASS or FAIL per check and overall, stamped with ``run_date``.

    A NULL measure fails its check. The report never raises: it describes the
    data, it does not gate the refresh. Each measure is computed once, and the
    overall row is rolled up from the others.
    """

    def complete(*nulls: str) -> Column:
        return reduce(Column.__and__, [_rate(F.col(n), F.col("total_rows")) <= F.lit(float(null_tolerance))
                                       for n in nulls])

    checks = reduce(DataFrame.unionAll, [
        _passed(check_row_counts(customers_raw, usage_raw),
                row_counts=(F.col("customers_raw_rows") > 0) & (F.col("usage_raw_rows") > 0)),
        _passed(check_nulls_customers(customers_raw), null_key_customers=F.col("null_customerid") == 0,
                null_fields_customers=complete("null_signup_date", "null_channel")),
        _passed(check_nulls_usage(usage_raw), null_key_usage=F.col("null_customerid") == 0,
                null_fields_usage=complete("null_action_type_id", "null_total_usage")),
        _passed(check_join_integrity(customers_raw, usage_raw),
                join_integrity=F.col("unmatched_usage_key_rate") <= F.lit(float(unmatched_tolerance))),
        _passed(check_channel_share(customers_raw), channel_share=F.col("abs_delta_from_1") < F.lit(0.001)),
        _passed(rate_ranges.agg(F.sum("out_of_range_rates").alias("bad")), rate_ranges=F.col("bad") == 0),
    ])
    return (checks.rollup("check").agg(F.every("passed").alias("passed"))
            .select(F.coalesce("check", F.lit("overall")).alias("check"),
                    F.when(F.col("passed"), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
                    F.lit(run_date).cast("date").alias("run_date")))


def validation_history(log: DataFrame) -> DataFrame:
    """Status of each check by run date, from its latest run that day, with its first failing date.

    Any status but "pass" is a failure; of runs started at the same moment, one
    failure decides.
    """
    failed = ~F.coalesce(F.lower(trim_unicode("status")) == "pass", F.lit(False))
    daily = (log.groupBy("dataset", "check_name", utc_date("run_at").alias("run_date"))
             .agg(F.max(F.struct("run_at", failed.alias("failed"))).alias("last")))
    status = F.when(F.col("last.failed"), F.lit("FAIL")).otherwise(F.lit("PASS"))
    # A check has at most one row per calendar day here.
    first_failing = F.min(F.when(F.col("last.failed"), F.col("run_date"))).over(
        Window.partitionBy("dataset", "check_name"))
    return daily.select("dataset", "check_name", "run_date", status.alias("status"),
                        first_failing.alias("first_failing_date"))
