"""Cleaning views: normalised labels and data-quality flags, no rows dropped.

Both cleaned views keep every raw row (repeated rows and NULL keys too); the
KPI views decide which rows they keep through ``valid_customers``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from churnlens.functions.text import normalize_channel

CUSTOMER_COLUMNS = ["customerid", "signup_date", "channel", "first_subscription_date", "cancel_date"]
DQ_CUSTOMER_FLAGS = ["dq_missing_signup_date", "dq_subscription_before_signup",
                     "dq_cancel_before_subscription"]


def _before(a: str, b: str) -> Column:
    """``a < b``, false (never NULL) when either side is NULL."""
    return F.coalesce(F.col(a) < F.col(b), F.lit(False))


def channel_mapping(customers_raw: DataFrame) -> DataFrame:
    """Each distinct raw channel text (NULL included) with its reporting label."""
    return (customers_raw.select(F.col("channel").alias("raw_channel")).distinct()
            .select("raw_channel", normalize_channel("raw_channel").alias("channel")))


def customer_dq_flags(customers_raw: DataFrame) -> DataFrame:
    """Raw customer rows with the three data-quality flags (never NULL)."""
    return customers_raw.select(
        "*",
        F.col("signup_date").isNull().alias("dq_missing_signup_date"),
        _before("first_subscription_date", "signup_date").alias("dq_subscription_before_signup"),
        _before("cancel_date", "first_subscription_date").alias("dq_cancel_before_subscription"))


def usage_dq_flags(usage_raw: DataFrame) -> DataFrame:
    """Raw usage rows with the missing and negative total flags (the second is
    NULL when the total is NULL)."""
    return usage_raw.select("*", F.col("total_usage").isNull().alias("dq_missing_total_usage"),
                            (F.col("total_usage") < 0).alias("dq_negative_total_usage"))


def dim_customers_clean(customers_raw: DataFrame) -> DataFrame:
    """Raw customer rows with the channel normalised and three DQ flags."""
    return customers_raw.select(
        F.col("customerid").cast("long").alias("customerid"),
        "signup_date",
        normalize_channel("channel").alias("channel"),
        "first_subscription_date",
        "cancel_date",
        F.col("signup_date").isNull().alias("dq_missing_signup_date"),
        _before("first_subscription_date", "signup_date").alias("dq_subscription_before_signup"),
        _before("cancel_date", "first_subscription_date").alias("dq_cancel_before_subscription"),
    )


def clamp_usage(col: Column | str) -> Column:
    """Negative usage becomes 0; NULL stays NULL (unlike ``greatest``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c < 0, F.lit(0).cast("long")).otherwise(c)


def fct_usage_clean(usage_raw: DataFrame) -> DataFrame:
    """Raw usage rows with clamped totals and two flags read from the raw total."""
    raw = F.col("total_usage")
    return usage_raw.select(
        F.col("CUSTOMERID").cast("long").alias("customerid"),
        F.col("action_type_id").cast("long").alias("action_type_id"),
        clamp_usage(raw).cast("long").alias("total_usage"),
        raw.isNull().alias("dq_missing_total_usage"),
        (raw < 0).alias("dq_negative_total_usage"),
    )


def valid_customers(dim: DataFrame, check_cancel: bool = True) -> DataFrame:
    """Rows the KPI views keep: no subscription-before-signup flag and, when
    ``check_cancel``, no cancel-before-subscription flag."""
    cond = ~F.col("dq_subscription_before_signup")
    if check_cancel:
        cond = cond & ~F.col("dq_cancel_before_subscription")
    return dim.where(cond)


def subscribers(df: DataFrame) -> DataFrame:
    """Rows with a first subscription date."""
    return df.where(F.col("first_subscription_date").isNotNull())


def subscriber_rows(dim: DataFrame) -> DataFrame:
    """Valid customer rows (both flags checked) that have subscribed."""
    return subscribers(valid_customers(dim, check_cancel=True))


def filter_signup_period(dim: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Rows with ``start <= signup_date < end``; the filter reaches the scan."""
    return dim.where((F.col("signup_date") >= F.lit(start).cast("date"))
                     & (F.col("signup_date") < F.lit(end).cast("date")))
