"""Event-level usage metrics over the usage event feed.

Delivery is at least once (a resent event repeats its ``event_id``), rows
arrive late, and one integration account can carry a large share of all
rows. Every metric here first reduces rows to (period, customer) or
(customer, key) pairs with map-side combining, so a hot account collapses to
one row per period on each mapper before any shuffle, and joins with the
customer table happen after that reduction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from churnlens.functions.dates import iso_week_start, month_start, seconds_between_floor, utc_date
from churnlens.functions.joins import left_join_keyed
from churnlens.functions.text import product_key

EVENT_COLUMNS = ["event_id", "customerid", "product_name", "action_type_id", "event_time",
                 "usage_count", "ingested_at"]



def _rate(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def events_dedup(events: DataFrame) -> DataFrame:
    """One row per event id: the copy with the earliest ``ingested_at``.

    Copies of an event normally agree on everything but ``ingested_at``; if
    two copies arrive at the same instant and still differ, the smaller
    values win (NULL first), so the result never depends on row order.
    ``min`` over a struct is a declarative aggregate, so copies are combined
    map-side before the shuffle on ``event_id``.
    """
    others = [c for c in EVENT_COLUMNS if c not in ("event_id", "ingested_at")]
    first = F.min(F.struct("ingested_at", *others))
    return (events.groupBy("event_id").agg(first.alias("_first"))
            .select("event_id", *[F.col(f"_first.{c}").alias(c) for c in others],
                    F.col("_first.ingested_at").alias("ingested_at")))


def active_events(events: DataFrame) -> DataFrame:
    """Rows that make a customer active: known customer and a positive count."""
    return events.where(F.col("customerid").isNotNull() & (F.col("usage_count") > 0))


def _active_pairs(events: DataFrame, period: Column, name: str) -> DataFrame:
    return active_events(events).select(period.alias(name), "customerid").distinct()


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct active customers per UTC date of ``event_time``."""
    return (_active_pairs(events, utc_date("event_time"), "activity_date")
            .groupBy("activity_date").agg(F.count(F.lit(1)).alias("active_users")))


def weekly_active_users(events: DataFrame) -> DataFrame:
    """Distinct active customers per ISO week (Monday start, UTC)."""
    return (_active_pairs(events, iso_week_start(utc_date("event_time")), "week_start")
            .groupBy("week_start").agg(F.count(F.lit(1)).alias("active_users")))


def monthly_active_users(events: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct active customers per UTC calendar month; ``approximate=True``
    uses a HyperLogLog++ sketch per month instead of exact distinct pairs."""
    month = month_start(utc_date("event_time"))
    if approximate:
        return (active_events(events).groupBy(month.alias("month_start"))
                .agg(F.approx_count_distinct("customerid", rsd).cast("long").alias("active_users")))
    return (_active_pairs(events, month, "month_start")
            .groupBy("month_start").agg(F.count(F.lit(1)).alias("active_users")))


def dau_mau_stickiness(events: DataFrame) -> DataFrame:
    """Average daily active users over monthly active users, per month.

    Days without activity count as 0 within the span from the first to the
    last active date of the whole table, so the average divides the month's
    summed DAU by its number of days inside that span.
    """
    dau = daily_active_users(events).withColumn("month_start", month_start("activity_date"))
    per_month = dau.groupBy("month_start").agg(F.sum("active_users").alias("dau_sum"))
    lo, hi = dau.agg(F.min("activity_date"), F.max("activity_date")).first()
    first_day, last_day = F.lit(lo).cast("date"), F.lit(hi).cast("date")
    start = F.greatest(F.col("month_start"), first_day)
    end = F.least(F.last_day("month_start"), last_day)
    days = F.datediff(end, start) + F.lit(1)
    mau = monthly_active_users(events).withColumnRenamed("active_users", "mau")
    return (mau.join(per_month, "month_start")
            .select("month_start", "mau", (F.col("dau_sum") / days.cast("double")).alias("avg_dau"))
            .withColumn("stickiness", _rate(F.col("avg_dau"), F.col("mau"))))


def late_event_profile(events: DataFrame) -> DataFrame:
    """Rows, distinct events and the largest lateness per lateness bucket."""
    late_s = seconds_between_floor("ingested_at", "event_time")
    micros = F.unix_micros("ingested_at") - F.unix_micros("event_time")
    minute, hour, day = 60_000_000, 3_600_000_000, 86_400_000_000
    bucket = (F.when(micros < 0, "ahead").when(micros < minute, "under_1m").when(micros < hour, "1m_1h")
              .when(micros < day, "1h_1d").when(micros < 7 * day, "1d_7d").otherwise("over_7d"))
    rows = events.select(bucket.alias("bucket"), "event_id", late_s.alias("late_s"))
    per_event = rows.groupBy("bucket", "event_id").agg(F.count(F.lit(1)).alias("n"),
                                                       F.max("late_s").alias("late_s"))
    return per_event.groupBy("bucket").agg(
        F.sum("n").alias("row_count"), F.count("event_id").alias("distinct_events"),
        F.max("late_s").alias("max_lateness_seconds"))


def key_membership(df: DataFrame, key: str, keys: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``df[key]`` occurs in ``keys`` (one column).

    Rows with a NULL key skip a shuffle, and adaptive execution splits a hot
    key's partition.
    """
    distinct_keys = keys.where(F.col(key).isNotNull()).select(key).distinct().withColumn(flag, F.lit(True))
    return left_join_keyed(df, distinct_keys, key).withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


QUARANTINE_RULES = ["missing_customer", "unknown_customer", "missing_action", "unknown_action",
                    "missing_count", "negative_count", "arrived_before_event"]


def quarantine_reasons(events: DataFrame, customers_raw: DataFrame, labels: DataFrame) -> DataFrame:
    """Every event row with ``reason``: the first rule it breaks, NULL if none."""
    known = key_membership(events, "customerid",
                           customers_raw.select(F.col("customerid").cast("long")), "_known_customer")
    # The product has few actions, each of which takes a large share of the events.
    label_ids = (labels.select(F.col("action_type_id").cast("long").alias("action_type_id")).distinct()
                 .withColumn("_known_action", F.lit(True)))
    flagged = known.join(F.broadcast(label_ids), "action_type_id", "left")
    reason = (F.when(F.col("customerid").isNull(), "missing_customer")
              .when(~F.col("_known_customer"), "unknown_customer")
              .when(F.col("action_type_id").isNull(), "missing_action")
              .when(F.col("_known_action").isNull(), "unknown_action")
              .when(F.col("usage_count").isNull(), "missing_count")
              .when(F.col("usage_count") < 0, "negative_count")
              .when(F.col("ingested_at") < F.col("event_time"), "arrived_before_event"))
    return flagged.select(*EVENT_COLUMNS, reason.alias("reason"))


def event_quarantine(events: DataFrame, customers_raw: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows that break a rule: ``event_id``, ``ingested_at`` and the reason."""
    return (quarantine_reasons(events, customers_raw, labels).where(F.col("reason").isNotNull())
            .select("event_id", "ingested_at", "reason"))


def passed_events(events: DataFrame, customers_raw: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows that break no rule, unchanged."""
    return (quarantine_reasons(events, customers_raw, labels).where(F.col("reason").isNull())
            .select(*EVENT_COLUMNS))


def cohort_retention(customers_raw: DataFrame, events: DataFrame) -> DataFrame:
    """Share of each signup-month cohort active in each later month.

    Activity is reduced to distinct (customer, month) pairs before it meets
    the cohorts, and the month grid is generated per cohort with
    ``sequence``, bounded by the activity span.
    """
    cohorts = (customers_raw.where(F.col("customerid").isNotNull() & F.col("signup_date").isNotNull())
               .groupBy("customerid").agg(month_start(F.min("signup_date")).alias("cohort_month")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = _active_pairs(events, month_start(utc_date("event_time")), "activity_month")
    lo, hi = activity.agg(F.min("activity_month"), F.max("activity_month")).first()
    active = (activity.join(cohorts, "customerid")
              .where(F.col("activity_month") >= F.col("cohort_month"))
              .groupBy("cohort_month", "activity_month").agg(F.count(F.lit(1)).alias("active_customers")))
    first, last = F.lit(lo).cast("date"), F.lit(hi).cast("date")
    start = F.greatest(F.col("cohort_month"), first)
    months = F.when(start <= last, F.sequence(start, last, F.expr("INTERVAL 1 MONTH")))
    grid = sizes.select("cohort_month", "cohort_size", F.explode(months).alias("activity_month"))
    return (grid.join(active, ["cohort_month", "activity_month"], "left")
            .select("cohort_month", "activity_month",
                    F.months_between("activity_month", "cohort_month").cast("int").alias("month_offset"),
                    "cohort_size",
                    F.coalesce(F.col("active_customers"), F.lit(0)).cast("long").alias("active_customers"))
            .withColumn("retention_rate", _rate(F.col("active_customers"), F.col("cohort_size"))))


def product_monthly_active_users(deduped: DataFrame) -> DataFrame:
    """Events, active users and total usage per product key and month."""
    keyed = deduped.select(product_key("product_name").alias("product_key"),
                           month_start(utc_date("event_time")).alias("month_start"),
                           "customerid", "usage_count")
    per_customer = keyed.groupBy("product_key", "month_start", "customerid").agg(
        F.count(F.lit(1)).alias("events"), F.sum("usage_count").alias("usage"),
        F.max(F.col("usage_count") > 0).alias("active"))
    return per_customer.groupBy("product_key", "month_start").agg(
        F.sum("events").alias("events"),
        F.count_if(F.col("customerid").isNotNull() & F.coalesce(F.col("active"), F.lit(False)))
        .alias("active_users"),
        F.sum("usage").alias("usage"))


def product_feature_adoption(deduped: DataFrame) -> DataFrame:
    """Per product and action: customers with positive summed usage, over the
    product's users (customers with any event in it)."""
    keyed = deduped.where(F.col("customerid").isNotNull()).select(
        product_key("product_name").alias("product_key"), "customerid", "action_type_id", "usage_count")
    per_pair = keyed.groupBy("product_key", "customerid", "action_type_id").agg(
        F.sum("usage_count").alias("usage"))
    users = per_pair.select("product_key", "customerid").distinct().groupBy("product_key").agg(
        F.count(F.lit(1)).alias("users"))
    adopters = (per_pair.where(F.col("action_type_id").isNotNull())
                .groupBy("product_key", "action_type_id")
                .agg(F.count_if(F.coalesce(F.col("usage") > 0, F.lit(False))).alias("adopters")))
    return (adopters.join(users, "product_key")
            .select("product_key", "action_type_id", "adopters", "users",
                    _rate(F.col("adopters"), F.col("users")).alias("adoption_rate")))


def north_star_weekly_trend(detail: DataFrame, deduped: DataFrame,
                            core_actions: tuple[int, ...] = (1, 3)) -> DataFrame:
    """Per ISO week: active subscribers and those with positive usage of every
    core action that week."""
    week = iso_week_start(utc_date("event_time"))
    per_week = (deduped.where(F.col("customerid").isNotNull())
                .groupBy(week.alias("week_start"), "customerid")
                .agg(F.sum("usage_count").alias("usage"),
                     *[F.sum(F.when(F.col("action_type_id") == a, F.col("usage_count"))).alias(f"_u{a}")
                       for a in core_actions]))
    subs = detail.where(F.col("customerid").isNotNull()).select("customerid").distinct()
    both = F.lit(True)
    for a in core_actions:
        both = both & F.coalesce(F.col(f"_u{a}") > 0, F.lit(False))
    return (per_week.join(subs, "customerid", "left_semi")
            .where(F.col("usage") > 0)
            .groupBy("week_start")
            .agg(F.count(F.lit(1)).alias("active_subscribers"), F.count_if(both).alias("both_core"))
            .withColumn("north_star_rate", _rate(F.col("both_core"), F.col("active_subscribers"))))
