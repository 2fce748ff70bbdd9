"""KPI views over the cleaned customer and usage views.

Three populations are in play: the acquisition mix uses every customer row,
conversion drops only subscription-before-signup rows, and the other views
drop both date-order flags (``valid_customers``). Distinct counts are taken
per customer first (one shuffle on ``customerid`` with map-side combining)
and then counted, instead of several ``count(DISTINCT ...)`` that would
expand every row once per distinct aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from churnlens.functions.dates import days_between, month_start
from churnlens.functions.joins import left_join_keyed
from churnlens.functions.ordered import discrete_quantiles
from churnlens.operators.cleaning import subscriber_rows, valid_customers

DEFAULT_CORE_ACTIONS = (1, 3)


def _rate(num: Column, den: Column) -> Column:
    """``num / den`` as DOUBLE, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def _count_true(c: Column) -> Column:
    return F.count_if(F.coalesce(c, F.lit(False)))


def _known(df: DataFrame) -> DataFrame:
    return df.where(F.col("customerid").isNotNull())


# ---------------------------------------------------------------- acquisition

def kpi_signup_channel(dim: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """New signups (distinct non-NULL ids) and signup share per channel, with no
    DQ filter. An id seen under two channels counts in both, so the share's
    denominator is the sum of the per-channel counts."""
    if approximate:
        counts = dim.groupBy("channel").agg(
            F.approx_count_distinct("customerid", rsd).alias("new_signups"))
    else:
        counts = (dim.select("channel", "customerid").distinct()
                  .groupBy("channel").agg(F.count("customerid").alias("new_signups")))
    total = counts.select(F.sum("new_signups")).scalar()
    return counts.select("channel", F.col("new_signups").cast("long").alias("new_signups"),
                         _rate(F.col("new_signups"), total).alias("signup_share"))


# ----------------------------------------------------------------- conversion

def _days_to_convert() -> Column:
    return days_between("first_subscription_date", "signup_date")


def kpi_conversion(dim: DataFrame, approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Signups, converted customers, conversion rate and median days to convert
    over rows without the subscription-before-signup flag.

    The median is the exact discrete one (the smallest m with at least half of
    the values <= m). Day differences span a bounded calendar range, so the
    exact aggregate keeps at most one counter per distinct day count.
    ``approximate=True`` uses a quantile sketch instead.
    """
    rows = valid_customers(dim, check_cancel=False)
    per_id = _known(rows).groupBy("customerid").agg(
        F.max(F.col("first_subscription_date").isNotNull()).alias("converted"))
    days = rows.select(_days_to_convert().alias("days")).where(F.col("days").isNotNull())
    if approximate:
        median = days.select(F.percentile_approx("days", 0.5, accuracy)).scalar()
    else:
        median = days.select(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)")).scalar()
    return per_id.agg(
        F.count(F.lit(1)).alias("total_signups"),
        _count_true(F.col("converted")).alias("converted_customers"),
    ).select(
        "total_signups", "converted_customers",
        _rate(F.col("converted_customers"), F.col("total_signups")).alias("trial_to_paid_conversion_rate"),
        median.cast("long").alias("median_days_to_convert"),
    )


def conversion_by_signup_month(dim: DataFrame) -> DataFrame:
    """``kpi_conversion`` for each calendar month holding some signup date.

    One grouped pass replaces one query per month: months come from every
    cleaned row, so a month whose rows all fail the flag shows 0 signups.
    """
    dated = dim.where(F.col("signup_date").isNotNull()).withColumn(
        "signup_month", month_start("signup_date"))
    months = dated.select("signup_month").distinct()
    rows = valid_customers(dated, check_cancel=False)
    counts = (_known(rows).groupBy("signup_month", "customerid")
              .agg(F.max(F.col("first_subscription_date").isNotNull()).alias("converted"))
              .groupBy("signup_month")
              .agg(F.count(F.lit(1)).alias("total_signups"),
                   _count_true(F.col("converted")).alias("converted_customers")))
    medians = (rows.select("signup_month", _days_to_convert().alias("days"))
               .where(F.col("days").isNotNull())
               .groupBy("signup_month")
               .agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)")
                    .cast("long").alias("median_days_to_convert")))
    out = months.join(counts, "signup_month", "left").join(medians, "signup_month", "left")
    total = F.coalesce(F.col("total_signups"), F.lit(0)).cast("long")
    conv = F.coalesce(F.col("converted_customers"), F.lit(0)).cast("long")
    return out.select("signup_month", total.alias("total_signups"), conv.alias("converted_customers"),
                      _rate(conv, total).alias("trial_to_paid_conversion_rate"),
                      "median_days_to_convert")


# ---------------------------------------------------------------------- churn

def _churn_per_customer(dim: DataFrame) -> DataFrame:
    """One row per valid customer id: subscribed, churned, and the shortest
    cancel-after-subscription gap in days over its rows."""
    gap = days_between("cancel_date", "first_subscription_date")
    return _known(valid_customers(dim)).groupBy("customerid").agg(
        F.max(F.col("first_subscription_date").isNotNull()).alias("subscribed"),
        F.max(F.col("cancel_date").isNotNull()).alias("churned"),
        F.min(gap).alias("min_gap"),
    )


def kpi_churn(dim: DataFrame, early_days: int = 30) -> DataFrame:
    """Subscribers, churned customers, churn rate, early churn (cancel at most
    ``early_days`` after subscribing) and net subscriber growth over valid
    customers. A cancel date without a subscription still counts as churned,
    so the churn rate can exceed 1."""
    per_id = _churn_per_customer(dim)
    agg = per_id.agg(
        _count_true(F.col("subscribed")).alias("total_subscribers"),
        _count_true(F.col("churned")).alias("churned_customers"),
        _count_true(F.col("min_gap") <= F.lit(early_days)).alias("early_churn_customers"),
    )
    subs = F.col("total_subscribers")
    return agg.select(
        "total_subscribers", "churned_customers",
        _rate(F.col("churned_customers"), subs).alias("churn_rate"),
        "early_churn_customers",
        _rate(F.col("early_churn_customers"), subs).alias("early_churn_rate"),
        (subs - F.col("churned_customers")).alias("net_subscriber_growth"),
    )


def churn_by_signup_month(dim: DataFrame, early_days: int = 30) -> DataFrame:
    """``kpi_churn`` per signup month of valid customers (rows without a
    signup date belong to no month): a cohort view of churn. An id whose
    rows fall in two months counts in both."""
    gap = days_between("cancel_date", "first_subscription_date")
    rows = _known(valid_customers(dim)).where(F.col("signup_date").isNotNull())
    per_id = rows.groupBy(month_start("signup_date").alias("signup_month"), "customerid").agg(
        F.max(F.col("first_subscription_date").isNotNull()).alias("subscribed"),
        F.max(F.col("cancel_date").isNotNull()).alias("churned"),
        F.min(gap).alias("min_gap"))
    agg = per_id.groupBy("signup_month").agg(
        _count_true(F.col("subscribed")).alias("total_subscribers"),
        _count_true(F.col("churned")).alias("churned_customers"),
        _count_true(F.col("min_gap") <= F.lit(early_days)).alias("early_churn_customers"))
    subs = F.col("total_subscribers")
    return agg.select("signup_month", "total_subscribers", "churned_customers",
                      _rate(F.col("churned_customers"), subs).alias("churn_rate"),
                      "early_churn_customers",
                      _rate(F.col("early_churn_customers"), subs).alias("early_churn_rate"))


def early_churn_sensitivity(dim: DataFrame, windows: tuple[int, ...] = (15, 30, 45)) -> DataFrame:
    """Early churn for several windows in one pass over the per-customer gaps."""
    per_id = _churn_per_customer(dim)
    agg = per_id.agg(
        _count_true(F.col("subscribed")).alias("total_subscribers"),
        *[_count_true(F.col("min_gap") <= F.lit(w)).alias(f"early_{i}") for i, w in enumerate(windows)],
    )
    rows = F.array(*[F.struct(F.lit(int(w)).cast("int").alias("window_days"),
                              F.col("total_subscribers").alias("total_subscribers"),
                              F.col(f"early_{i}").alias("early_churn_customers"))
                     for i, w in enumerate(windows)])
    return agg.select(F.inline(rows)).select(
        "window_days", "total_subscribers", "early_churn_customers",
        _rate(F.col("early_churn_customers"), F.col("total_subscribers")).alias("early_churn_rate"))


# ----------------------------------------------------------------- engagement

def _valid_id_multiplicity(dim: DataFrame) -> DataFrame:
    """Valid customer ids with the number of rows each has (``k``)."""
    return _known(valid_customers(dim)).groupBy("customerid").agg(F.count(F.lit(1)).alias("k"))


def kpi_engagement_summary(dim: DataFrame, fct: DataFrame) -> DataFrame:
    """Active users, total valid customers, penetration, and the mean positive
    usage per paired customer-action row.

    The left join of customer rows to usage rows is never materialised: both
    sides are reduced per customer id first (row multiplicity ``k`` on one
    side, positive sum and row count on the other), so a customer with huge
    usage or many copies costs one row after map-side combining.
    """
    k = _valid_id_multiplicity(dim)
    pos = (_known(fct).where(F.col("total_usage") > 0).groupBy("customerid")
           .agg(F.sum("total_usage").alias("pos_sum"), F.count(F.lit(1)).alias("pos_rows")))
    joined = k.join(pos, "customerid", "left")
    agg = joined.agg(
        F.count(F.col("pos_rows")).alias("active_users"),
        F.count(F.lit(1)).alias("total_customers"),
        F.sum((F.col("k") * F.col("pos_sum")).cast("decimal(38,0)")).alias("_usage"),
        F.sum(F.col("k") * F.col("pos_rows")).alias("_rows"),
    )
    return agg.select(
        "active_users", "total_customers",
        _rate(F.col("active_users"), F.col("total_customers")).alias("active_usage_penetration"),
        _rate(F.col("_usage"), F.col("_rows")).alias("avg_usage_per_active_user"),
    )


# ------------------------------------------------------------------- adoption

def kpi_feature_adoption(dim: DataFrame, fct: DataFrame) -> DataFrame:
    """Per action seen among valid customers' usage (NULL action included):
    distinct customers with positive usage, over all valid customers."""
    valid_ids = _known(valid_customers(dim)).select("customerid").distinct()
    total = F.lit(valid_ids.count()).cast("long")
    per_pair = (_known(fct).groupBy("customerid", "action_type_id")
                .agg(F.max(F.col("total_usage") > 0).alias("positive")))
    adopted = (per_pair.join(valid_ids, "customerid", "left_semi")
               .groupBy("action_type_id")
               .agg(_count_true(F.col("positive")).alias("adopting_customers")))
    return adopted.select("action_type_id", "adopting_customers", total.alias("total_customers"),
                          _rate(F.col("adopting_customers"), total).alias("feature_adoption_rate"))


def feature_adoption_by_channel(dim: DataFrame, fct: DataFrame) -> DataFrame:
    """Per channel and action: valid customers of the channel with positive
    usage of the action, over all valid customers of the channel. Usage is
    reduced per (customer, action) before it meets the customers."""
    valid = _known(valid_customers(dim)).select("channel", "customerid").distinct()
    sizes = valid.groupBy("channel").agg(F.count(F.lit(1)).alias("channel_customers"))
    per_pair = (_known(fct).groupBy("customerid", "action_type_id")
                .agg(F.max(F.col("total_usage") > 0).alias("positive")))
    adopted = (valid.join(per_pair, "customerid")
               .groupBy("channel", "action_type_id")
               .agg(_count_true(F.col("positive")).alias("adopting_customers")))
    return (adopted.join(sizes, "channel")
            .select("channel", "action_type_id", "adopting_customers", "channel_customers",
                    _rate(F.col("adopting_customers"), F.col("channel_customers")).alias("feature_adoption_rate")))


def label_actions(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``action_label`` to any rows keyed by ``action_type_id`` from a
    caller-supplied mapping; unmatched and NULL actions get NULL."""
    named = labels.select(F.col("action_type_id").cast("long").alias("action_type_id"), "action_label")
    return df.join(named, "action_type_id", "left")


def feature_adoption_labelled(adoption: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach readable action names; unmatched (and NULL) actions get NULL.

    The label table is a small lookup table; it is broadcast once its
    size is checked.
    """
    return (label_actions(adoption, labels)
            .select("action_type_id", "action_label", "adopting_customers", "total_customers",
                    "feature_adoption_rate"))


# ---------------------------------------------------------------- power users

def usage_sums(dim: DataFrame, fct: DataFrame) -> DataFrame:
    """Summed usage per valid customer id that has usage rows.

    Every usage row pairs with every valid customer row of its id, so the sum
    is the id's usage total times its row multiplicity; NULL when all of the
    id's totals are NULL.
    """
    k = _valid_id_multiplicity(dim)
    s = _known(fct).groupBy("customerid").agg(F.sum("total_usage").alias("s"))
    return k.join(s, "customerid").select("customerid", (F.col("k") * F.col("s")).alias("usage_sum"))


def _power_rows(sums: DataFrame, thresholds: list[tuple[float, Column]]) -> DataFrame:
    agg = sums.agg(
        F.count(F.lit(1)).alias("active_usage_customers"),
        *[_count_true(F.col("usage_sum") >= t).alias(f"power_{i}") for i, (_, t) in enumerate(thresholds)],
    )
    rows = F.array(*[F.struct(F.lit(float(q)).alias("quantile"), t.cast("long").alias("threshold"),
                              F.col(f"power_{i}").alias("power_users"),
                              F.col("active_usage_customers").alias("active_usage_customers"))
                     for i, (q, t) in enumerate(thresholds)])
    return (agg.where(F.col("active_usage_customers") > 0).select(F.inline(rows))
            .withColumn("power_user_rate", _rate(F.col("power_users"), F.col("active_usage_customers"))))


def power_user_sensitivity(dim: DataFrame, fct: DataFrame,
                           quantiles: tuple[float, ...] = (0.70, 0.75, 0.90)) -> DataFrame:
    """Power-user counts for several exact percentile thresholds."""
    # Stored once: thresholds and counts both read the sums.
    sums = usage_sums(dim, fct).checkpoint()
    row = discrete_quantiles(sums, "usage_sum", list(quantiles)).first()
    dtype = sums.schema["usage_sum"].dataType
    thresholds = [(q, F.lit(row[f"q_{i}"]).cast(dtype)) for i, q in enumerate(quantiles)]
    return _power_rows(sums, thresholds).select(
        "quantile", "threshold", "power_users", "active_usage_customers", "power_user_rate")


def kpi_power_users(dim: DataFrame, fct: DataFrame, quantile: float = 0.75,
                    approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Customers whose summed usage reaches the given percentile (ties
    included), over valid customers that have usage rows. Zero rows when no
    customer joins. ``approximate=True`` takes the threshold from a sketch and
    counts exactly against it."""
    sums = usage_sums(dim, fct).checkpoint()
    if approximate:
        value = sums.select(F.percentile_approx("usage_sum", quantile, accuracy)).first()[0]
    else:
        value = discrete_quantiles(sums, "usage_sum", [quantile]).first()[0]
    threshold = F.lit(value).cast(sums.schema["usage_sum"].dataType)
    return _power_rows(sums, [(quantile, threshold)]).select(
        F.col("threshold").alias("p75_usage"), "power_users", "active_usage_customers", "power_user_rate")


# ----------------------------------------------------------------- North Star

def kpi_north_star_subscriber_detail(dim: DataFrame, fct: DataFrame,
                                     core_actions: tuple[int, ...] = DEFAULT_CORE_ACTIONS) -> DataFrame:
    """One row per valid subscriber row with its cancel flag and adoption of
    each core action (summed clamped usage above 0); flags are never NULL.

    Usage is summed per customer before the join (the scan reads only the
    core actions), so the join's usage side has one row per customer.
    """
    sums = (_known(fct).where(F.col("action_type_id").isin(list(core_actions)))
            .groupBy("customerid")
            .agg(*[F.sum(F.when(F.col("action_type_id") == a, F.col("total_usage"))).alias(f"_s{a}")
                   for a in core_actions]))
    detail = left_join_keyed(subscriber_rows(dim), sums, "customerid")
    flags = [F.coalesce(F.col(f"_s{a}") > 0, F.lit(False)).alias(f"adopted_action_{a}") for a in core_actions]
    both = F.lit(True)
    for a in core_actions:
        both = both & F.coalesce(F.col(f"_s{a}") > 0, F.lit(False))
    return detail.select("customerid", "channel",
                         F.col("cancel_date").isNotNull().alias("has_cancel_date"),
                         *flags, both.alias("north_star_both_core"))
