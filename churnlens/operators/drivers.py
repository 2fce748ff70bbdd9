"""Churn-driver features: labels, per-action usage, adoption flags, tenure,
adoption lift, scaling, one-hot channels and class weights.

This analysis reads the raw tables on purpose: no DQ filter, trim, title
case or clamping, so a usage of +5 and -5 sums to 0 and is not adoption.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from churnlens.functions.joins import left_join_keyed
from churnlens.functions.ordered import row_numbers

SNAPSHOT_DATE = "2026-04-11"


def action_ids(labels: DataFrame) -> list[int]:
    """Sorted action ids of the action label table (a fixed-size lookup table)."""
    return sorted(int(r[0]) for r in labels.select("action_type_id").distinct()
                  .where(F.col("action_type_id").isNotNull()).collect())


def churn_labels(customers_raw: DataFrame) -> DataFrame:
    """Subscribers (raw rows with a first subscription date), NULL channel as
    ``Unknown`` and ``churn_proxy`` = 1 when a cancel date is present."""
    return customers_raw.where(F.col("first_subscription_date").isNotNull()).select(
        F.col("customerid").cast("long").alias("customerid"), "signup_date",
        F.coalesce(F.col("channel"), F.lit("Unknown")).alias("channel"),
        "first_subscription_date", "cancel_date",
        F.col("cancel_date").isNotNull().cast("int").alias("churn_proxy"))


def action_usage_pivot(labelled: DataFrame, usage_raw: DataFrame, actions: list[int]) -> DataFrame:
    """One ``action_usage_<a>`` column per action: raw usage summed per id.

    Each usage row pairs with every labelled row of its id, so an id on k
    rows gets k times its sums on each row. Usage is summed per id first
    (map-side combining), then scaled by k, then joined back: the pairing is
    never materialised.
    """
    sums = (usage_raw.where(F.col("CUSTOMERID").isNotNull() & F.col("action_type_id").isin(actions))
            .groupBy(F.col("CUSTOMERID").alias("customerid"))
            .agg(*[F.sum(F.when(F.col("action_type_id") == a, F.col("total_usage"))).alias(f"_u{a}")
                   for a in actions]))
    k = labelled.where(F.col("customerid").isNotNull()).groupBy("customerid").agg(
        F.count(F.lit(1)).alias("_k"))
    scaled = sums.join(k, "customerid").select(
        "customerid", *[(F.col(f"_u{a}") * F.col("_k")).alias(f"_u{a}") for a in actions])
    return left_join_keyed(labelled, scaled, "customerid").select(
        *[F.col(c) for c in labelled.columns],
        *[F.coalesce(F.col(f"_u{a}"), F.lit(0)).cast("long").alias(f"action_usage_{a}") for a in actions])


def adoption_flags(wide: DataFrame, actions: list[int]) -> DataFrame:
    """``action_adopt_<a>`` = 1 when that action's summed usage is above 0."""
    return wide.withColumns({f"action_adopt_{a}": (F.col(f"action_usage_{a}") > 0).cast("int")
                             for a in actions})


def tenure_days(df: DataFrame, as_of: str | dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Days from signup to the snapshot date, also for cancelled customers."""
    return df.withColumn("tenure_days_since_signup",
                         F.datediff(F.lit(as_of).cast("date"), F.col("signup_date")).cast("long"))


def churn_feature_table(customers_raw: DataFrame, usage_raw: DataFrame, actions: list[int],
                        as_of: str | dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Labels, per-action usage and adoption flags, and tenure per subscriber row."""
    wide = action_usage_pivot(churn_labels(customers_raw), usage_raw, actions)
    return tenure_days(adoption_flags(wide, actions), as_of)


def churn_population_summary(labelled: DataFrame, usage_raw: DataFrame) -> DataFrame:
    """Subscribers, churned and not churned rows, and the sorted action ids
    seen in the subscribers' usage."""
    ids = labelled.where(F.col("customerid").isNotNull()).select("customerid").distinct()
    observed = (usage_raw.where(F.col("action_type_id").isNotNull() & F.col("CUSTOMERID").isNotNull())
                .select(F.col("CUSTOMERID").alias("customerid"), "action_type_id").distinct()
                .join(ids, "customerid", "left_semi").select("action_type_id").distinct())
    acts = observed.select(F.array_sort(F.collect_list("action_type_id"))).scalar()
    return labelled.agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.count_if(F.col("churn_proxy") == 1).alias("churned"),
        F.count_if(F.col("churn_proxy") == 0).alias("not_churned"),
    ).select("subscribers", "churned", "not_churned",
             F.coalesce(acts, F.array().cast("array<bigint>")).alias("actions_observed"))


def _rate(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def adoption_lift(features: DataFrame, actions: list[int]) -> DataFrame:
    """Per action: adopters among churned and not churned rows, the adoption
    rate in each class and ``lift`` = not-churned rate minus churned rate.

    One pass computes every count; the per-action rows are then unpacked
    from that single row.
    """
    churned, kept = F.col("churn_proxy") == 1, F.col("churn_proxy") == 0
    counts = features.agg(
        F.count_if(churned).alias("n_churned"), F.count_if(kept).alias("n_kept"),
        *[F.count_if(churned & (F.col(f"action_adopt_{a}") == 1)).alias(f"c_{a}") for a in actions],
        *[F.count_if(kept & (F.col(f"action_adopt_{a}") == 1)).alias(f"k_{a}") for a in actions])
    rows = F.array(*[F.struct(F.lit(a).cast("long").alias("action_type_id"),
                              F.col(f"c_{a}").alias("adopters_churned"),
                              F.col(f"k_{a}").alias("adopters_not_churned"),
                              _rate(F.col(f"c_{a}"), F.col("n_churned")).alias("p_adopt_given_churned"),
                              _rate(F.col(f"k_{a}"), F.col("n_kept")).alias("p_adopt_given_not_churned"))
                     for a in actions])
    return (counts.select(F.inline(rows))
            .withColumn("lift", F.col("p_adopt_given_not_churned") - F.col("p_adopt_given_churned"))
            .orderBy(F.col("lift").desc_nulls_last(), "action_type_id"))


def training_rows(features: DataFrame) -> DataFrame:
    """Rows the model trains on: those with a known tenure."""
    return features.where(F.col("tenure_days_since_signup").isNotNull())


def numeric_features(actions: list[int]) -> list[str]:
    return [f"action_adopt_{a}" for a in actions] + ["tenure_days_since_signup"]


def scaler_stats(training: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column (one small row)."""
    row = training.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{i}") for i, c in enumerate(cols)],
                       *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{i}") for i, c in enumerate(cols)]
                       ).first()
    return {c: (row[f"m_{i}"], row[f"s_{i}"]) for i, c in enumerate(cols)}


def zscore(col: str, mean: float | None, std: float | None) -> Column:
    """(value - mean) / deviation, 0 when the deviation is 0."""
    if mean is None or not std:
        return F.lit(0.0)
    return (F.col(col).cast("double") - F.lit(float(mean))) / F.lit(float(std))


def standardize(stats: dict[str, tuple[float, float]]) -> list[Column]:
    """``z_<c>`` for each column with its training mean and deviation."""
    return [zscore(c, mean, std).alias(f"z_{c}") for c, (mean, std) in stats.items()]


def feature_standardize(features: DataFrame, actions: list[int]) -> DataFrame:
    """Z-scores of the adoption flags and tenure over the training rows."""
    training = training_rows(features)
    stats = scaler_stats(training, numeric_features(actions))
    return training.select("customerid", "churn_proxy", *standardize(stats))


def channel_numbers(training: DataFrame) -> DataFrame:
    """(channel, channel_number): the distinct channel texts of the training
    rows, numbered from 0 in code-point order."""
    return row_numbers(training.select("channel").distinct(), "channel", "channel_number")


def numbered_channels(training: DataFrame, numbers: DataFrame) -> DataFrame:
    """Training rows with their ``channel_number``.

    The few channels come to the rows: dealt by channel, most rows would end up in a few tasks.
    """
    return training.join(F.broadcast(numbers), "channel")


def channel_one_hot(features: DataFrame) -> DataFrame:
    """Array with 1.0 at the number of the row's channel and 0.0 elsewhere; no
    category is dropped."""
    training = training_rows(features).select("customerid", "channel")
    numbers = channel_numbers(training)
    one = F.transform(F.sequence(F.lit(0), F.lit(numbers.count() - 1)),
                      lambda i: F.when(i == F.col("channel_number"), F.lit(1.0)).otherwise(F.lit(0.0)))
    return numbered_channels(training, numbers).select("customerid", "channel", one.alias("channel_onehot"))


def class_weight_column(training: DataFrame, label: str = "churn_proxy") -> Column:
    """n / (2 * n_c) for the row's class, from one aggregate row."""
    n, n1, n0 = training.agg(F.count(F.lit(1)), F.count_if(F.col(label) == 1),
                             F.count_if(F.col(label) == 0)).first()
    return F.when(F.col(label) == 1, F.lit(n / (2.0 * n1) if n1 else None)) \
        .otherwise(F.lit(n / (2.0 * n0) if n0 else None)).cast("double")


def balanced_weights(features: DataFrame) -> DataFrame:
    training = training_rows(features)
    return training.select("customerid", "churn_proxy", class_weight_column(training).alias("class_weight"))
