"""Dashboard slices of the North Star subscriber detail.

Every slice is an aggregate over the (optionally channel-filtered) detail
rows; only the aggregated rows or the bounded preview reach the client.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

FLAG_SHARES = [("north_star", "north_star_both_core"), ("adopt_action_1", "adopted_action_1"),
               ("adopt_action_3", "adopted_action_3"), ("churn_proxy", "has_cancel_date")]


def _share(flag: str) -> Column:
    return F.avg(F.col(flag).cast("double"))


def filter_channels(detail: DataFrame, channels: Sequence[str] | None = None) -> DataFrame:
    """Rows whose channel is one of ``channels`` (all rows when None).

    An empty choice is an error, as on the dashboard.
    """
    if channels is None:
        return detail
    chosen = list(channels)
    if not chosen:
        raise ValueError("choose at least one channel")
    return detail.where(F.col("channel").isin(chosen))


def channel_options(detail: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL channels."""
    return detail.select("channel").where(F.col("channel").isNotNull()).distinct().orderBy("channel")


def north_star_headline(detail: DataFrame) -> DataFrame:
    """Subscriber rows and the shares of each flag; NULL shares on no rows."""
    return detail.agg(F.count(F.lit(1)).alias("subscribers"),
                      *[_share(flag).alias(name) for name, flag in FLAG_SHARES])


def north_star_by_channel(detail: DataFrame) -> DataFrame:
    """Per-channel shares, with the overall North Star share on every row,
    ascending by North Star share then channel."""
    overall = detail.select(_share("north_star_both_core")).scalar()
    return (detail.groupBy("channel")
            .agg(F.count("customerid").alias("subscribers"),
                 *[_share(flag).alias(name) for name, flag in FLAG_SHARES])
            .withColumn("overall_north_star", overall)
            .orderBy(F.col("north_star").asc_nulls_last(), F.col("channel").asc_nulls_last()))


def subscriber_volume_by_channel(detail: DataFrame) -> DataFrame:
    """Rows with a customer id per channel, ascending by volume then channel."""
    return (detail.groupBy("channel").agg(F.count("customerid").alias("subscribers"))
            .orderBy("subscribers", F.col("channel").asc_nulls_last()))


def north_star_by_churn(detail: DataFrame) -> DataFrame:
    """North Star share among rows without and with a cancel date, and the
    share of rows with one; an empty side gives NULL."""
    ns = F.col("north_star_both_core").cast("double")
    cancelled = F.col("has_cancel_date")
    return detail.agg(F.avg(F.when(~cancelled, ns)).alias("north_star_not_churned"),
                      F.avg(F.when(cancelled, ns)).alias("north_star_churned"),
                      _share("has_cancel_date").alias("churn_proxy"))


def subscriber_preview(detail: DataFrame, n: int = 200) -> DataFrame:
    """The first ``n`` rows by customer id (NULL last), channel and flag.

    ``orderBy().limit()`` plans as a per-partition top-n followed by a merge
    of at most ``n`` rows per partition, never a full sort.
    """
    return (detail.select("customerid", "channel", "north_star_both_core")
            .orderBy(F.col("customerid").asc_nulls_last(), F.col("channel").asc_nulls_last(),
                     F.col("north_star_both_core").asc_nulls_last())
            .limit(n))
