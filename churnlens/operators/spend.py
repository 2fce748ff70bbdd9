"""Marketing spend against acquisition and revenue, and billing against subscriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from churnlens.functions.dates import month_start
from churnlens.functions.joins import left_join_keyed
from churnlens.functions.text import normalize_channel


def _spent(spend: DataFrame) -> DataFrame:
    return (spend.select(normalize_channel("channel").alias("channel"),
                         month_start("spend_month").alias("month_start"), "spend_usd")
            .groupBy("channel", "month_start").agg(F.sum("spend_usd").alias("spend_usd")))


def _usd(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("decimal(24,2)")


def channel_cac(spend: DataFrame, dim: DataFrame) -> DataFrame:
    """Per normalised channel and month: spend, new signups, new subscribers
    and the cost of each. Both sides are aggregated before the full join."""
    signups = (dim.where(F.col("signup_date").isNotNull() & F.col("customerid").isNotNull())
               .groupBy("channel", month_start("signup_date").alias("month_start"), "customerid")
               .agg(F.max(F.col("first_subscription_date").isNotNull()).alias("subscribed"))
               .groupBy("channel", "month_start")
               .agg(F.count(F.lit(1)).alias("new_signups"), F.count_if("subscribed").alias("new_subscribers")))
    months_only = (dim.where(F.col("signup_date").isNotNull())
                   .select("channel", month_start("signup_date").alias("month_start")).distinct())
    acquired = months_only.join(signups, ["channel", "month_start"], "left")
    joined = _spent(spend).join(acquired, ["channel", "month_start"], "full")
    amount = _usd("spend_usd")
    signups_n = F.coalesce(F.col("new_signups"), F.lit(0)).cast("long")
    subs_n = F.coalesce(F.col("new_subscribers"), F.lit(0)).cast("long")
    return joined.select(
        "channel", "month_start", amount.alias("spend_usd"), signups_n.alias("new_signups"),
        subs_n.alias("new_subscribers"),
        F.try_divide(amount.cast("double"), signups_n.cast("double")).alias("cost_per_signup"),
        F.try_divide(amount.cast("double"), subs_n.cast("double")).alias("cost_per_subscriber"))


def acquisition(customers_raw: DataFrame) -> DataFrame:
    """(customerid, channel, signup_date): where each customer was acquired.

    A customer is placed once, by the row with the earliest signup date (ties:
    the smallest channel label).
    """
    return (customers_raw.where(F.col("customerid").isNotNull() & F.col("signup_date").isNotNull())
            .groupBy("customerid")
            .agg(F.min(F.struct("signup_date", normalize_channel("channel").alias("channel"))).alias("first"))
            .select("customerid", "first.channel", "first.signup_date"))


def channel_roi(spend: DataFrame, customers_raw: DataFrame, revenue: DataFrame) -> DataFrame:
    """Per channel and month: spend, the customers placed there and their revenue to date.

    Revenue is summed per customer before the join.
    """
    billed = (revenue.where(F.col("customerid").isNotNull())
              .groupBy("customerid").agg(F.sum("revenue_usd").alias("revenue_usd")))
    earned = (acquisition(customers_raw).join(billed, "customerid", "left")
              .groupBy("channel", month_start("signup_date").alias("month_start"))
              .agg(F.count(F.lit(1)).alias("customers"), F.sum("revenue_usd").alias("revenue_usd")))
    both = _spent(spend).join(earned, ["channel", "month_start"], "full").select(
        "channel", "month_start", _usd("spend_usd").alias("spend_usd"),
        F.coalesce("customers", F.lit(0)).alias("customers"), _usd("revenue_usd").alias("revenue_usd"))
    return both.withColumn("roi", F.try_divide((F.col("revenue_usd") - F.col("spend_usd")).cast("double"),
                                               F.col("spend_usd").cast("double")))


def revenue_reconciliation(customers_raw: DataFrame, revenue: DataFrame) -> DataFrame:
    """Billed amounts that the customer's dates don't explain, and subscribers never billed.

    Each amount gets the first reason that holds. Customers shrink to one row
    each before the join, and amounts without a customer never meet it.
    """
    dates = (customers_raw.where(F.col("customerid").isNotNull()).groupBy("customerid")
             .agg(F.min("first_subscription_date").alias("_subscribed"), F.max("cancel_date").alias("_cancelled"))
             .withColumn("_known", F.lit(True)))
    month = month_start("revenue_month")
    reason = (F.when(F.col("customerid").isNull(), "missing_customer")
              .when(F.col("_known").isNull(), "unknown_customer")
              .when(F.col("_subscribed").isNull(), "never_subscribed")
              .when(month < month_start("_subscribed"), "before_subscription")
              .when((F.col("revenue_usd") > 0) & (month > month_start("_cancelled")), "after_cancel"))
    columns = ["revenue_id", "customerid", "revenue_month", "revenue_usd"]
    unexplained = (left_join_keyed(revenue, dates, "customerid").select(reason.alias("reason"), *columns)
                   .where(F.col("reason").isNotNull()))
    billed = revenue.where(F.col("customerid").isNotNull()).select("customerid").distinct()
    never = (dates.where(F.col("_subscribed").isNotNull()).join(billed, "customerid", "left_anti")
             .select(F.lit("never_billed").alias("reason"), "customerid"))
    return unexplained.unionByName(never, allowMissingColumns=True)
