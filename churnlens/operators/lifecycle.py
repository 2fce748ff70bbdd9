"""How subscriptions and active users come and go over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from churnlens.functions.dates import days_between, month_start, utc_date
from churnlens.functions.joins import left_join_keyed
from churnlens.operators import drivers, model
from churnlens.operators.cleaning import dim_customers_clean, subscriber_rows, valid_customers
from churnlens.operators.cohorts import CORE_ACTIONS
from churnlens.operators.spend import acquisition

AS_OF = "2026-04-11"


def churn_survival_curve(customers_raw: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Share of subscriptions still running after n days, per channel.

    A subscription that still runs counts as long as it has been observed: it is
    at risk up to its present length and leaves without a cancellation. Rows are
    first summed per channel and length, so a channel's window has at most one
    row for each day.
    """
    today = F.lit(as_of).cast("date")
    ended = F.coalesce(F.col("cancel_date") <= today, F.lit(False))
    lengths = (subscriber_rows(dim_customers_clean(customers_raw)).where(F.col("first_subscription_date") <= today)
               .select("channel", ended.alias("ended"),
                       days_between(F.when(ended, F.col("cancel_date")).otherwise(today),
                                    "first_subscription_date").cast("long").alias("days"))
               .groupBy("channel", "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("ended").alias("cancelled")))
    by_length = Window.partitionBy("channel").orderBy("days")
    longer = Window.partitionBy("channel").orderBy(F.desc("days"))
    return (lengths.withColumn("at_risk", F.sum("n").over(longer))
            .where(F.col("cancelled") > 0)
            .withColumn("still_subscribed", F.product(1 - F.col("cancelled") / F.col("at_risk")).over(by_length))
            .select("channel", "days", "at_risk", "cancelled", "still_subscribed"))


def active_user_growth(customers_raw: DataFrame, deduped: DataFrame) -> DataFrame:
    """New, retained, returned and lost active users per acquisition channel and month.

    A customer has at most one row for each month before its months are put in
    order, however many events it has.
    """
    active = (deduped.where(F.col("customerid").isNotNull() & (F.col("usage_count") > 0))
              .select("customerid", month_start(utc_date("event_time")).alias("month_start")).distinct())
    last = active.agg(F.max("month_start")).scalar()
    months = Window.partitionBy("customerid").orderBy("month_start")
    before, after = (step("month_start").over(months) for step in (F.lag, F.lead))
    next_month = F.add_months("month_start", 1)
    kind = (F.when(F.col("before").isNull(), "new")
            .when(F.add_months("before", 1) == F.col("month_start"), "retained").otherwise("returned"))
    left = F.coalesce(F.col("after") > next_month, F.lit(True)) & (next_month <= last)
    moves = (active.select("*", before.alias("before"), after.alias("after"))
             .select("customerid", F.explode(F.array_compact(F.array(
                 F.struct("month_start", kind.alias("kind")),
                 F.when(left, F.struct(next_month.alias("month_start"), F.lit("lost").alias("kind")))))).alias("move")))
    counts = (moves.join(acquisition(customers_raw), "customerid", "left")
              .groupBy(F.coalesce("channel", F.lit("Unknown")).alias("channel"), "move.month_start")
              .agg(*[F.count_if(F.col("move.kind") == k).alias(f"{k}_users")
                     for k in ("new", "retained", "returned", "lost")]))
    new, retained, returned, lost = (F.col(f"{k}_users") for k in ("new", "retained", "returned", "lost"))
    return counts.select("channel", "month_start", (new + retained + returned).alias("active_users"), new, retained,
                         returned, lost, (new + returned - lost).alias("net_growth"))


def events_with_status(customers_raw: DataFrame, deduped: DataFrame) -> DataFrame:
    """Every event with its customer's subscription status on that day: ``none``,
    ``trial``, ``paid`` or ``cancelled``."""
    days = (valid_customers(dim_customers_clean(customers_raw)).where(F.col("customerid").isNotNull())
            .groupBy("customerid").agg(F.min("signup_date").alias("_signup"),
                                       F.min("first_subscription_date").alias("_paid"),
                                       F.min("cancel_date").alias("_cancelled")))
    day = utc_date("event_time")
    status = (F.when(F.col("_cancelled") <= day, "cancelled").when(F.col("_paid") <= day, "paid")
              .when(F.col("_signup") <= day, "trial").otherwise("none"))
    return left_join_keyed(deduped, days, "customerid").select(*deduped.columns, status.alias("status"))


def usage_by_status(with_status: DataFrame) -> DataFrame:
    """Events, customers and usage per subscription status and action; summed
    per customer first, so that no distinct count is needed."""
    per_customer = with_status.groupBy("status", "action_type_id", "customerid").agg(
        F.count(F.lit(1)).alias("events"), F.sum("usage_count").alias("usage"),
        F.max(F.coalesce(F.col("usage_count") > 0, F.lit(False))).alias("used"))
    return per_customer.groupBy("status", "action_type_id").agg(
        F.sum("events").alias("events"), F.count_if(F.col("used") & F.col("customerid").isNotNull()).alias("customers"),
        F.coalesce(F.sum("usage"), F.lit(0)).alias("total_usage"))


def early_core_action_retention(customers_raw: DataFrame, usage_events: DataFrame, deduped: DataFrame,
                                early_days: int = 30, follow_days: int = 180, as_of: str = AS_OF) -> DataFrame:
    """Do subscribers who take up the core actions early cancel less afterwards?

    Only subscriptions whose first days are covered by events, and which have
    been watched for ``follow_days``, are followed. Usage after the early days
    plays no part, so the groups are known before anyone in them cancels. The
    adjusted rate weighs each channel alike in all groups.
    """
    start, cancel = F.col("first_subscription_date"), F.col("cancel_date")
    first_event = usage_events.agg(F.min(utc_date("event_time"))).scalar()
    followed = (subscriber_rows(dim_customers_clean(customers_raw))
                .where((start >= first_event) & (start <= F.date_sub(F.lit(as_of).cast("date"), follow_days))
                       & (cancel.isNull() | (cancel > F.date_add(start, early_days))))
                .select("customerid", "channel", start.alias("start"),
                        F.coalesce(cancel <= F.date_add(start, follow_days), F.lit(False)).alias("churned"))
                # The flags depend on the customer and the start alone, whatever the number of rows.
                .withColumn("key", F.when(F.col("customerid").isNotNull(), F.struct("customerid", "start"))))
    daily = (deduped.where(F.col("action_type_id").isin(*CORE_ACTIONS) & F.col("customerid").isNotNull())
             .groupBy("customerid", "action_type_id", utc_date("event_time").alias("day"))
             .agg(F.sum("usage_count").alias("usage")))
    starts = followed.where(F.col("key").isNotNull()).select("customerid", "start", "key").distinct()
    adopted = (daily.join(starts, "customerid")
               .where(F.col("day").between(F.col("start"), F.date_add("start", early_days))).groupBy("key")
               .agg(*[(F.sum(F.when(F.col("action_type_id") == a, F.col("usage"))) > 0).alias(f"used_{a}")
                      for a in CORE_ACTIONS]))
    one, other = (F.coalesce(f"used_{a}", F.lit(False)) for a in CORE_ACTIONS)
    group = (F.when(one & other, "both").when(one, f"action_{CORE_ACTIONS[0]}_only")
             .when(other, f"action_{CORE_ACTIONS[1]}_only").otherwise("none"))
    per_channel = (left_join_keyed(followed, adopted, "key").groupBy(group.alias("adopted"), "channel")
                   .agg(F.count(F.lit(1)).alias("n"), F.count_if("churned").alias("churned")))
    weight = F.sum("n").over(Window.partitionBy("channel"))
    return (per_channel.withColumn("weight", weight).groupBy("adopted")
            .agg(F.sum("n").alias("subscribers"), F.sum("churned").alias("churned"),
                 (F.sum(F.col("churned") / F.col("n") * F.col("weight")) / F.sum("weight")).alias("adjusted_churn_rate"))
            .select("adopted", "subscribers", "churned", (F.col("churned") / F.col("subscribers")).alias("churn_rate"),
                    "adjusted_churn_rate"))


def subscriber_snapshots(customers_raw: DataFrame, deduped: DataFrame, actions: list[int], as_of: str = AS_OF,
                         horizon: int = 90, past: int = 4) -> DataFrame:
    """Subscribers on ``as_of`` and on days 1 to ``past`` horizons before it, as they were known then.

    One row per subscriber row and ``day``, with adoption flags of the horizon
    before that day, tenure, and ``churn_proxy`` = 1 for a cancellation within
    the next horizon. The windows of two days never overlap, so each event
    belongs to one day and is read once.
    """
    today = F.lit(as_of).cast("date")
    days = F.array(*[F.date_sub(today, i * horizon) for i in range(past + 1)])
    cancel = F.col("cancel_date")
    rows = (drivers.churn_labels(customers_raw).where(F.col("signup_date").isNotNull())
            .withColumn("day", F.explode(days))
            .where((F.col("first_subscription_date") <= F.col("day")) & (cancel.isNull() | (cancel > F.col("day"))))
            .select("customerid", "channel", "day", days_between("day", "signup_date").cast("long")
                    .alias("tenure_days_since_signup"),
                    F.coalesce(cancel <= F.date_add("day", horizon), F.lit(False)).cast("int").alias("churn_proxy"))
            .withColumn("key", F.when(F.col("customerid").isNotNull(), F.struct("customerid", "day"))))
    back = F.floor((F.datediff(today, utc_date("event_time")) - 1) / horizon).cast("int")
    known = (deduped.where(F.col("customerid").isNotNull() & F.col("action_type_id").isin(actions))
             .withColumn("back", back).where(F.col("back").between(0, past))
             .withColumn("day", F.date_sub(today, F.col("back") * horizon))
             .where(utc_date("ingested_at") < F.col("day"))
             .groupBy("customerid", "day")
             .agg(*[(F.sum(F.when(F.col("action_type_id") == a, F.col("usage_count"))) > 0).alias(f"_used_{a}")
                    for a in actions])
             .withColumn("key", F.struct("customerid", "day")).drop("customerid", "day"))
    flags = [F.coalesce(f"_used_{a}", F.lit(False)).cast("int").alias(f"action_adopt_{a}") for a in actions]
    return left_join_keyed(rows, known, "key").select(
        "customerid", "channel", "day", "tenure_days_since_signup", "churn_proxy", *flags)


def churn_early_warning(snapshots: DataFrame, actions: list[int], as_of: str = AS_OF) -> DataFrame:
    """Each present subscriber's probability of cancelling within the next
    horizon, by a model of the earlier days' subscribers and what became of them."""
    now = F.col("day") == F.lit(as_of).cast("date")
    fitted = model.fit_churn_model(snapshots.where(~now), actions)
    return fitted.with_probability(snapshots.where(now)).select("customerid", "churn_probability")
