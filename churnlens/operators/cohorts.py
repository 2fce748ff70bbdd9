"""Monthly engagement and onboarding, from event-level usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from churnlens.functions.dates import days_between, month_start, utc_date
from churnlens.operators.cleaning import dim_customers_clean, valid_customers

CORE_ACTIONS = (1, 3)


def _monthly_usage(deduped: DataFrame) -> DataFrame:
    """Per month and customer: usage summed over actions, and its positive part.

    An action whose sum is negative counts as 0, as in the cleaned usage table.
    """
    month = month_start(utc_date("event_time"))
    by_action = (deduped.where(F.col("customerid").isNotNull())
                 .groupBy(month.alias("month_start"), "customerid", "action_type_id")
                 .agg(F.greatest(F.coalesce(F.sum("usage_count"), F.lit(0)), F.lit(0)).alias("total")))
    return by_action.groupBy("month_start", "customerid").agg(
        F.sum("total").alias("total"), F.count_if(F.col("total") > 0).alias("positive_rows"))


def _power_users(sums: DataFrame) -> DataFrame:
    """Per month: the exact 75th percentile of ``usage_sum`` and who reaches it.

    Customers are counted per distinct sum first, and running counts over
    those find the threshold.
    """
    by_sum = sums.groupBy("month_start", "usage_sum").agg(F.count(F.lit(1)).alias("n"))
    totals = sums.groupBy("month_start").agg(F.count(F.lit(1)).alias("active_usage_customers"))
    upto = F.sum("n").over(Window.partitionBy("month_start").orderBy("usage_sum")
                           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    reached = F.col("upto") * 4 >= F.col("active_usage_customers") * 3
    return (by_sum.withColumn("upto", upto).join(totals, "month_start").where(reached)
            .groupBy("month_start", "active_usage_customers")
            .agg(F.min("usage_sum").alias("p75_usage"), F.sum("n").alias("power_users")))


def monthly_engagement_kpis(customers_raw: DataFrame, deduped: DataFrame) -> DataFrame:
    """Engagement and power users of each month with an event.

    A month's customers are the valid customer rows that signed up by its end;
    its usage is that of its own events. Customers on several rows weigh as
    often, as in the lifetime KPIs.
    """
    signed_up = (valid_customers(dim_customers_clean(customers_raw))
                 .where(F.col("customerid").isNotNull() & F.col("signup_date").isNotNull())
                 .groupBy("customerid", month_start("signup_date").alias("signup_month"))
                 .agg(F.count(F.lit(1)).alias("k")))
    used = (_monthly_usage(deduped).join(signed_up, "customerid")
            .where(F.col("signup_month") <= F.col("month_start"))
            .groupBy("month_start", "customerid", "total", "positive_rows").agg(F.sum("k").alias("k"))
            .withColumn("usage_sum", F.col("k") * F.col("total")))
    engaged = used.groupBy("month_start").agg(
        F.count_if(F.col("positive_rows") > 0).alias("active_users"),
        F.sum(F.col("usage_sum").cast("decimal(38,0)")).alias("usage"),
        F.sum(F.col("k") * F.col("positive_rows")).alias("usage_rows"))
    months = deduped.select(month_start(utc_date("event_time")).alias("month_start")).distinct()
    newcomers = (signed_up.groupBy("customerid").agg(F.min("signup_month").alias("signup_month"))
                 .groupBy("signup_month").agg(F.count(F.lit(1)).alias("newcomers")))
    # Both sides have one row for each calendar month.
    customers = (months.join(newcomers, F.col("signup_month") <= F.col("month_start"), "left")
                 .groupBy("month_start").agg(F.coalesce(F.sum("newcomers"), F.lit(0)).alias("total_customers")))
    return (customers.join(engaged, "month_start", "left").join(_power_users(used), "month_start", "left")
            .select("month_start", F.coalesce("active_users", F.lit(0)).alias("active_users"), "total_customers",
                    F.try_divide(F.coalesce("active_users", F.lit(0)).cast("double"),
                                 F.col("total_customers").cast("double")).alias("active_usage_penetration"),
                    F.try_divide(F.col("usage").cast("double"),
                                 F.col("usage_rows").cast("double")).alias("avg_usage_per_active_user"),
                    "p75_usage", "power_users", "active_usage_customers",
                    F.try_divide(F.col("power_users").cast("double"),
                                 F.col("active_usage_customers").cast("double")).alias("power_user_rate")))


def core_action_onboarding(customers_raw: DataFrame, usage_events: DataFrame, deduped: DataFrame) -> DataFrame:
    """How many customers of each signup month reach each core action, and both, and after how many days.

    Only customers who signed up since the first event count, as earlier first
    uses are unknown. Events shrink to one row per customer, action and day
    before they meet the customers.
    """
    first_action, second_action = CORE_ACTIONS
    start = usage_events.agg(F.min(utc_date("event_time"))).scalar()
    joined = (customers_raw.where(F.col("customerid").isNotNull())
              .groupBy("customerid").agg(F.min("signup_date").alias("signup_day"))
              .where(F.col("signup_day") >= start))
    days = (deduped.where(F.col("action_type_id").isin(*CORE_ACTIONS) & (F.col("usage_count") > 0))
            .select("customerid", "action_type_id", utc_date("event_time").alias("day")).distinct())
    reached = (days.join(joined, "customerid").where(F.col("day") >= F.col("signup_day")).groupBy("customerid")
               .agg(*[F.min(F.when(F.col("action_type_id") == a, F.col("day"))).alias(f"day_{a}")
                      for a in CORE_ACTIONS]))
    one, other = F.col(f"day_{first_action}"), F.col(f"day_{second_action}")
    both = F.when(one.isNotNull() & other.isNotNull(), F.greatest(one, other))
    milestones = F.array(*[F.struct(F.lit(name).alias("milestone"), day.alias("day")) for name, day in (
        (f"action_{first_action}", one), (f"action_{second_action}", other), ("both_core", both))])
    taken = (joined.join(reached, "customerid", "left")
             .select("signup_day", month_start("signup_day").alias("cohort_month"), F.inline(milestones))
             .withColumn("days", days_between("day", "signup_day")))
    return (taken.groupBy("cohort_month", "milestone")
            .agg(F.count(F.lit(1)).alias("customers"), F.count("days").alias("reached"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)").cast("long").alias("median_days"))
            .select("cohort_month", "milestone", "customers", "reached",
                    (F.col("reached") / F.col("customers")).alias("reach_rate"), "median_days"))
