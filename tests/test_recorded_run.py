"""A synthetic input built so that the KPI views must reproduce the one set
of published figures of an earlier run (10,000 customers, 43,630 usage rows).
Every row is made up for the test; only the aggregate figures are targets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnlens.operators import cleaning, kpis, validation

N_CUSTOMERS, N_USERS = 10_000, 9_918
CHANNELS = [("PPC", 3478), ("Direct", 2500), ("SEO", 2000), ("Sales", 1438), ("Other", 584)]
ADOPTERS = [9366, 6500, 6200, 6000, 5900, 5567, 4097]      # actions 1..7, summing to 43,630 rows
STARTS = [0, 9366, 1200, 4100, 2300, 7000, 5200]            # where each action's adopter window begins
LOW, MID = 7432, 7                                          # customers below / exactly at the 130 threshold


def customers(spark):
    cid = F.col("id") + 1
    bounds, channel = 0, None
    for name, size in CHANNELS:
        bounds += size
        channel = (F.when(cid <= bounds, name) if channel is None else channel.when(cid <= bounds, name))
    signup = F.date_add(F.lit("2024-01-01").cast("date"), (cid % 300).cast("int"))
    rank = (cid * 7919) % N_CUSTOMERS          # a bijection of the ids onto 0..9999
    subscribed = rank < 5911
    first_sub = F.when(subscribed, F.date_add(signup, (cid % 40).cast("int")))
    cancel = (F.when(rank < 457, F.date_add(first_sub, 10))
              .when(rank < 1426, F.date_add(first_sub, 60)))
    return spark.range(N_CUSTOMERS).select(cid.cast("long").alias("customerid"), signup.alias("signup_date"),
                                           channel.alias("channel"), first_sub.alias("first_subscription_date"),
                                           cancel.alias("cancel_date"))


def usage(spark):
    c = F.col("id")
    acts = F.filter(F.array(*[F.lit(a) for a in range(1, 8)]),
                    lambda a: ((c - F.element_at(F.array(*[F.lit(s) for s in STARTS]), a) + N_USERS) % N_USERS)
                    < F.element_at(F.array(*[F.lit(n) for n in ADOPTERS]), a))
    target = (F.when(c < LOW, 100).when(c < LOW + MID, 130)
              .when(c < LOW + MID + 1000, 544).otherwise(543))
    rows = spark.range(N_USERS).select((c + 1).cast("long").alias("CUSTOMERID"), acts.alias("acts"),
                                       target.alias("target"))
    exploded = rows.select("CUSTOMERID", "target", F.size("acts").alias("k"), F.posexplode("acts").alias("pos", "a"))
    value = F.when(F.col("pos") < F.col("k") - 1, 1).otherwise(F.col("target") - (F.col("k") - 1))
    return exploded.select("CUSTOMERID", F.col("a").cast("long").alias("action_type_id"),
                           value.cast("long").alias("total_usage"))


@pytest.fixture(scope="module")
def run(spark):
    cr, ur = customers(spark), usage(spark)
    return cr, ur, cleaning.dim_customers_clean(cr), cleaning.fct_usage_clean(ur)


def test_inputs_have_the_recorded_shape(run):
    cr, ur, _, _ = run
    assert (cr.count(), ur.count()) == (10_000, 43_630)
    ji = validation.check_join_integrity(cr, ur).first()
    assert (ji.distinct_usage_keys, ji.matched_usage_keys) == (9_918, 9_918)
    nulls = validation.check_nulls_customers(cr).first()
    assert (nulls.null_customerid, nulls.null_signup_date, nulls.null_channel) == (0, 0, 0)
    assert validation.check_channel_share(cr).first().signup_share_sum == pytest.approx(1.0)


def test_recorded_kpis(run):
    _, _, dim, fct = run
    shares = [r.signup_share for r in kpis.kpi_signup_channel(dim).collect()]
    assert round(min(shares), 4) == 0.0584 and round(max(shares), 4) == 0.3478
    conv = kpis.kpi_conversion(dim).first()
    assert (conv.total_signups, conv.converted_customers) == (10_000, 5_911)
    churn = kpis.kpi_churn(dim).first()
    assert (churn.total_subscribers, churn.churned_customers, churn.early_churn_customers,
            churn.net_subscriber_growth) == (5_911, 1_426, 457, 4_485)
    assert round(churn.churn_rate, 6) == 0.241245 and round(churn.early_churn_rate, 6) == 0.077313
    eng = kpis.kpi_engagement_summary(dim, fct).first()
    assert (eng.active_users, eng.total_customers) == (9_918, 10_000)
    assert round(eng.avg_usage_per_active_user, 4) == 47.9305
    rates = [r.feature_adoption_rate for r in kpis.kpi_feature_adoption(dim, fct).collect()]
    assert len(rates) == 7 and round(min(rates), 4) == 0.4097 and round(max(rates), 4) == 0.9366
    power = kpis.kpi_power_users(dim, fct).first()
    assert (power.p75_usage, power.power_users, power.active_usage_customers) == (130, 2_486, 9_918)
    assert round(power.power_user_rate, 6) == 0.250655
