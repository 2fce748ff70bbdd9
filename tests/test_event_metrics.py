"""Event, cohort and channel metrics on a few made-up rows, with the expected rows written out."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnlens.operators import cleaning, events, kpis, spend
from tests.helpers import assert_same_rows

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)

# Made up: customers 1 and 2 join in January through one channel, 3 and 4 in February.
CUSTOMERS = [
    (1, "2024-01-05", "ads", "2024-01-10", None),
    (2, "2024-01-20", " Ads", None, None),
    (3, "2024-02-03", None, "2024-02-05", "2024-02-20"),
    (4, "2024-02-10", "seo", "2024-02-10", "2024-05-01"),
]

# Made up: event 1 is delivered twice, the last four break a rule.
EVENTS = [
    (1, 1, "App", 1, "2024-01-15 10:00:00", 3, "2024-01-15 10:00:30"),
    (1, 1, "App", 1, "2024-01-15 10:00:00", 3, "2024-01-15 12:00:00"),
    (2, 1, " app ", 3, "2024-01-16 09:00:00", 2, "2024-01-16 09:30:00"),
    (3, 2, "App", 1, "2024-01-16 23:00:00", 1, "2024-01-18 23:00:00"),
    (4, 3, "Web", 1, "2024-02-05 08:00:00", 4, "2024-02-05 08:00:10"),
    (5, 3, "Web", 3, "2024-02-06 08:00:00", -1, "2024-02-06 08:00:00"),
    (6, 1, "Web", 1, "2024-02-07 08:00:00", 5, "2024-02-07 07:59:50"),
    (7, None, "Web", 1, "2024-02-07 09:00:00", 5, "2024-02-17 09:00:00"),
    (8, 99, "Web", 9, "2024-02-07 10:00:00", 1, "2024-02-07 10:00:05"),
]


@pytest.fixture(scope="module")
def feed(spark):
    rows = spark.createDataFrame(EVENTS, "event_id long, customerid long, product_name string, action_type_id long, "
                                         "event_time string, usage_count long, ingested_at string")
    return rows.withColumns({c: F.to_timestamp(c) for c in ("event_time", "ingested_at")})


@pytest.fixture(scope="module")
def customers(spark):
    rows = spark.createDataFrame(CUSTOMERS, "customerid long, signup_date string, channel string, "
                                            "first_subscription_date string, cancel_date string")
    return rows.withColumns({c: F.to_date(c) for c in rows.columns if c.endswith("_date")})


@pytest.fixture(scope="module")
def dim(customers):
    return cleaning.dim_customers_clean(customers)


@pytest.fixture(scope="module")
def deduped(feed):
    return events.events_dedup(feed)


def check(df, expected):
    assert_same_rows([tuple(r) for r in df.collect()], expected)


def test_first_delivery_of_each_event_stays(deduped):
    first = deduped.select("event_id", F.date_format("ingested_at", "dd HH:mm:ss"))
    check(first, [(1, "15 10:00:30"), (2, "16 09:30:00"), (3, "18 23:00:00"), (4, "05 08:00:10"),
                  (5, "06 08:00:00"), (6, "07 07:59:50"), (7, "17 09:00:00"), (8, "07 10:00:05")])


def test_quarantine_names_the_first_broken_rule(spark, feed, customers):
    labels = spark.createDataFrame([(1, "one"), (3, "three")], "action_type_id long, action_label string")
    check(events.event_quarantine(feed, customers, labels).select("event_id", "reason"),
          [(5, "negative_count"), (6, "arrived_before_event"), (7, "missing_customer"), (8, "unknown_customer")])
    check(events.passed_events(feed, customers, labels).select("event_id"), [(1,), (1,), (2,), (3,), (4,)])


def test_events_pass_the_quarantine_rules_without_being_sorted_or_held(spark, feed, customers):
    labels = spark.createDataFrame([(1, "one"), (3, "three")], "action_type_id long, action_label string")
    plan = events.quarantine_reasons(feed, customers, labels)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin [customerid" in plan and "BroadcastHashJoin [action_type_id" in plan
    assert "SortMergeJoin" not in plan


def test_lateness(feed):
    check(events.late_event_profile(feed), [
        ("ahead", 1, 1, -10), ("under_1m", 4, 4, 30), ("1m_1h", 1, 1, 1800), ("1h_1d", 1, 1, 7200),
        ("1d_7d", 1, 1, 172800), ("over_7d", 1, 1, 864000)])


def test_active_users(feed):
    check(events.daily_active_users(feed), [
        (dt.date(2024, 1, 15), 1), (dt.date(2024, 1, 16), 2), (dt.date(2024, 2, 5), 1), (dt.date(2024, 2, 7), 2)])
    check(events.weekly_active_users(feed), [(dt.date(2024, 1, 15), 2), (dt.date(2024, 2, 5), 3)])
    check(events.monthly_active_users(feed), [(JAN, 2), (FEB, 3)])
    # Activity spans 17 days of January and 7 of February.
    check(events.dau_mau_stickiness(feed), [(JAN, 2, 3 / 17, 3 / 34), (FEB, 3, 3 / 7, 1 / 7)])


def test_cohorts(customers, feed):
    check(events.cohort_retention(customers, feed), [
        (JAN, JAN, 0, 2, 2, 1.0), (JAN, FEB, 1, 2, 1, 0.5), (FEB, FEB, 0, 2, 1, 0.5)])


def test_products(deduped):
    check(events.product_monthly_active_users(deduped), [("app", JAN, 3, 2, 6), ("web", FEB, 5, 3, 14)])
    check(events.product_feature_adoption(deduped), [
        ("app", 1, 2, 2, 1.0), ("app", 3, 1, 2, 0.5),
        ("web", 1, 2, 3, 2 / 3), ("web", 3, 0, 3, 0.0), ("web", 9, 1, 3, 1 / 3)])


def test_weekly_north_star(spark, deduped):
    subscribers = spark.createDataFrame([(1,), (3,), (4,), (None,)], "customerid long")
    check(events.north_star_weekly_trend(subscribers, deduped), [
        (dt.date(2024, 1, 15), 1, 1, 1.0), (dt.date(2024, 2, 5), 2, 0, 0.0)])


def test_channel_costs(spark, dim):
    spent = spark.createDataFrame([("ADS", JAN, 100), ("tv", JAN, 30)],
                                  "channel string, spend_month date, spend_usd long")
    check(spend.channel_cac(spent, dim), [
        ("Ads", JAN, 100.0, 2, 1, 50.0, 100.0), ("Tv", JAN, 30.0, 0, 0, None, None),
        ("Unknown", FEB, 0.0, 1, 1, 0.0, 0.0), ("Seo", FEB, 0.0, 1, 1, 0.0, 0.0)])


def test_signup_months(dim):
    check(kpis.conversion_by_signup_month(dim), [(JAN, 2, 1, 0.5, 5), (FEB, 2, 2, 1.0, 0)])
    check(kpis.churn_by_signup_month(dim), [(JAN, 1, 0, 0.0, 0, 0.0), (FEB, 2, 2, 1.0, 1, 0.5)])


def test_adoption_by_channel(spark, dim):
    usage = spark.createDataFrame([(1, 1, 5), (1, 3, 0), (2, 1, 2), (3, 1, -4), (3, 3, 7)],
                                  "CUSTOMERID long, action_type_id long, total_usage long")
    check(kpis.feature_adoption_by_channel(dim, cleaning.fct_usage_clean(usage)), [
        ("Ads", 1, 2, 2, 1.0), ("Ads", 3, 0, 2, 0.0), ("Unknown", 1, 0, 1, 0.0), ("Unknown", 3, 1, 1, 1.0)])
