"""Laws the queries must keep on the stored tables (clean and dirty), and
the error bounds of the approximate variants against the exact queries."""

from __future__ import annotations

import math

import pytest

from churnlens.plans import queries

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_shares_and_keys(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    shares = [r.signup_share for r in queries.kpi_signup_channel(spark, path).collect()]
    assert sum(shares) == pytest.approx(1.0)
    ji = queries.check_join_integrity(spark, path).first()
    assert ji.matched_usage_keys + ji.unmatched_usage_keys == ji.distinct_usage_keys
    head = queries.north_star_headline(spark, path).first()
    assert head.north_star <= min(head.adopt_action_1, head.adopt_action_3)


@pytest.mark.parametrize("folder", FOLDERS)
def test_sensitivities_are_monotone(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    churn = queries.early_churn_sensitivity(spark, path).orderBy("window_days").collect()
    assert [r.early_churn_customers for r in churn] == sorted(r.early_churn_customers for r in churn)
    power = queries.power_user_sensitivity(spark, path).orderBy("quantile").collect()
    assert [r.threshold for r in power] == sorted(r.threshold for r in power)
    assert [r.power_users for r in power] == sorted((r.power_users for r in power), reverse=True)
    p75 = queries.kpi_power_users(spark, path).first()
    assert p75.p75_usage == [r.threshold for r in power if r.quantile == 0.75][0]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_variants_stay_within_bounds(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    exact = {r.channel: r.new_signups for r in queries.kpi_signup_channel(spark, path).collect()}
    approx = {r.channel: r.new_signups for r in queries.signup_channel_approx(spark, path).collect()}
    assert set(exact) == set(approx)
    for ch, n in exact.items():
        assert abs(approx[ch] - n) <= 0.05 * n and (approx[ch] == 0) == (n == 0)
    mau = {r.month_start: r.active_users for r in queries.monthly_active_users(spark, path).collect()}
    mau_approx = {r.month_start: r.active_users for r in queries.monthly_active_users_approx(spark, path).collect()}
    assert set(mau) == set(mau_approx)
    assert all(abs(mau_approx[m] - n) <= 0.05 * n for m, n in mau.items())
    from churnlens.operators import cleaning, kpis
    from churnlens.sources import tables
    dim = cleaning.dim_customers_clean(tables.customers_raw(spark, path))
    fct = cleaning.fct_usage_clean(tables.usage_raw(spark, path))
    sums = sorted(r.usage_sum for r in kpis.usage_sums(dim, fct).collect() if r.usage_sum is not None)
    row = queries.power_users_approx(spark, path).first()
    n = len(sums)
    ranks = [i + 1 for i, v in enumerate(sums) if v == row.p75_usage]
    assert any(abs(r - 0.75 * n) <= 0.01 * n for r in ranks)
    assert row.power_users == sum(1 for v in sums if v >= row.p75_usage)


@pytest.mark.parametrize("name", ["kpi_churn", "kpi_power_users", "north_star_by_channel", "cohort_retention",
                                  "churn_model_auc", "events_dedup"])
def test_partitioning_changes_nothing(spark, data_root, name):
    path = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, getattr(queries, name)(spark, path).collect()), key=str)
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = sorted(map(tuple, getattr(queries, name)(spark, path).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(one) == len(seven)
    for a, b in zip(one, seven):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
            else:
                assert x == y


@pytest.mark.parametrize("name", ["daily_active_users", "weekly_active_users", "cohort_retention",
                                  "late_event_profile", "north_star_weekly_trend"])
def test_session_time_zone_changes_nothing(spark, data_root, name):
    path = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(map(tuple, getattr(queries, name)(spark, path).collect()), key=str)
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        local = sorted(map(tuple, getattr(queries, name)(spark, path).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == local
