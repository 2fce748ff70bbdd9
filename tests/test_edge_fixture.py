"""KPI, dashboard, check and churn-driver results on the hand-built edge
fixture: repeated keys, NULLs, clamping, date-order flags and orphans."""

from __future__ import annotations

import pytest

from churnlens.operators import cleaning, drivers, kpis, north_star, validation
from tests.fixtures import edge_tables


@pytest.fixture(scope="module")
def edge(spark):
    cr, ur = edge_tables(spark)
    return cr, ur, cleaning.dim_customers_clean(cr), cleaning.fct_usage_clean(ur)


def test_signup_channel(edge):
    _, _, dim, _ = edge
    rows = {r.channel: (r.new_signups, r.signup_share) for r in kpis.kpi_signup_channel(dim).collect()}
    assert {k: v[0] for k, v in rows.items()} == {"Direct": 1, "Other": 1, "Ppc": 2, "Sales": 1, "Seo": 2,
                                                  "Unknown": 2}
    assert rows["Ppc"][1] == pytest.approx(2 / 9)
    assert sum(v[1] for v in rows.values()) == pytest.approx(1.0)


def test_conversion(edge):
    r = kpis.kpi_conversion(edge[2]).first()
    assert (r.total_signups, r.converted_customers, r.median_days_to_convert) == (8, 6, 10)
    assert r.trial_to_paid_conversion_rate == pytest.approx(0.75)


def test_churn(edge):
    r = kpis.kpi_churn(edge[2]).first()
    assert (r.total_subscribers, r.churned_customers, r.early_churn_customers, r.net_subscriber_growth) == (5, 3, 1, 2)
    assert (r.churn_rate, r.early_churn_rate) == (pytest.approx(0.6), pytest.approx(0.2))


def test_early_churn_grows_with_window(edge):
    rows = kpis.early_churn_sensitivity(edge[2], (15, 30, 31, 45)).orderBy("window_days").collect()
    counts = [r.early_churn_customers for r in rows]
    assert counts == sorted(counts) and counts[1] == 1 and counts[2] == 2
    assert len({r.total_subscribers for r in rows}) == 1


def test_engagement(edge):
    r = kpis.kpi_engagement_summary(edge[2], edge[3]).first()
    assert (r.active_users, r.total_customers) == (4, 7)
    assert r.avg_usage_per_active_user == pytest.approx(8.0)


def test_feature_adoption(edge):
    rows = {r.action_type_id: (r.adopting_customers, r.total_customers)
            for r in kpis.kpi_feature_adoption(edge[2], edge[3]).collect()}
    assert rows == {1: (3, 7), 2: (1, 7), 3: (2, 7)}


def test_power_users(edge):
    r = kpis.kpi_power_users(edge[2], edge[3]).first()
    assert (r.p75_usage, r.power_users, r.active_usage_customers) == (15, 2, 6)


def test_power_users_empty_usage_gives_no_row(spark, edge):
    empty = edge[3].limit(0)
    assert kpis.kpi_power_users(edge[2], empty).count() == 0
    assert kpis.power_user_sensitivity(edge[2], empty).count() == 0


def test_north_star_detail_and_slices(edge):
    detail = kpis.kpi_north_star_subscriber_detail(edge[2], edge[3])
    rows = detail.collect()
    assert len(rows) == 5
    assert sum(r.adopted_action_1 for r in rows) == 3
    assert sum(r.adopted_action_3 for r in rows) == 2
    assert sum(r.north_star_both_core for r in rows) == 2
    assert sum(r.has_cancel_date for r in rows) == 2
    by_channel = north_star.north_star_by_channel(detail).collect()
    assert [(r.channel, r.subscribers, r.north_star) for r in by_channel] == [
        ("Sales", 1, 0.0), ("Ppc", 2, 0.5), ("Seo", 2, 0.5)]
    assert all(r.overall_north_star == pytest.approx(0.4) for r in by_channel)
    churn = north_star.north_star_by_churn(detail).first()
    assert churn.north_star_not_churned == pytest.approx(1 / 3)
    assert churn.north_star_churned == pytest.approx(1 / 2)
    head = north_star.north_star_headline(detail).first()
    assert head.subscribers == 5 and head.north_star <= min(head.adopt_action_1, head.adopt_action_3)


def test_channel_filter(edge):
    detail = kpis.kpi_north_star_subscriber_detail(edge[2], edge[3])
    with pytest.raises(ValueError):
        north_star.filter_channels(detail, [])
    assert north_star.filter_channels(detail, ["Nowhere"]).count() == 0
    empty = north_star.north_star_headline(north_star.filter_channels(detail, ["Nowhere"])).first()
    assert empty.subscribers == 0 and empty.north_star is None
    assert [r.channel for r in north_star.channel_options(detail).collect()] == ["Ppc", "Sales", "Seo"]
    preview = north_star.subscriber_preview(detail, 3).collect()
    assert [r.customerid for r in preview] == [1, 2, 3]


def test_checks(edge):
    cr, ur, _, _ = edge
    assert tuple(validation.check_row_counts(cr, ur).first()) == ("row_counts", 9, 15)
    ji = validation.check_join_integrity(cr, ur).first()
    assert (ji.distinct_usage_keys, ji.matched_usage_keys, ji.unmatched_usage_keys) == (10, 8, 2)
    assert ji.unmatched_usage_key_rate == pytest.approx(0.2)
    assert validation.check_channel_share(cr).first().abs_delta_from_1 == pytest.approx(0.0, abs=1e-12)


def test_churn_population_and_lift(edge):
    cr, ur, _, _ = edge
    labelled = drivers.churn_labels(cr)
    pop = drivers.churn_population_summary(labelled, ur).first()
    assert (pop.subscribers, pop.churned, pop.not_churned) == (7, 3, 4)
    features = drivers.churn_feature_table(cr, ur, [1, 2, 3])
    lift = {r.action_type_id: r for r in drivers.adoption_lift(features, [1, 2, 3]).collect()}
    assert (lift[1].adopters_churned, lift[1].adopters_not_churned) == (2, 2)
    assert (lift[2].adopters_churned, lift[2].adopters_not_churned) == (1, 0)
    assert (lift[3].adopters_churned, lift[3].adopters_not_churned) == (1, 1)
    assert lift[1].lift == pytest.approx(-1 / 6)
    assert lift[2].lift == pytest.approx(-1 / 3)
    assert lift[3].lift == pytest.approx(-1 / 12)


def test_raw_usage_is_not_clamped_for_the_model(edge):
    cr, ur, _, _ = edge
    features = drivers.churn_feature_table(cr, ur, [1, 3])
    one = features.where("customerid = 1").first()
    assert one.action_usage_3 == 0 and one.action_adopt_3 == 0


def test_repeated_customer_rows_multiply_pivot_sums(spark):
    from churnlens.sources.tables import CUSTOMERS_SCHEMA, USAGE_SCHEMA
    import datetime as dt
    d = dt.date(2024, 1, 1)
    cr = spark.createDataFrame([(1, d, "A", d, None), (1, d, "A", d, None), (None, d, "B", d, None)],
                               CUSTOMERS_SCHEMA)
    ur = spark.createDataFrame([(1, 1, 5), (1, 1, 2), (None, 1, 7)], USAGE_SCHEMA)
    rows = drivers.action_usage_pivot(drivers.churn_labels(cr), ur, [1]).collect()
    assert sorted((r.customerid is None, r.action_usage_1) for r in rows) == [(False, 14), (False, 14), (True, 0)]
