"""The saved churn model, the published dashboard and the refresh of all deliveries."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from churnlens.plans import queries


def test_saved_rows_are_enough_to_score(spark, data_root):
    path = f"{data_root}/sf0.001"
    saved = {r.feature: r for r in queries.churn_model_persisted(spark, path).collect()}
    features = queries.churn_feature_table(spark, path).where("tenure_days_since_signup IS NOT NULL").collect()

    def score(row) -> float:
        z = saved["intercept"].coefficient
        for name, r in saved.items():
            if name.startswith("numeric__") and r.feature_deviation:
                value = row[name.removeprefix("numeric__")]
                z += r.coefficient * (value - r.feature_mean) / r.feature_deviation
        return 1 / (1 + math.exp(-z - saved[f"channel_ohe__channel_{row.channel}"].coefficient))

    want = sorted(score(r) for r in features)
    got = sorted(r.churn_probability for r in queries.churn_scores(spark, path).collect())
    assert got == pytest.approx(want, rel=1e-6)


def test_new_customers_are_scored_by_the_saved_model(spark, data_root):
    """Recomputed in Python from the saved parameters and the loaded rows."""
    path = f"{data_root}/sf0.001"
    saved = {r.feature: r for r in queries.churn_model_persisted(spark, path).collect()}
    usage = defaultdict(int)
    for r in queries.usage_csv_header_load(spark, path).collect():
        usage[r.customerid, r.action_type_id] += r.total_usage or 0
    customers = queries.customer_csv_lenient_load(spark, path).collect()
    copies = Counter(r.customerid for r in customers if r.first_subscription_date and r.signup_date)
    want = {}
    for r in customers:
        if r.first_subscription_date and r.signup_date:
            z = saved["intercept"].coefficient
            known = saved.get(f"channel_ohe__channel_{r.channel}")
            z += known.coefficient if known else 0
            for name, p in saved.items():
                if p.feature_deviation:
                    value = ((dt.date(2026, 4, 11) - r.signup_date).days if "tenure" in name
                             else usage[r.customerid, int(name.rsplit("_", 1)[1])] * copies[r.customerid] > 0)
                    z += p.coefficient * (value - p.feature_mean) / p.feature_deviation
            want[r.file_name, r.line_no] = 1 / (1 + math.exp(-z))
    got = {(r.file_name, r.line_no): r.churn_probability
           for r in queries.new_customer_churn_scores(spark, path).collect()}
    assert want and got == pytest.approx(want, rel=1e-6)


def test_published_dashboard_serves_the_same_figures(spark, data_root):
    path = f"{data_root}/sf0.001"
    rows = queries.published_north_star_dashboard(spark, path).collect()
    headline = queries.north_star_headline(spark, path).first().asDict()
    assert {r.metric: r.value for r in rows if r.slice == "headline"} == pytest.approx(headline)
    preview = [(r.customerid, r.channel, r.value) for r in rows if r.slice == "preview"]
    assert len(preview) == queries.subscriber_preview(spark, path).count() > 0


def test_each_delivery_is_refreshed_or_refused_whole(spark, data_root):
    path = f"{data_root}/sf0.001"
    status = {r.file_name: r.status for r in queries.csv_strict_load(spark, path).collect()}
    rows = queries.automated_refresh(spark, path).collect()
    assert rows
    for r in rows:
        assert r.refreshed == (status[r.customers_file] == status[r.usage_file] == "loaded")
        assert (r.failed_checks is not None) == r.refreshed
