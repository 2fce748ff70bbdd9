"""Dashboard object, cached view scans and the churn study summary."""

from __future__ import annotations

import pytest

from churnlens.operators import cleaning, kpis
from churnlens.plans import jobs
from churnlens.sources import tables
from tests.fixtures import edge_tables


def test_dashboard_slices_refresh_and_close(spark):
    cr, ur = edge_tables(spark)
    detail = kpis.kpi_north_star_subscriber_detail(cleaning.dim_customers_clean(cr), cleaning.fct_usage_clean(ur))
    dash = jobs.NorthStarDashboard(detail, ["Ppc", "Seo"])
    assert dash.headline().first().subscribers == 4
    assert [r.channel for r in dash.volume().collect()] == ["Ppc", "Seo"]
    assert dash.preview(2).count() == 2
    dash.refresh()
    summary = {(r.slice, r.channel, r.metric): r.value for r in dash.summary().collect()}
    assert summary[("headline", None, "north_star")] == pytest.approx(0.5)
    assert summary[("by_channel", "Ppc", "subscribers")] == 2.0
    dash.close()


def test_scan_view_with_cache(spark):
    cr, _ = edge_tables(spark)
    cr.createOrReplaceTempView("edge_customers")
    df = tables.scan_view(spark, "edge_customers", cache=True)
    assert df.count() == 9 and df.is_cached
    df.unpersist()


def test_churn_study_summary(spark, data_root):
    path = f"{data_root}/sf0.001"
    rows = jobs.churn_driver_study(tables.customers_raw(spark, path), tables.usage_raw(spark, path),
                                   tables.action_labels(spark, path)).collect()
    sections = {r.section for r in rows}
    assert sections == {"population", "lift", "model", "odds_ratio"}
    items = {(r.section, r.item): r.value for r in rows}
    assert 0.0 <= items[("model", "train_auc")] <= 1.0
    assert items[("population", "subscribers")] == items[("population", "churned")] + \
        items[("population", "not_churned")]
    assert len([r for r in rows if r.section == "odds_ratio"]) == 8
