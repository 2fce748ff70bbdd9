"""Published SQL views return the same rows as the DataFrame operators,
refresh and table replacement are repeatable, and the plans stay in the
JVM with filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import pytest

from churnlens.operators import cleaning, kpis
from churnlens.plans import jobs, queries
from churnlens.plans.views import view_definitions
from churnlens.sources import sinks, tables
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def published(spark, data_root):
    import tempfile
    cr = tables.customers_raw(spark, f"{data_root}/odd")
    ur = tables.usage_raw(spark, f"{data_root}/odd")
    counts = jobs.publish_kpi_views(spark, cr, ur, "views_test", tempfile.mkdtemp(prefix="views-"))
    return cr, ur, {r.view_name: r.row_count for r in counts.collect()}


def test_views_match_operators(spark, published):
    cr, ur, counts = published
    dim, fct = cleaning.dim_customers_clean(cr), cleaning.fct_usage_clean(ur)
    frames = {
        "dim_customers_clean": dim, "fct_usage_clean": fct,
        "kpi_signup_channel": kpis.kpi_signup_channel(dim), "kpi_conversion": kpis.kpi_conversion(dim),
        "kpi_churn": kpis.kpi_churn(dim), "kpi_engagement_summary": kpis.kpi_engagement_summary(dim, fct),
        "kpi_feature_adoption": kpis.kpi_feature_adoption(dim, fct),
        "kpi_power_users": kpis.kpi_power_users(dim, fct),
        "kpi_north_star_subscriber_detail": kpis.kpi_north_star_subscriber_detail(dim, fct),
    }
    assert list(counts) == list(view_definitions("x"))
    for name, df in frames.items():
        view_rows = [tuple(r) for r in spark.table(f"views_test.{name}").collect()]
        assert_same_rows(view_rows, [tuple(r) for r in df.collect()])
        assert counts[name] == len(view_rows)


def test_views_follow_the_raw_tables(spark, published):
    cr, ur, _ = published
    sinks.replace_table(ur.limit(0), "views_test", "usage_raw")
    assert spark.table("views_test.fct_usage_clean").count() == 0
    assert spark.table("views_test.kpi_power_users").count() == 0
    sinks.replace_table(ur, "views_test", "usage_raw")
    assert spark.table("views_test.fct_usage_clean").count() == ur.count()


def test_refresh_is_repeatable_and_fails_cleanly(spark, data_root, scratch):
    lines = jobs.stage_lines(tables.landing_lines(spark, f"{data_root}/sf0.001"), f"{scratch}/lines")
    status = {r.file_name: r for r in queries.csv_strict_load(spark, f"{data_root}/sf0.001").collect()}
    good_c = sorted(n for n, r in status.items() if r.kind == "customers" and r.status == "loaded")[0]
    good_u = sorted(n for n, r in status.items() if r.kind == "usage" and r.status == "loaded")[0]
    first = sorted(tuple(r) for r in jobs.refresh(spark, lines, good_c, good_u, "refresh_test", scratch).collect())
    again = sorted(tuple(r) for r in jobs.refresh(spark, lines, good_c, good_u, "refresh_test", scratch).collect())
    assert first == again
    assert dict(((r[0], r[1]), r[2]) for r in first)[("row_counts", "customers_raw_rows")] == status[good_c].data_lines
    bad = [n for n, r in status.items() if r.kind == "usage" and r.status == "rejected"]
    if bad:
        before = spark.table("refresh_test.usage_raw").count()
        with pytest.raises(jobs.BadInputFile):
            jobs.refresh(spark, lines, good_c, bad[0], "refresh_test", scratch)
        assert spark.table("refresh_test.usage_raw").count() == before


def test_raw_table_replace_round_trip(spark, data_root, scratch):
    cr = tables.customers_raw(spark, f"{data_root}/odd")
    ur = tables.usage_raw(spark, f"{data_root}/odd")
    for _ in range(2):
        out = {r.table_name: (r.row_count, r.column_count)
               for r in sinks.replace_raw_tables(spark, cr, ur, "replace_test", scratch).collect()}
    assert out == {"customers_raw": (cr.count(), 5), "usage_raw": (ur.count(), 3)}
    assert sorted(map(tuple, spark.table("replace_test.customers_raw").collect()), key=str) == \
        sorted(map(tuple, cr.collect()), key=str)


def test_validation_history_is_kept_by_run_date(spark, data_root, scratch):
    from pyspark.sql import functions as F
    for day in ("2026-01-01", "2026-01-02", "2026-01-02"):
        jobs.record_validation(queries.validation_report(spark, f"{data_root}/sf0.001", day), f"{scratch}/hist")
    hist = sinks.read_validation_history(spark, f"{scratch}/hist")
    assert hist.groupBy("run_date").count().orderBy("run_date").select(F.col("count")).collect() == \
        [(9,), (9,)]
    assert spark.read.parquet(f"{scratch}/hist").count() == 27


PLAN_QUERIES = ["kpi_signup_channel", "kpi_conversion", "kpi_churn", "kpi_engagement_summary",
                "kpi_feature_adoption", "kpi_north_star_subscriber_detail", "north_star_by_channel",
                "check_join_integrity", "daily_active_users", "events_dedup", "cohort_retention",
                "csv_strict_load", "landing_line_audit", "channel_cac", "adoption_lift"]


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_no_python_in_plans(spark, data_root, name):
    plan = getattr(queries, name)(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_detail_scan_is_pruned_and_filtered(spark, data_root):
    plan = queries.kpi_north_star_subscriber_detail(spark, f"{data_root}/sf0.001")._jdf \
        .queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<CUSTOMERID:bigint,action_type_id:bigint,total_usage:bigint>" in plan or \
        "struct<CUSTOMERID:bigint,action_type_id:bigint,total_usage:bigint>" in plan
    assert "In(action_type_id, [1,3])" in plan


def test_power_user_view_is_exact_for_large_sums(spark, scratch):
    import datetime as dt
    from churnlens.sources.tables import CUSTOMERS_SCHEMA, USAGE_SCHEMA
    d, big = dt.date(2024, 1, 1), 2 ** 53
    # Made-up rows: neighbouring sums that a double cannot tell apart, and one customer without a count.
    cr = spark.createDataFrame([(i, d, "A", d, None) for i in range(9)], CUSTOMERS_SCHEMA)
    ur = spark.createDataFrame([(i, 1, big + i) for i in range(8)] + [(8, 1, None)], USAGE_SCHEMA)
    jobs.publish_kpi_views(spark, cr, ur, "large_sums_test", scratch)
    assert [tuple(r) for r in spark.table("large_sums_test.kpi_power_users").collect()] == [(big + 5, 3, 9, 3 / 9)]


def test_validation_report_computes_each_measure_once(spark, data_root):
    from churnlens.operators import validation
    folder = f"{data_root}/sf0.001"
    cr, ur = tables.customers_raw(spark, folder), tables.usage_raw(spark, folder)
    no_views = spark.createDataFrame([(0,)], "out_of_range_rates long")
    report = validation.validation_report(cr, ur, no_views, "2024-01-01")
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 8


def test_quarantine_and_landing_jobs_write_what_they_promise(spark, data_root, scratch):
    path = f"{data_root}/odd"
    ev, cr, lb = (tables.usage_events(spark, path), tables.customers_raw(spark, path),
                  tables.action_labels(spark, path))
    bad = jobs.quarantine_events(ev, cr, lb, f"{scratch}/check")
    quarantined, passed = (spark.read.parquet(f"{scratch}/check/{name}") for name in ("quarantine", "events"))
    assert passed.count() + quarantined.count() == ev.count() and bad.count() == quarantined.count()
    assert quarantined.where("reason IS NULL").count() == 0
    assert passed.exceptAll(ev).count() == 0
    found = queries.landing_line_audit(spark, path, scratch)
    assert spark.read.parquet(f"{scratch}/bad_lines").count() == found.count()
    status = queries.csv_strict_load(spark, path, scratch).collect()
    loaded = {r.file_name for r in status if r.status == "loaded"}
    written = {r.file_name for kind in ("customers", "usage")
               for r in spark.read.parquet(f"{scratch}/{kind}").select("file_name").distinct().collect()}
    assert written == loaded


def test_a_dominant_key_is_spread_over_files(spark, scratch):
    from churnlens.sources.tables import CUSTOMERS_SCHEMA, USAGE_SCHEMA
    import datetime as dt
    d = dt.date(2024, 1, 1)
    # Made-up rows: one customer id holds 60 of the 100 usage rows.
    cr = spark.createDataFrame([(i, d, "A", d, None) for i in range(40)], CUSTOMERS_SCHEMA)
    ur = spark.createDataFrame([(0, 1, 5)] * 60 + [(i, 1, 5) for i in range(1, 41)], USAGE_SCHEMA)
    sinks.replace_raw_tables(spark, cr, ur, "skew_test", scratch)
    info = spark.sql("DESCRIBE TABLE EXTENDED skew_test.usage_raw").collect()
    assert not any(r.col_name == "Num Buckets" for r in info)
