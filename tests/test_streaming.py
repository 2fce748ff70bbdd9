"""Streaming jobs checked against plain-Python evaluations of their rules,
over seeded events made up for the tests: resent copies, late rows, rows
stamped before their event, and arrival-time ties cut across batches."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random

import pytest

from churnlens.streaming import active_users, copies, feed, usage_totals

SCHEMA = ("event_id long, customerid long, product_name string, action_type_id long, event_time timestamp, "
          "usage_count long, ingested_at timestamp")


def make_events(seed=11, n=400):
    rng = random.Random(seed)
    start = dt.datetime(2025, 3, 1)
    rows = []
    for i in range(n):
        et = start + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 20))
        r = rng.random()
        late = dt.timedelta(hours=rng.choice([0, 0, 1, 3, 60, 100, 200])) if r < 0.3 else dt.timedelta(minutes=1)
        if r > 0.97:
            late = -dt.timedelta(hours=2)
        ing = (et + late).replace(minute=0, second=0, microsecond=0)  # many arrival ties
        row = (1000 + i, rng.choice([None, 1, 2, 3, 999]), "P", rng.choice([None, 1, 3]), et,
               rng.choice([None, -1, 0, 1, 1, 2]), ing)
        rows.append(row)
        if rng.random() < 0.15:  # resent copy, same or later arrival
            rows.append(row[:-1] + (ing + dt.timedelta(hours=rng.choice([0, 5, 80])),))
    return sorted(rows, key=lambda r: r[-1])


def write_slices(spark, rows, folder, cuts):
    bounds = [0] + cuts + [len(rows)]
    base = 1_700_000_000
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        before = set(glob.glob(f"{folder}/*.parquet"))
        spark.createDataFrame(rows[a:b], SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        for f in set(glob.glob(f"{folder}/*.parquet")) - before:
            os.utime(f, (base + i * 10, base + i * 10))


def brute_active_users(rows, allowance=dt.timedelta(hours=48)):
    kept = []
    for r in rows:
        earlier = [x[4] for x in rows if x[6] < r[6]]
        if earlier and r[4] < max(earlier) - allowance:
            continue
        kept.append(r)
    days = {}
    for r in kept:
        if r[1] is not None and r[5] is not None and r[5] > 0:
            days.setdefault(r[4].date(), set()).add(r[1])
    return {d: len(s) for d, s in days.items()}, len(rows) - len(kept)


def brute_totals(rows):
    seen, out = set(), {}
    for r in rows:
        if r[0] in seen or r[1] is None or r[3] is None:
            continue
        seen.add(r[0])
        t = out.setdefault((r[1], r[3]), [0, 0, r[4], r[4]])
        t[0] += r[5] or 0
        t[1] += 1
        t[2], t[3] = min(t[2], r[4]), max(t[3], r[4])
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("cuts", [[], [37, 38, 150, 151, 300], [1, 2, 3, 200]])
def test_active_users_stream_matches_rule(spark, scratch, cuts):
    rows = make_events()
    write_slices(spark, rows, f"{scratch}/feed", cuts)
    stream = feed.read_feed(spark, f"{scratch}/feed", spark.createDataFrame([], SCHEMA).schema, 1)
    active_users.start_active_users(stream, f"{scratch}/state").awaitTermination()
    got = {r.activity_date: r.active_users for r in active_users.read_daily_active_users(spark, f"{scratch}/state").collect()}
    want, dropped = brute_active_users(rows)
    assert got == want
    assert active_users.dropped_late_rows(spark, f"{scratch}/state") == dropped
    assert dropped > 0


def test_active_users_stream_restart(spark, scratch):
    rows = make_events(seed=3)
    schema = spark.createDataFrame([], SCHEMA).schema
    write_slices(spark, rows[:200], f"{scratch}/feed", [90])
    active_users.start_active_users(feed.read_feed(spark, f"{scratch}/feed", schema, 1),
                                    f"{scratch}/state").awaitTermination()
    before = glob.glob(f"{scratch}/feed/*.parquet")
    spark.createDataFrame(rows[200:], SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
    for f in set(glob.glob(f"{scratch}/feed/*.parquet")) - set(before):
        os.utime(f, (1_800_000_000, 1_800_000_000))
    active_users.start_active_users(feed.read_feed(spark, f"{scratch}/feed", schema, 1),
                                    f"{scratch}/state").awaitTermination()
    got = {r.activity_date: r.active_users for r in active_users.read_daily_active_users(spark, f"{scratch}/state").collect()}
    assert got == brute_active_users(rows)[0]


def test_usage_totals_stream_counts_each_event_once(spark, scratch):
    rows = make_events(seed=5)
    write_slices(spark, rows, f"{scratch}/feed", [50, 51, 200])
    schema = spark.createDataFrame([], SCHEMA).schema
    half = f"{scratch}/feed"
    usage_totals.start_usage_totals(feed.read_feed(spark, half, schema, 2), f"{scratch}/state").awaitTermination()
    # A restart over the same feed and checkpoint must not count anything twice.
    usage_totals.start_usage_totals(feed.read_feed(spark, half, schema, 2), f"{scratch}/state").awaitTermination()
    got = {(r.customerid, r.action_type_id): (r.total_usage, r.events, r.first_event_time, r.last_event_time)
           for r in usage_totals.read_usage_totals(spark, f"{scratch}/state").collect()}
    assert got == brute_totals(rows)


def test_rerun_of_a_batch_is_idempotent(spark, scratch):
    rows = make_events(seed=9, n=120)
    first, second = spark.createDataFrame(rows[:60], SCHEMA), spark.createDataFrame(rows[60:], SCHEMA)
    state = f"{scratch}/state"
    usage_totals.process_batch(first, 0, state)
    usage_totals.process_batch(second, 1, state)
    usage_totals.process_batch(second, 1, state)  # the same batch again, as after a failure
    got = {(r.customerid, r.action_type_id): (r.total_usage, r.events, r.first_event_time, r.last_event_time)
           for r in usage_totals.read_usage_totals(spark, state).collect()}
    assert got == brute_totals(rows)


def test_streams_go_on_after_a_stop_while_writing(spark, scratch):
    """A batch that stopped early leaves folders without files; it is then run again."""
    at = dt.datetime(2025, 3, 1, 12)
    rows = [(1, 7, "p", 1, at, 2, at), (2, 8, "p", 1, at + dt.timedelta(days=1), 3, at + dt.timedelta(days=1))]
    schema = ("event_id long, customerid long, product_name string, action_type_id long, event_time timestamp, "
              "usage_count long, ingested_at timestamp")
    first, second = (spark.createDataFrame([r], schema) for r in rows)
    for stopped in (0, 1):
        state = f"{scratch}/stop-{stopped}"
        for batch_id, batch in enumerate((first, second)):
            if batch_id == stopped:
                for part in ("seen", "totals", "pairs", "marks", "days"):
                    os.makedirs(f"{state}/{part}/batch_id={batch_id}")
            usage_totals.process_batch(batch, batch_id, state)
            active_users.process_batch(batch, batch_id, state)
        totals = {r.customerid: r.total_usage for r in usage_totals.read_usage_totals(spark, state).collect()}
        assert totals == {7: 2, 8: 3}
        days = active_users.read_daily_active_users(spark, state).collect()
        assert sorted((str(r.activity_date), r.active_users) for r in days) == [("2025-03-01", 1), ("2025-03-02", 1)]


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 2, 1, 0), (1, 3, 0, 2)])
def test_totals_do_not_depend_on_the_batches(spark, scratch, order):
    """Copies that differ (made up here) replace each other across batches, also after a compaction."""
    at = dt.datetime(2025, 3, 1, 12)
    later = at + dt.timedelta(hours=1)
    rows = [(1, 7, "p", 1, at, 2, later), (1, 7, "p", 3, later, 5, at),  # the second copy arrived first
            (2, 7, "p", 3, later, 1, at), (1, None, "p", 3, at, 9, later)]
    schema = ("event_id long, customerid long, product_name string, action_type_id long, event_time timestamp, "
              "usage_count long, ingested_at timestamp")
    for batch_id, i in enumerate(order):
        usage_totals.process_batch(spark.createDataFrame([rows[i]], schema), batch_id, scratch)
        if batch_id == 2:
            before = sorted(map(tuple, usage_totals.read_usage_totals(spark, scratch).collect()))
            assert sorted(map(tuple, usage_totals.compact_usage_totals(spark, scratch).collect())) == before
    for _ in range(2):
        got = [tuple(r) for r in usage_totals.read_usage_totals(spark, scratch).collect()]
        assert got == [(7, 3, 6, 2, later, later)]
        usage_totals.compact_usage_totals(spark, scratch)


def test_a_batch_is_dealt_by_event_id_once(spark):
    """Tasks hold few sorted copies at a time: one join compares a batch with the stored copies."""
    at = dt.datetime(2025, 3, 1, 12)
    schema = ("event_id long, customerid long, product_name string, action_type_id long, event_time timestamp, "
              "usage_count long, ingested_at timestamp")
    stored = spark.createDataFrame([(1, 7, "p", 1, at, 2, at), (1, 7, "p", 1, at, 3, at), (2, 7, "p", 1, at, 2, at)], schema)
    batch = spark.createDataFrame([(1, 7, "p", 1, at, 1, at), (2, 7, "p", 1, at, 4, at), (3, 8, "p", 1, at, 5, at)], schema)
    best = copies.better_copies(batch, stored)
    assert sorted((r.event_id, r.usage_count, r.old and r.old.usage_count) for r in best.collect()) == [(1, 1, 2), (3, 5, None)]
    plan = copies.better_copies(batch, stored)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Join") == 1


def test_new_totals_are_added_in_one_pass(spark):
    at, later = dt.datetime(2025, 3, 1, 12), dt.datetime(2025, 3, 2, 12)
    schema = usage_totals.TOTALS_SCHEMA.replace(", batch_id long", "")
    current = spark.createDataFrame([(7, 1, 5, 2, at, at), (8, 1, 4, 1, at, at)], schema)
    added = spark.createDataFrame([(7, 1, 2, 1, later, later), (9, 1, 1, 1, later, later)], schema)
    totals = usage_totals._added_to(current, added)
    assert sorted(map(tuple, totals.collect())) == [(7, 1, 7, 3, at, later), (9, 1, 1, 1, later, later)]
    assert "Join" not in totals._jdf.queryExecution().executedPlan().toString()
