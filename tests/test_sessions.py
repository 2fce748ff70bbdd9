"""Stored sessions checked against a plain evaluation of the rule, over events made up for the tests."""

from __future__ import annotations

import datetime as dt
import pathlib
import random

import pyarrow.parquet as pq
import pytest

from churnlens.plans import queries
from churnlens.sources import tables
from churnlens.streaming import sessions

SCHEMA = ("event_id long, customerid long, product_name string, action_type_id long, event_time timestamp, "
          "usage_count long, ingested_at timestamp")
START = dt.datetime(2025, 3, 1)


def plain_sessions(rows, gap=dt.timedelta(minutes=30)):
    low = lambda row: [(x is not None, x) for x in (row[6], row[1], row[2], row[3], row[4], row[5])]
    kept = {}
    for row in sorted(rows, key=low):
        kept.setdefault(row[0], row)
    out = []
    for customer in {r[1] for r in kept.values()} - {None}:
        found = []
        for r in sorted((r for r in kept.values() if r[1] == customer and (r[5] or 0) > 0), key=lambda r: r[4]):
            if not found or r[4] - found[-1][-1][4] >= gap:
                found.append([])
            found[-1].append(r)
        out += [(customer, s[0][4], s[-1][4], len(s), sum(r[5] for r in s),
                 sorted({r[3] for r in s} - {None})) for s in found]
    return sorted(out)


def made_up_events(seed, n=220):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        at = START + dt.timedelta(minutes=5 * rng.randint(0, 900))
        arrived = at + dt.timedelta(hours=rng.choice([0, 0, 1, 30]))
        row = (i, rng.choice([None, 1, 1, 2, 3]), "p", rng.choice([None, 1, 3]), at, rng.choice([None, -1, 1, 2, 2]), arrived)
        rows.append(row)
        if rng.random() < 0.2:
            rows.append(row[:-1] + (arrived + dt.timedelta(hours=rng.choice([0, 3])),))
        elif rng.random() < 0.2:  # a copy that differs, stamped with the same arrival
            rows.append((i, rng.choice([None, 1, 2]), "p", 1, at - dt.timedelta(minutes=rng.choice([0, 40])), 1, arrived))
    return rows


def stored(spark, state):
    return sorted(tuple(r) for r in sessions.read_usage_sessions(spark, state).collect())


@pytest.mark.parametrize("seed, in_order", [(1, True), (2, False), (3, False)])
def test_sessions_do_not_depend_on_the_batches(spark, scratch, seed, in_order):
    rows = made_up_events(seed)
    rng = random.Random(seed)
    rows.sort(key=lambda r: r[6]) if in_order else rng.shuffle(rows)
    want = plain_sessions(rows)
    assert sorted(map(tuple, sessions.usage_sessions(spark.createDataFrame(rows, SCHEMA)).collect())) == want
    cuts = [0, *sorted(rng.sample(range(1, len(rows)), 3)), len(rows)]
    for batch_id, (a, b) in enumerate(zip(cuts, cuts[1:])):
        part = spark.createDataFrame(rows[a:b], SCHEMA)
        sessions.process_batch(part, batch_id, scratch)
        if batch_id == 2:  # the same batch again, as after a failure
            sessions.process_batch(part, batch_id, scratch)
            assert stored(spark, scratch) == plain_sessions(rows[:b])
    assert stored(spark, scratch) == want


def test_a_late_event_joins_two_sessions_and_a_full_gap_parts_them(spark, scratch):
    def event(i, minute):
        return (i, 7, "p", None, START + dt.timedelta(minutes=minute), 1, START + dt.timedelta(days=i))

    for batch_id, rows in enumerate([[event(1, 0), event(2, 50), event(3, 80)], [], [event(4, 25)]]):
        sessions.process_batch(spark.createDataFrame(rows, SCHEMA), batch_id, scratch)
        if batch_id < 2:
            assert [r[3] for r in stored(spark, scratch)] == [1, 1, 1]
    minute = lambda m: START + dt.timedelta(minutes=m)
    assert stored(spark, scratch) == [(7, minute(0), minute(50), 3, 3, []), (7, minute(80), minute(80), 1, 1, [])]


def test_replayed_table_gives_the_sessions_of_the_whole_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = [tuple(r) for r in tables.usage_events(spark, folder).select(*[c.split()[0] for c in SCHEMA.split(", ")]).collect()]
    got = sorted(tuple(r) for r in queries.usage_sessions(spark, folder).collect())
    assert got == plain_sessions(rows)


def test_stored_times_take_eight_bytes_and_untouched_sessions_stay_out_of_a_batch(spark, scratch):
    """Two customers' made-up events; the second batch is far from the first customer's early session."""
    def event(i, customer, hours):
        at = START + dt.timedelta(hours=hours)
        return (i, customer, "p", 1, at, 1, at)

    setting = spark.conf.get("spark.sql.parquet.outputTimestampType")
    first = spark.createDataFrame([event(1, 7, 0), event(2, 7, 50), event(3, 8, 0)], SCHEMA)
    second = spark.createDataFrame([event(4, 7, 50.2), event(5, 8, 0.1)], SCHEMA)
    for batch_id, batch in enumerate((first, second)):
        sessions.process_batch(batch, batch_id, scratch)
    changed = second.selectExpr("*", "CAST(NULL AS struct<customerid:long, event_time:timestamp>) old")
    near = sessions._near_sessions(spark, scratch, 1, changed, sessions.GAP)
    assert sorted((r.customerid, r.session_start) for r in near.collect()) == [
        (7, START + dt.timedelta(hours=50)), (8, START)]
    for table, column in (("sessions", "session_start"), ("seen", "event_time")):
        file = next(pathlib.Path(scratch, table).rglob("*.parquet"))
        assert pq.ParquetFile(file).schema_arrow.field(column).type.unit == "us"
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == setting
