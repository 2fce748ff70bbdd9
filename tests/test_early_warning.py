"""The early warning uses only what was known on each day."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from churnlens.operators import drivers, events, lifecycle
from churnlens.plans import queries
from churnlens.sources import tables

TODAY = dt.date(2026, 4, 11)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_snapshots(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    customers, feed = tables.customers_raw(spark, path), tables.usage_events(spark, path)
    actions = drivers.action_ids(tables.action_labels(spark, path))
    got = lifecycle.subscriber_snapshots(customers, events.events_dedup(feed), actions).collect()
    usage = defaultdict(int)
    first = events.events_dedup(feed).select("*", F.unix_date(F.to_date("event_time")).alias("d"),
                                             F.unix_date(F.to_date("ingested_at")).alias("i")).collect()
    epoch = dt.date(1970, 1, 1)
    days = [TODAY - dt.timedelta(90 * i) for i in range(5)]
    for e in first:
        for day in days:
            n = (day - epoch).days
            if n - 90 <= e.d < n and e.i < n:
                usage[e.customerid, day, e.action_type_id] += e.usage_count or 0
    want = []
    for c in customers.collect():
        for day in days:
            if (c.signup_date and c.first_subscription_date and c.first_subscription_date <= day
                    and not (c.cancel_date and c.cancel_date <= day)):
                soon = bool(c.cancel_date and c.cancel_date <= day + dt.timedelta(90))
                used = [int(c.customerid is not None and usage[c.customerid, day, a] > 0) for a in actions]
                want.append((c.customerid, "Unknown" if c.channel is None else c.channel, day,
                             (day - c.signup_date).days, int(soon), *used))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_present_subscribers_get_a_probability(spark, data_root):
    path = f"{data_root}/sf0.001"
    rows = queries.churn_early_warning(spark, path).collect()
    present = queries.churn_labels(spark, path).where(
        "signup_date IS NOT NULL AND first_subscription_date <= '2026-04-11' "
        "AND (cancel_date IS NULL OR cancel_date > '2026-04-11')")
    assert len(rows) == present.count() > 0
    assert all(0 < r.churn_probability < 1 for r in rows)
