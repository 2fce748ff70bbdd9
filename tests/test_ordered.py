"""Parallel running totals, prefix maxima and exact discrete quantiles
against plain Python on seeded random values (made up for the tests)."""

from __future__ import annotations

import random

import pytest

from churnlens.functions.ordered import discrete_quantiles, prior_max, row_numbers, running_totals


def brute_quantile(values, q):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    for v in vals:
        if sum(1 for x in vals if x <= v) >= q * len(vals) - 1e-12:
            return v


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_discrete_quantiles_match_definition(spark, seed):
    rng = random.Random(seed)
    values = [rng.choice([None] + list(range(-5, 40))) for _ in range(rng.randint(1, 300))]
    values += [10 ** 9, -(10 ** 9)]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    qs = [0.0, 0.1, 0.5, 0.7, 0.75, 0.9, 1.0]
    row = discrete_quantiles(df, "v", qs, buckets=5).first()
    assert [row[f"q_{i}"] for i in range(len(qs))] == [brute_quantile(values, q) for q in qs]


def test_discrete_quantile_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None,)], "v long")
    assert discrete_quantiles(df, "v", [0.5]).first().q_0 is None


def test_seventy_percent_uses_exact_arithmetic(spark):
    df = spark.createDataFrame([(v,) for v in range(1, 11)], "v long")
    assert discrete_quantiles(df, "v", [0.7]).first().q_0 == 7


def test_running_totals_and_prior_max(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 30), rng.randint(-3, 9)) for _ in range(200)]
    df = spark.createDataFrame(rows, "k long, x long")
    hist = df.groupBy("k").sum("x").withColumnRenamed("sum(x)", "x")
    got = {r.k: (r.cum_x, r.total_x) for r in running_totals(hist, "k", ["x"], buckets=4).collect()}
    total = sum(x for _, x in rows)
    for k, (cum, tot) in got.items():
        assert cum == sum(x for kk, x in rows if kk <= k) and tot == total
    prior = {r.k: r.prior_max for r in prior_max(df, "k", "x", buckets=4).collect()}
    for k, p in prior.items():
        earlier = [x for kk, x in rows if kk < k]
        assert p == (max(earlier) if earlier else None)


def test_quantile_of_large_integers_is_exact(spark):
    values = [2 ** 53 + 1, 2 ** 53 + 1, 2 ** 53 + 3]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    assert discrete_quantiles(df, "v", [0.5]).first().q_0 == 2 ** 53 + 1


def test_row_numbers_follow_the_order(spark):
    words = [f"{a}{b}" for a in ("é", "Z", "a", "", "中") for b in range(40)]
    rows = row_numbers(spark.createDataFrame([(w,) for w in reversed(words)], "w string").repartition(7), "w", "n")
    assert {r.w: r.n for r in rows.collect()} == {w: i for i, w in enumerate(sorted(words))}
    assert row_numbers(spark.createDataFrame([], "w string"), "w", "n").count() == 0
