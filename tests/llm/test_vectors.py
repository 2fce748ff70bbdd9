"""Vector operators against plain versions that compare everything with everything."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.llm import hard_negatives, vector_codes
from churnlens.llm.hard_negatives import MultiIndex, best_negatives, best_positives
from churnlens.llm.vector_codes import SplitTree, compress_vectors

# Columns named like those that the operators make must not disturb them.
SCHEMA = "vec_id long, label int, embedding array<float>, score string, error string, shard int, wanted int"


def made_up_vectors(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        vector = [rng.gauss(0, 0.5) for _ in range(8)]
        if i % 5 == 1:
            vector = list(rows[-1][2])
        rows.append((i, rng.randrange(3), vector, "own", "own", 1, 2))
    nan, infinite = float("nan"), float("inf")
    odd = [None, [], [0.5], [0.25] * 7, [None] * 8, [nan] + [0.0] * 7, [infinite] + [0.0] * 7, [5000.0] * 8]
    return rows + [(n + i, i % 3, v, None, None, None, None) for i, v in enumerate(odd)] + [
        (n + 20, None, [0.1] * 8, None, None, None, None)]


def kept(rows: list[tuple]) -> list[tuple]:
    return [r for r in rows if r[2] is not None and all(x is not None and np.isfinite(x) for x in r[2])]


def whole(vectors: list[list[float]], scale: int) -> list[list[int]]:
    return [[int(np.floor(scale * float(np.float32(x)))) for x in v] + [0] * (8 - len(v)) for v in vectors]


@pytest.mark.parametrize("shard_rows", [hard_negatives.SHARD_ROWS, 60])
def test_hard_negatives(spark, shard_rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard_rows)
    rows = made_up_vectors(300, 3)
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0)
    use = [r for r in kept(rows) if r[1] is not None]
    vectors = whole([r[2] for r in use], 256)
    want = []
    for (anchor, label, *_), query in zip(use, vectors):
        if anchor % 20:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(query, v)), r[0], r[1]) for r, v in zip(use, vectors))
        for positive, positive_id, _ in [x for x in ranked if x[2] == label and x[1] != anchor][:5]:
            fits = [x for x in ranked if x[2] != label and 80 * -positive <= 100 * -x[0] <= 100 * -positive]
            want += [(anchor, positive_id, i + 1, x[1], -positive, -x[0]) for i, x in enumerate(fits[:5])]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert want


def test_repeated_and_missing_ids_count_once_or_not_at_all(spark):
    rows = [(0, 1, [1.0, 0.0]), (0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (2, 2, [0.9, 0.0]), (2, 2, [0.9, 0.0]),
            (None, 2, [0.95, 0.0])]
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"),
                                        F.col("vec_id") == 0)
    assert [tuple(r) for r in got.collect()] == [(0, 1, 1, 2, 65536, 58880)]


def test_search_stops_early_but_misses_nothing():
    """Far groups are ruled out by their cells' bounds."""
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 400, (8, 8))
    vectors = np.floor(np.repeat(centres, 1000, 0) + rng.normal(0, 5, (8000, 8)))
    ids, labels = rng.permutation(8000), rng.integers(0, 2, 8000)
    index = MultiIndex(ids, labels, vectors)
    query = vectors[0]
    scores = vectors @ query
    looked = 0
    for rows, found, left in index.visit(query):
        looked += len(rows)
        if found.max() > left:
            break
    assert looked < 4000
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[0]]
    assert best_positives(index, ids[0], labels[0], query).ids.tolist() == [
        ids[i] for i in order if labels[i] == labels[0]][:5]
    middle = int(scores[order[500]])
    want = [ids[i] for i in order if labels[i] != labels[0] and 80 * middle <= 100 * scores[i] <= 100 * middle][:5]
    assert best_negatives(index, labels[0], query, [middle])[0].ids.tolist() == want


def test_tree_finds_the_nearest_entry():
    rng = np.random.default_rng(8)
    for spread in (3, 60, 3000):
        entries = rng.integers(-spread, spread, (256, 4)).astype(float)
        entries[100:120] = entries[5]
        points = rng.integers(-spread, spread, (500, 4)).astype(float)
        square = ((points[:, None] - entries) ** 2).sum(2)
        found, least = SplitTree(entries).nearest(points)
        assert (found == square.argmin(1)).all() and (least == square.min(1)).all()


def test_vector_codes(spark):
    rows = made_up_vectors(400, 6)
    use = sorted(kept(rows), key=lambda r: r[0])
    vectors = np.array(whole([r[2] for r in use], 1024), object).reshape(len(use), 4, 2)
    books = [vectors[:256, p].copy() for p in range(4)]

    def nearest(p):
        return ((vectors[:, p, None] - books[p]) ** 2).sum(2).argmin(1)

    for _ in range(4):
        codes = [nearest(p) for p in range(4)]
        for p in range(4):
            for e in set(codes[p].tolist()):
                books[p][e] = vectors[codes[p] == e, p].sum(0) // int((codes[p] == e).sum())
    codes = [nearest(p) for p in range(4)]
    errors = [sum(int(((vectors[i, p] - books[p][codes[p][i]]) ** 2).sum()) for p in range(4)) for i in range(len(use))]
    by_label = defaultdict(int)
    for r, e in zip(use, errors):
        by_label[r[1]] += e
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    want = [(r[0], bytes(int(c[i]) for c in codes).hex(), errors[i], by_label[r[1]], digest) for i, r in enumerate(use)]
    got = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(tuple(r)[:5] for r in got.collect()) == want


def test_empty_tables(spark):
    for rows in ([], [(1, 1, None, None, None, None, None)]):
        vectors = spark.createDataFrame(rows, SCHEMA)
        assert hard_negatives.hard_negatives(vectors, F.lit(True)).count() == 0
        assert vector_codes.compress_vectors(vectors).count() == 0
