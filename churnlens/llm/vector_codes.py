"""Vectors compressed to one byte for each quarter, by codebooks learned from all of them.

The nearest codebook entry is found in a tree over the entries. Each node has a
few split points and knows, for each of them, the range of its distances to the
entries under every child. A vector's distances to the split points rule out
whole children. Rounding always errs towards looking, and whole-number distances
decide between candidates, so the result is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import storage
from churnlens.llm.vectors import is_finite, whole_numbers

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024

SPLITS = 8
_LEAF = 12
_SLACK = 1e-9


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return (points * points).sum(1)[:, None] + (entries * entries).sum(1) - 2 * (points @ entries.T)


class SplitTree:
    """Exact nearest entries of many points at once; the lower index wins a tie."""

    def __init__(self, entries: np.ndarray, index: np.ndarray | None = None):
        self.index = np.arange(len(entries)) if index is None else index
        self.children: list[tuple[SplitTree, np.ndarray, np.ndarray]] = []
        if len(entries) <= _LEAF:
            self.points = entries
            return
        # Split points far from each other: each is the entry farthest from those before it.
        chosen, nearest = [0], squared_distances(entries, entries[:1])[:, 0]
        while len(chosen) < SPLITS and nearest.max() > 0:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, squared_distances(entries, entries[chosen[-1:]])[:, 0])
        self.points, own = entries[chosen], self.index[chosen]
        rest = np.setdiff1d(np.arange(len(entries)), chosen)
        between = squared_distances(entries[rest], self.points)
        owner = between.argmin(1)
        between = np.sqrt(between.astype(float))
        for child in np.unique(owner):
            under = owner == child
            self.children.append((SplitTree(entries[rest[under]], self.index[rest[under]]),
                                  between[under].min(0), between[under].max(0)))
        self.index = own

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each point's nearest entry, and their squared distance."""
        found = np.full(len(points), -1)
        least = np.full(len(points), np.inf, points.dtype)
        self._search(points, np.arange(len(points)), found, least)
        return found, least

    def _search(self, points: np.ndarray, rows: np.ndarray, found: np.ndarray, least: np.ndarray) -> None:
        square = squared_distances(points[rows], self.points)
        low = square.min(1)
        at = np.where(square == low[:, None], self.index, np.iinfo(np.int64).max).min(1)
        better = (low < least[rows]) | ((low == least[rows]) & (at < found[rows]))
        found[rows[better]], least[rows[better]] = at[better], low[better]
        if not self.children:
            return
        far = np.sqrt(square.astype(float))
        # The child most likely to hold the nearest entry comes first, so that it rules out the others.
        gaps = np.stack([np.maximum(low - far, far - high).max(1) for _, low, high in self.children], 1)
        first = gaps.argmin(1)
        for visit_first in (True, False):
            for i, (child, _, high) in enumerate(self.children):
                reach = np.sqrt(least[rows].astype(float))
                slack = _SLACK * (1 + reach + far.max(1) + high.max())
                look = (first == i) == visit_first
                look &= gaps[:, i] <= reach + slack
                if look.any():
                    child._search(points, rows[look], found, least)


def _parts(vectors: pa.Array, width: int) -> list[np.ndarray]:
    return np.split(whole_numbers(vectors, SCALE, PARTS * width), PARTS, axis=1)


def _improved(rows: DataFrame, codebooks: list[np.ndarray], width: int) -> list[np.ndarray]:
    """Every entry moved to the mean, rounded down, of the parts nearest to it."""
    shared = rows.sparkSession.sparkContext.broadcast(codebooks)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [SplitTree(x) for x in shared.value]
        # The last place counts the parts.
        sums = np.zeros((PARTS, ENTRIES, width + 1), object)
        for batch in batches:
            if not batch.num_rows:
                continue
            for part, points in enumerate(_parts(batch.column("embedding"), width)):
                code = trees[part].nearest(points)[0]
                entry, first, n = np.unique(np.sort(code), return_index=True, return_counts=True)
                added = np.add.reduceat(points[np.argsort(code, kind="stable")], first)
                for e, total, count in zip(entry.tolist(), added.tolist(), n.tolist()):
                    sums[part, e] += [*map(int, total), count]
        part, entry = np.nonzero(sums[:, :, width])
        column = lambda x: pa.array(np.repeat(x, width + 1).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [column(part), column(entry), pa.array(np.tile(np.arange(width + 1, dtype=np.int32), len(part))),
             pa.array(sums[part, entry].ravel().tolist(), pa.int64())], ["part", "entry", "place", "total"])

    totals = (rows.select("embedding").mapInArrow(add, "part int, entry int, place int, total long")
              .groupBy("part", "entry", "place").agg(F.sum("total").alias("total")))
    # As many rows as the codebooks have numbers.
    summed = {(part, entry, place): total for part, entry, place, total in totals.collect()}
    out = [x.copy() for x in codebooks]
    for part, entry, place in summed:
        if place < width:
            out[part][entry, place] = summed[part, entry, place] // summed[part, entry, width]
    return out


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """One byte for each quarter of every vector, with the squared error that this makes.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. Components count as floor(1024 * x). Rows whose vector is NULL or
    holds a NULL, NaN or infinite number are left out. Vectors shorter than the
    longest one, or not divisible by four, are filled up with zeros. Each
    codebook starts from the 256 smallest ids (fewer rows give fewer entries;
    NULL ids come last) and moves to the means of what is nearest, four times.
    Repeated rows count as often as they occur. ``label_error`` is the error
    summed over all rows of the same label, NULL labels together. An empty table
    gives no rows. Numbers beyond 64 bits raise an error.
    """
    spark = vectors.sparkSession
    rows = storage.staged(vectors.filter(is_finite("embedding")).select("vec_id", "label", "embedding"), "vectors")
    longest = rows.agg(F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()[0]
    width = max(1, -(-longest // PARTS))
    start = rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding", "label").limit(ENTRIES).toArrow()
    codebooks = _parts(start.column("embedding").combine_chunks(), width)
    for _ in range(ROUNDS if len(start) else 0):
        codebooks = _improved(rows, codebooks, width)
    shared = spark.sparkContext.broadcast(codebooks)
    digest = hashlib.sha256(",".join(str(int(x)) for book in codebooks for x in book.ravel()).encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [SplitTree(x) for x in shared.value]
        for batch in batches:
            if batch.num_rows:
                found = [tree.nearest(x) for tree, x in zip(trees, _parts(batch.column("embedding"), width))]
                codes = np.stack([code for code, _ in found], 1).astype(np.uint8)
                error = sum(least for _, least in found)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:2], pa.array([x.tobytes().hex() for x in codes]),
                     pa.array([int(x) for x in error], pa.int64())], ["vec_id", "label", "code", "error"])

    kinds = dict(rows.dtypes)
    coded = storage.staged(rows.mapInArrow(
        encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("_of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(totals, F.col("label").eqNullSafe(F.col("_of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"), "label"))


def vector_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compressed codes of all embeddings."""
    return compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
