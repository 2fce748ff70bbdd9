"""Hard negatives: rows of another label that score almost as high as a positive.

Vectors are dealt into shards, each small enough for one task's memory, and every
anchor is searched in every shard. A shard keeps its rows in an inverted
multi-index: each half of the vectors has a codebook of its own, and a row lies in
the cell of its two nearest entries. How high a row of a cell can score is bounded
by both entries' scores and radii. A heap visits cells by falling bound, and stops
once no cell left can change the result, which is therefore exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm import storage
from churnlens.llm.vectors import is_finite, whole_numbers

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# A negative scores at least this many hundredths of its positive.
LEAST_PERCENT = 80

# Rows that a task holds in memory.
SHARD_ROWS = 131_072
# Smaller shards than this would cost more in anchors than they win in parallel work.
_LEAST_SHARD = 4_096
_CELL_ROWS = 64
_LEARN_ROWS = 8_192
_VISIT_ROWS = 1_024


def _codebook(points: np.ndarray, entries: int) -> np.ndarray:
    """A few rounds of k-means; any codebook gives right results, a good one needs fewer visits."""
    chosen = np.unique(points, axis=0)
    book = chosen[np.linspace(0, len(chosen) - 1, min(entries, len(chosen))).astype(int)]
    for _ in range(5):
        code = _nearest(points, book)
        used, place = np.unique(code, return_inverse=True)
        sums = np.zeros((len(used), points.shape[1]))
        np.add.at(sums, place, points)
        book = sums / np.bincount(place)[:, None]
    return book


def _nearest(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    return ((book * book).sum(1) - 2 * points @ book.T).argmin(1)


class MultiIndex:
    """Rows of one shard in cells of two half-space codebooks."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        n, cut = len(ids), (vectors.shape[1] + 1) // 2
        size = int(max(1, (n / _CELL_ROWS) ** 0.5))
        step = -(-n // _LEARN_ROWS)
        self.halves, codes = [], []
        for half in (slice(None, cut), slice(cut, None)):
            points = vectors[:, half].astype(float)
            book = _codebook(points[::step], size)
            code = _nearest(points, book)
            radius = np.zeros(len(book))
            np.maximum.at(radius, code, np.sqrt(((points - book[code]) ** 2).sum(1)))
            self.halves.append((half, book, radius))
            codes.append(code)
        across = len(self.halves[1][1])
        cell = codes[0] * across + codes[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(self.halves[0][1]) * across + 1)).tolist()
        self.across = across

    def visit(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Rows by falling bound of their cells, with their scores and the bound of all rows left."""
        ranked = []
        for half, book, radius in self.halves:
            part = query[half].astype(float)
            length = np.sqrt((part * part).sum())
            # The last term makes up for rounding.
            bound = book @ part + length * radius + 1e-9 * length * (radius + np.sqrt((book * book).sum(1))) + 1e-6
            order = np.argsort(-bound)
            ranked.append((bound[order].tolist(), order.tolist()))
        (first, i_of), (second, j_of) = ranked
        heap, rows, held = [(-first[0] - second[0], 0, 0)], [], 0
        while heap:
            _, i, j = heapq.heappop(heap)
            # Each cell has one way into the heap: along its row, or down the first column.
            if j + 1 < len(second):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
            cell = i_of[i] * self.across + j_of[j]
            a, b = self.starts[cell], self.starts[cell + 1]
            if b > a:
                rows.append(np.arange(a, b))
                held += b - a
            if held >= _VISIT_ROWS or held and not heap:
                at = np.concatenate(rows)
                yield at, self.vectors[at] @ query, -heap[0][0] if heap else -np.inf
                rows, held = [], 0


class Best:
    """The ``k`` highest scores so far, the smaller id first among equal ones."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.zeros(0, np.int64), np.zeros(0)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        if self.full():
            better = scores >= self.scores[-1]
            ids, scores = ids[better], scores[better]
        if len(ids):
            ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
            order = np.lexsort((ids, -scores))[:self.k]
            self.ids, self.scores = ids[order], scores[order]

    def full(self) -> bool:
        return len(self.ids) == self.k

    def final(self, bound: float) -> bool:
        """No row that scores ``bound`` or less can enter; an equal score could, by its id."""
        return self.full() and self.scores[-1] > bound


def best_positives(index: MultiIndex, anchor: int, label: int, query: np.ndarray) -> Best:
    best = Best(POSITIVES)
    for rows, scores, left in index.visit(query):
        fits = (index.labels[rows] == label) & (index.ids[rows] != anchor)
        best.add(index.ids[rows[fits]], scores[fits])
        if best.final(left):
            break
    return best


def best_negatives(index: MultiIndex, label: int, query: np.ndarray, positive_scores: list[int]) -> list[Best]:
    """For each positive's score, the best rows of other labels within its window."""
    windows = [(LEAST_PERCENT * score, 100 * score, Best(NEGATIVES)) for score in positive_scores]
    waiting = [w for w in windows if w[0] <= w[1]]
    for rows, scores, left in index.visit(query) if waiting else ():
        other = index.labels[rows] != label
        ids, hundredfold = index.ids[rows[other]], 100 * scores[other]
        for least, most, best in waiting:
            inside = (hundredfold >= least) & (hundredfold <= most)
            best.add(ids[inside], hundredfold[inside])
        waiting = [w for w in waiting if not w[2].final(100 * left) and 100 * left >= w[0]]
        if not waiting:
            break
    return [best for _, _, best in windows]


def _search(rows: DataFrame, anchors: DataFrame, shards: int, width: int, negatives: bool) -> DataFrame:
    """Each anchor's best rows in every shard, found by the task that holds the shard."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, index = None, [], None
        for batch in batches:
            columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
            # Rows come by shard, those to search before the anchors.
            starts = np.flatnonzero(np.diff(columns[0] * 2 + columns[1], prepend=-1)).tolist()
            for a, b in zip(starts, [*starts[1:], batch.num_rows]):
                if columns[0][a] != shard:
                    shard, parts, index = columns[0][a], [], None
                vectors = whole_numbers(batch.column("embedding").slice(a, b - a), SCALE, width)
                if not columns[1][a]:
                    parts.append((columns[2][a:b], columns[3][a:b], vectors))
                    continue
                if index is None:
                    if not parts:
                        continue
                    index, parts = MultiIndex(*map(np.concatenate, zip(*parts))), []
                wanted = batch.column("wanted").slice(a, b - a).to_pylist()
                out = []
                for anchor, label, query, pairs in zip(columns[2][a:b].tolist(), columns[3][a:b].tolist(), vectors, wanted):
                    if negatives:
                        found = best_negatives(index, label, query, [p["score"] for p in pairs])
                        out += [(anchor, p["id"], p["score"], i, int(s) // 100)
                                for p, best in zip(pairs, found) for i, s in zip(best.ids.tolist(), best.scores)]
                    else:
                        best = best_positives(index, anchor, label, query)
                        out += [(anchor, None, None, i, int(s)) for i, s in zip(best.ids.tolist(), best.scores)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in (zip(*out) if out else [[]] * 5)],
                    ["anchor_id", "positive_id", "positive_score", "id", "score"])

    columns = ["vec_id", "label", "embedding", "wanted"]
    none = F.lit(None).cast("array<struct<id:long,score:long>>")
    held = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("kind"),
                       "vec_id", "label", "embedding", none.alias("wanted"))
    asked = (anchors.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
             .select("shard", F.lit(1).alias("kind"), *columns))
    return (held.unionByName(asked).repartitionById(shards, "shard").sortWithinPartitions("shard", "kind")
            .mapInArrow(search, "anchor_id long, positive_id long, positive_score long, id long, score long"))


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Hard negatives of every anchor and each of its positives.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``; other columns are
    ignored, and ``is_anchor`` picks anchors by those three. Scores are inner
    products of floor(256 * x); the smaller id goes first among equal scores. An
    anchor's positives are its five best other rows of the same label. Their
    negatives are the five best rows of other labels that score at least 80 % of
    the positive and no more than it. A positive without any has no rows.

    Rows take no part if their id, label or vector is NULL or the vector holds a
    NULL, NaN or infinite number. Of rows with the same id one counts, the one with
    the smallest label and vector. Shorter vectors are filled up with zeros. An
    empty table gives no rows.
    """
    known = (vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite("embedding"))
             .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
             .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding")).alias("row"))
             .select("vec_id", "row.*"))
    rows = storage.staged(known, "vectors")
    n, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    tasks = min(vectors.sparkSession.sparkContext.defaultParallelism, n // _LEAST_SHARD)
    shards = max(1, tasks, -(-n // SHARD_ROWS))
    anchors = rows.filter(is_anchor)

    def first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    none = F.lit(None).cast("array<struct<id:long,score:long>>")
    positives = (first(_search(rows, anchors.withColumn("wanted", none), shards, width, False), ["anchor_id"], POSITIVES)
                 .groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("wanted")))
    asked = storage.staged(anchors.join(positives, anchors["vec_id"] == positives["anchor_id"]).drop("anchor_id"),
                           "anchors")
    found = first(_search(rows, asked, shards, width, True), ["anchor_id", "positive_id"], NEGATIVES)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
