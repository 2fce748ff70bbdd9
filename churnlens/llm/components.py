"""Connected components of links too many for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm import storage


def local_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by one from each node to the smallest node it reaches in this batch."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    far = root != np.arange(len(nodes))
    return nodes[far], nodes[root[far]]


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node; a component's name is its smallest node.

    ``links`` has the long columns ``a`` and ``b``. Each round points neighbours
    to the smallest node around them (first larger neighbours, then smaller
    ones), until nothing changes. The minima are summed up before the shuffle,
    so a node with very many links does not fill one task.
    """
    edges = storage.staged(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u <> v").distinct(),
        "links")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        spread = (both.join(lowest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                  .distinct())
        lowest = spread.groupBy("u").agg(F.min("v").alias("m"))
        gathered = (spread.join(lowest, "u").select(F.when(F.col("v") == F.col("m"), F.col("u"))
                                                    .otherwise(F.col("v")).alias("u"), F.col("m").alias("v")))
        direct = lowest.select("u", F.col("m").alias("v"))
        edges = storage.staged(gathered.union(direct).filter("u <> v").distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
