"""Join helpers that keep skewed or unbounded inputs off a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

def left_join_keyed(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left`` LEFT JOIN ``right`` USING (``key``), where left rows with a NULL
    key bypass the shuffle: hash partitioning sends every NULL key to the same
    partition, so a table with many NULL keys would otherwise load one task.

    ``right`` has one row for each key. Tasks hold their share of it and let the
    rows of ``left`` pass, so neither the whole of ``right`` nor the rows of a busy
    key have to fit in memory.
    """
    matched = left.where(F.col(key).isNotNull()).join(right.hint("shuffle_hash"), key, "left")
    unmatched = left.where(F.col(key).isNull())
    for field in right.schema.fields:
        if field.name != key:
            unmatched = unmatched.withColumn(field.name, F.lit(None).cast(field.dataType))
    return matched.unionByName(unmatched)
