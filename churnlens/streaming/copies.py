"""Which copy of a resent event counts, across the batches of a stream.

A job stores the copies it has counted under ``state_dir/seen``, one partition
per batch, and compares those of each new batch with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from churnlens.operators.events import EVENT_COLUMNS, events_dedup
from churnlens.streaming.feed import path_exists, store

# A batch that stopped while writing can leave a folder without files, so
# stored copies are read by this schema and never by looking at a file.
SEEN_SCHEMA = ("event_id long, customerid long, product_name string, action_type_id long, event_time timestamp, "
               "usage_count long, ingested_at timestamp, batch_id long")

# Copies of an event are compared in this order; NULL comes before every value.
_RANK = ["ingested_at", *(c for c in EVENT_COLUMNS if c not in ("event_id", "ingested_at"))]


def stored_copies(spark: SparkSession, state_dir: str, before: int) -> DataFrame | None:
    """Copies stored by the batches before one; None if there is no store yet."""
    if not path_exists(spark, f"{state_dir}/seen"):
        return None
    return spark.read.schema(SEEN_SCHEMA).parquet(f"{state_dir}/seen").where(F.col("batch_id") < before)


def better_copies(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The batch's events that are new or replace a stored copy; ``old`` holds the replaced copy or NULL."""
    new = events_dedup(batch)
    if stored is None:
        old_type = batch.select(F.struct(*_RANK).alias("old")).schema["old"].dataType
        return new.withColumn("old", F.lit(None).cast(old_type))
    span = batch.agg(F.min("event_id").alias("lo"), F.max("event_id").alias("hi")).first()
    near = (stored.where(F.col("event_id").between(span["lo"], span["hi"]))
            .select("event_id", F.struct(*_RANK).alias("old")))
    # Both sides are dealt and sorted by event id once, for the join and the choice among stored copies.
    best = (new.select("event_id", F.struct(*_RANK).alias("new")).join(near, "event_id", "left")
            .groupBy("event_id").agg(F.first("new").alias("new"), F.min("old").alias("old")))
    return (best.where(F.col("old").isNull() | (F.col("new") < F.col("old")))
            .select("event_id", "new.*", "old").select(*EVENT_COLUMNS, "old"))


def store_copies(changed: DataFrame, state_dir: str, batch_id: int) -> None:
    """Store a batch's copies; sorted ids let later batches skip the files that hold none of theirs."""
    store(changed.select(*EVENT_COLUMNS).sortWithinPartitions("event_id"), f"{state_dir}/seen/batch_id={batch_id}",
          "overwrite")
