"""Streaming per-customer, per-action usage totals, each event counted once.

Every micro-batch is handled in ``foreachBatch`` with distributed steps:

* the copies of an event inside the batch collapse to the one that
  :func:`churnlens.operators.events.events_dedup` keeps, combined map-side
  before the shuffle on ``event_id``;
* they are compared with the copies stored by earlier batches (only the files
  whose range of event ids the batch touches are read), and what is new is stored;
* new events are summed per (customer, action) and added to the current totals
  of just those keys. Where a copy replaces one that was already counted, the
  totals of the keys concerned are summed afresh from the stored copies, so the
  result does not depend on how the feed is cut into batches.

All writes go to partitions named after the batch id and replace that
partition when a batch is re-run after a failure, and reads only see
earlier batches, so with the query checkpoint the totals are exactly once
across stops and restarts. Readers take the latest row of each key.

:func:`compact_usage_totals` stores the latest rows alone as the table's new
base. Superseded files stay on storage for a retention job: a batch that is run
again may still need them.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.operators.events import EVENT_COLUMNS, events_dedup
from churnlens.streaming.copies import better_copies, store_copies, stored_copies
from churnlens.streaming.feed import path_exists, store

KEYS = ["customerid", "action_type_id"]
TOTALS = ["total_usage", "events", "first_event_time", "last_event_time"]
# A batch that stopped while writing can leave a folder without files, so
# stored state is read by these schemas and never by looking at a file.
TOTALS_SCHEMA = ("customerid long, action_type_id long, total_usage long, events long, "
                 "first_event_time timestamp, last_event_time timestamp, batch_id long")
COMPACTIONS_SCHEMA = "through long, path string"


def usage_totals(events: DataFrame) -> DataFrame:
    """The totals over a whole (batch) table of events."""
    return _sum_events(events_dedup(events))


def _sum_events(kept: DataFrame) -> DataFrame:
    known = kept.where(F.col("customerid").isNotNull() & F.col("action_type_id").isNotNull())
    return known.groupBy(*KEYS).agg(
        F.coalesce(F.sum("usage_count"), F.lit(0)).alias("total_usage"), F.count(F.lit(1)).alias("events"),
        F.min("event_time").alias("first_event_time"), F.max("event_time").alias("last_event_time"))


def _added_to(current: DataFrame, added: DataFrame) -> DataFrame:
    """The totals of the keys in ``added``, with what was counted before; ``added`` is computed once."""
    both = current.withColumn("new", F.lit(False)).unionByName(added.withColumn("new", F.lit(True)))
    return both.groupBy(*KEYS).agg(
        F.sum("total_usage").alias("total_usage"), F.sum("events").alias("events"),
        F.min("first_event_time").alias("first_event_time"), F.max("last_event_time").alias("last_event_time"),
        F.max("new").alias("new")).where("new").drop("new")


def _summed_afresh(changed: DataFrame, stored: DataFrame) -> DataFrame:
    """Totals from the stored copies of each key that gained or lost a replaced event; 0 events if none is left."""
    replaced = changed.where("old IS NOT NULL")
    keys = (replaced.select(*KEYS).unionByName(replaced.select(*[F.col(f"old.{k}").alias(k) for k in KEYS]))
            .dropna().distinct())
    kept = events_dedup(stored.select(*EVENT_COLUMNS).unionByName(changed.select(*EVENT_COLUMNS)))
    return keys.join(_sum_events(kept.join(keys, KEYS, "left_semi")), KEYS, "left").select(
        *KEYS, F.coalesce("total_usage", F.lit(0)).alias("total_usage"), F.coalesce("events", F.lit(0)).alias("events"),
        "first_event_time", "last_event_time")


def process_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    spark = batch.sparkSession
    stored = stored_copies(spark, state_dir, batch_id)
    changed = better_copies(batch, stored).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store_copies(changed, state_dir, batch_id)
        added = _sum_events(changed.where("old IS NULL"))
        current = _current_totals(spark, state_dir, batch_id)
        if current is not None:
            added = _added_to(current, added)
        if stored is not None and not changed.where("old IS NOT NULL").isEmpty():
            afresh = _summed_afresh(changed, stored)
            added = added.join(afresh.select(*KEYS), KEYS, "left_anti").unionByName(afresh)
        store(added, f"{state_dir}/totals/batch_id={batch_id}", "overwrite")
    finally:
        changed.unpersist()


def start_usage_totals(events_stream: DataFrame, state_dir: str, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Start the stream; totals go to ``state_dir/totals``, progress to
    ``state_dir/checkpoint``."""
    writer = (events_stream.writeStream
              .foreachBatch(lambda batch, batch_id: process_batch(batch, batch_id, state_dir))
              .option("checkpointLocation", f"{state_dir}/checkpoint"))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _base(spark: SparkSession, state_dir: str, before: int | None) -> tuple[int, str] | None:
    """The last batch in the newest finished compaction, and its folder."""
    if not path_exists(spark, f"{state_dir}/compactions"):
        return None
    done = spark.read.schema(COMPACTIONS_SCHEMA).parquet(f"{state_dir}/compactions")
    if before is not None:
        done = done.where(F.col("through") < before)
    last = done.orderBy(F.desc("through"), "path").first()
    return (last["through"], last["path"]) if last else None


def _current_totals(spark: SparkSession, state_dir: str, before: int | None = None) -> DataFrame | None:
    """The latest row of every key, as of all batches or those before one."""
    if not path_exists(spark, f"{state_dir}/totals"):
        return None
    rows = spark.read.schema(TOTALS_SCHEMA).parquet(f"{state_dir}/totals")
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    base = _base(spark, state_dir, before)
    if base:
        through, path = base
        compacted = spark.read.parquet(path).withColumn("batch_id", F.lit(through).cast("long"))
        rows = rows.where(F.col("batch_id") > through).unionByName(compacted)
    latest = rows.groupBy(*KEYS).agg(F.max_by(F.struct(*TOTALS), F.col("batch_id")).alias("t"))
    return latest.select(*KEYS, *[F.col(f"t.{c}").alias(c) for c in TOTALS])


def read_usage_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """The usage totals table: the latest written row of every key that has an event."""
    current = _current_totals(spark, state_dir)
    if current is None:
        return spark.createDataFrame([], TOTALS_SCHEMA).drop("batch_id")
    return current.where(F.col("events") > 0)


def compact_usage_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """Store one row per customer and action as the table's new base, and return the stored rows.

    The base counts only once it is written in full, so a compaction that stops
    early changes nothing. Run it while the stream is stopped.
    """
    through = (spark.read.schema(TOTALS_SCHEMA).parquet(f"{state_dir}/totals")
               .agg(F.max("batch_id")).first()[0])
    path = f"{state_dir}/compacted/{uuid.uuid4().hex}"
    store(read_usage_totals(spark, state_dir), path)
    if through is not None:
        spark.createDataFrame([(through, path)], COMPACTIONS_SCHEMA).write.mode("append").parquet(
            f"{state_dir}/compactions")
    return spark.read.parquet(path)
