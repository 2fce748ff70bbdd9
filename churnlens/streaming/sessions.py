"""Product sessions per customer from the event feed, corrected when events arrive late.

A session ends where a customer is quiet for the length of a gap. Two events in
the same gap-long slot of the clock always share a session, so events are first
summed per customer, slot and action, in the map tasks already. What is then put in order
per customer grows with the time covered, not with the events of a busy account.

Every micro-batch merges its slots with the stored sessions near them: a late
event can lengthen a session or join two. Where a copy replaces one that was
counted with other values, the session that held it is built afresh from the
stored copies. Each batch writes the sessions it changed, and an empty row for each
that no longer exists, to a partition of its own; readers take the latest row of each session.
A batch that is run again replaces its partition and reads only earlier ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.operators.events import active_events, events_dedup
from churnlens.streaming.copies import better_copies, store_copies, stored_copies
from churnlens.streaming.feed import path_exists, store

GAP = dt.timedelta(minutes=30)
KEYS = ["customerid", "session_start"]
VALUES = ["session_end", "events", "total_usage", "actions"]
# ``latest_end`` is the greatest end that any version of the session had, NULL where that is the
# row's own. It lets a batch pass over sessions that ended long before, without missing the newest
# version of one.
SESSIONS_SCHEMA = ("customerid long, session_start timestamp, session_end timestamp, events long, total_usage long, "
                   "actions array<long>, latest_end timestamp, batch_id long")


def _slots(kept: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Counted events, one of each id, summed per customer, gap-long slot and action."""
    micros = F.unix_micros("event_time")
    slot = micros - F.pmod(micros, F.lit(gap // dt.timedelta(microseconds=1)))
    return active_events(kept).groupBy("customerid", slot.alias("slot"), "action_type_id").agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"), F.sum("usage_count").alias("total_usage")).select(
        "customerid", "session_start", "session_end", "events", "total_usage",
        F.array_compact(F.array("action_type_id")).alias("actions"))


def _numbered(pieces: DataFrame, gap: dt.timedelta) -> DataFrame:
    """``pieces`` of sessions with the number of the session they belong to, per customer."""
    in_order = Window.partitionBy("customerid").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    micros = gap // dt.timedelta(microseconds=1)
    begins = F.coalesce(F.unix_micros("session_start") - F.unix_micros(reached) >= micros, F.lit(True))
    return (pieces.withColumn("begins", begins.cast("int"))
            .withColumn("number", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .drop("begins"))


def _joined(numbered: DataFrame) -> DataFrame:
    return numbered.groupBy("customerid", "number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"), F.sum("total_usage").alias("total_usage"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("actions")))).alias("actions")).drop("number")


def usage_sessions(events: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """The sessions of a whole (batch) table of events."""
    return _joined(_numbered(_slots(events_dedup(events), gap), gap))


def _stored(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every stored version of every session."""
    return (spark.read.schema(SESSIONS_SCHEMA).parquet(f"{state_dir}/sessions")
            .withColumn("latest_end", F.coalesce("latest_end", "session_end")))


def _current(rows: DataFrame, *more: str) -> DataFrame:
    """The latest row of every session that still exists, with its values and the columns ``more``."""
    latest = rows.groupBy(*KEYS).agg(F.max_by(F.struct(*VALUES, *more), "batch_id").alias("s"))
    return latest.select(*KEYS, "s.*").where(F.col("events") > 0)


def _near_sessions(spark: SparkSession, state_dir: str, batch_id: int, changed: DataFrame,
                   gap: dt.timedelta) -> DataFrame:
    """Stored sessions of the batch's customers that its events, or those they replace, could touch."""
    rows = _stored(spark, state_dir).where(F.col("batch_id") < batch_id)
    times = changed.select("customerid", "event_time").unionByName(
        changed.where("old IS NOT NULL").select("old.customerid", "old.event_time"))
    edges = [(F.min("event_time") - F.lit(gap)).alias("lo"), (F.max("event_time") + F.lit(gap)).alias("hi")]
    lo, hi = times.agg(*edges).first()
    span = times.groupBy("customerid").agg(*edges)
    near = rows.where((F.col("latest_end") >= F.lit(lo)) & (F.col("session_start") <= F.lit(hi)))
    return _current(near.join(span, "customerid").where((F.col("latest_end") >= F.col("lo"))
                                                        & (F.col("session_start") <= F.col("hi"))), "latest_end")


def _remaining_events(stored: DataFrame, changed: DataFrame, dissolved: DataFrame) -> DataFrame:
    """Counted copies in the ``dissolved`` sessions, without the events that the batch changed."""
    spans = dissolved.select(F.col("customerid").alias("owner"), "session_start", "session_end")
    inside = ((F.col("customerid") == F.col("owner"))
              & F.col("event_time").between(F.col("session_start"), F.col("session_end")))
    ids = stored.join(spans, inside, "left_semi").select("event_id").distinct()
    kept = events_dedup(stored.join(ids, "event_id", "left_semi"))
    return kept.join(spans, inside, "left_semi").join(changed.select("event_id"), "event_id", "left_anti")


def process_batch(batch: DataFrame, batch_id: int, state_dir: str, gap: dt.timedelta = GAP) -> None:
    spark = batch.sparkSession
    stored = stored_copies(spark, state_dir, batch_id)
    changed = better_copies(batch, stored).persist(StorageLevel.MEMORY_AND_DISK)
    held = [changed]
    try:
        store_copies(changed, state_dir, batch_id)
        # A copy that only arrived earlier changes no session.
        facts = ["customerid", "event_time", "usage_count", "action_type_id"]
        same = F.col("old").isNotNull() & F.struct(*facts).eqNullSafe(F.struct(*[F.col(f"old.{c}") for c in facts]))
        moved = changed.where(~same)
        added = _slots(moved, gap)
        gone = None
        if stored is None or not path_exists(spark, f"{state_dir}/sessions"):
            pieces = added.withColumn("stored", F.lit(False)).withColumn("latest_end", F.col("session_end"))
        else:
            near = _near_sessions(spark, state_dir, batch_id, moved, gap).persist(StorageLevel.MEMORY_AND_DISK)
            held.append(near)
            lost = active_events(moved.where("old IS NOT NULL").select("old.*")).select(
                F.col("customerid").alias("owner"), F.col("event_time").alias("at"))
            if not lost.isEmpty():
                gone = near.join(lost, (F.col("customerid") == F.col("owner"))
                                 & F.col("at").between(F.col("session_start"), F.col("session_end")), "left_semi")
                near = near.join(gone.select(*KEYS), KEYS, "left_anti")
                added = added.unionByName(_slots(_remaining_events(stored, moved, gone), gap))
            pieces = near.withColumn("stored", F.lit(True)).unionByName(
                added.withColumn("stored", F.lit(False)).withColumn("latest_end", F.col("session_end")))
        whole = Window.partitionBy("customerid", "number")
        touched = (_numbered(pieces, gap).withColumn("grown", F.max(~F.col("stored")).over(whole))
                   .where("grown").persist(StorageLevel.MEMORY_AND_DISK))
        held.append(touched)
        replaced = touched.where("stored").select(*KEYS, "latest_end")
        if gone is not None:
            replaced = replaced.unionByName(gone.select(*KEYS, "latest_end"))
        rows = _joined(touched).withColumn("latest_end", F.col("session_end")).unionByName(
            replaced.withColumn("events", F.lit(0).cast("long")), allowMissingColumns=True)
        written = rows.groupBy(*KEYS).agg(F.max_by(F.struct(*VALUES), "events").alias("s"),
                                          F.max("latest_end").alias("latest_end"))
        store(written.select(*KEYS, "s.*", F.nullif("latest_end", "s.session_end").alias("latest_end")),
              f"{state_dir}/sessions/batch_id={batch_id}", "overwrite")
    finally:
        for frame in held:
            frame.unpersist()


def start_usage_sessions(events_stream: DataFrame, state_dir: str, gap: dt.timedelta = GAP,
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream; sessions go to ``state_dir/sessions``, progress to ``state_dir/checkpoint``."""
    writer = (events_stream.writeStream
              .foreachBatch(lambda batch, batch_id: process_batch(batch, batch_id, state_dir, gap))
              .option("checkpointLocation", f"{state_dir}/checkpoint"))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_usage_sessions(spark: SparkSession, state_dir: str) -> DataFrame:
    """The sessions as of the last batch: customer, start, end, events, usage and distinct actions."""
    if not path_exists(spark, f"{state_dir}/sessions"):
        return spark.createDataFrame([], SESSIONS_SCHEMA).select(*KEYS, *VALUES)
    return _current(_stored(spark, state_dir))
