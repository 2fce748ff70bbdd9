"""Streaming daily active users with a lateness allowance.

A row is too late when its ``event_time`` is more than the allowance before
the greatest ``event_time`` among rows that arrived strictly earlier (by
``ingested_at``). The stream must deliver batches in arrival order, which a
feed stamped at ingestion does by construction.

Each micro-batch is handled in ``foreachBatch`` with distributed steps:

* the greatest earlier ``event_time`` per arrival time inside the batch is a
  range-partitioned prefix maximum (no single-task window);
* what earlier batches saw is carried in one small "mark" row per batch:
  its latest arrival time, the greatest event time of all its rows and of
  its rows before that latest arrival time (so arrivals that share a time
  stamp across a batch boundary are still compared correctly);
* active (date, customer) pairs that no earlier batch counted, their number per
  date, the batch's mark and its dropped-row count are written to partitions
  named after the batch id, which are replaced if the batch is run again.

The result therefore does not depend on where the stream is cut into
batches, and a restart from the checkpoint neither loses nor double counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.functions.dates import utc_date
from churnlens.functions.ordered import prior_max
from churnlens.streaming.feed import path_exists

ALLOWANCE = dt.timedelta(hours=48)
# A batch that stopped while writing can leave a folder without files, so
# stored state is read by these schemas and never by looking at a file.
MARKS_SCHEMA = ("last_arrival timestamp, max_event timestamp, max_event_before_last timestamp, "
                "dropped_rows long, rows long, batch_id long")
PAIRS_SCHEMA = "activity_date date, customerid long, batch_id long"
DAYS_SCHEMA = "activity_date date, new_users long, batch_id long"


def _carried(spark: SparkSession, state_dir: str, batch_id: int):
    """(latest arrival B, max event time of all rows, max event time of rows
    arriving before B) over earlier batches, in microseconds, which no time
    zone changes; Nones when there are none."""
    marks_dir = f"{state_dir}/marks"
    if not path_exists(spark, marks_dir):
        return None, None, None
    marks = (spark.read.schema(MARKS_SCHEMA).parquet(marks_dir).where(F.col("batch_id") < batch_id)
             .select(*[F.unix_micros(c).alias(c) for c in ("last_arrival", "max_event", "max_event_before_last")]))
    row = marks.agg(F.max("last_arrival").alias("b")).first()
    b = row["b"]
    if b is None:
        return None, None, None
    agg = marks.agg(
        F.max("max_event").alias("m_all"),
        F.max(F.when(F.col("last_arrival") < F.lit(b), F.col("max_event"))
              .otherwise(F.col("max_event_before_last"))).alias("m_lt")).first()
    return b, agg["m_all"], agg["m_lt"]


def process_batch(batch: DataFrame, batch_id: int, state_dir: str,
                  allowance: dt.timedelta = ALLOWANCE) -> None:
    spark = batch.sparkSession
    rows = batch.select("customerid", "event_time", "usage_count", "ingested_at").persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        b, m_all, m_lt = _carried(spark, state_dir, batch_id)
        inside = prior_max(rows, "ingested_at", "event_time", "_prior")
        if b is None:
            carried = F.lit(None).cast("long")
        else:
            carried = (F.when(F.unix_micros("ingested_at") > F.lit(b), F.lit(m_all))
                       .otherwise(F.lit(m_lt)).cast("long"))
        limit = F.greatest(F.unix_micros("_prior"), carried)
        micros = int(allowance.total_seconds() * 1_000_000)
        late = F.coalesce(F.unix_micros("event_time") < limit - F.lit(micros), F.lit(False))
        assessed = rows.join(inside, "ingested_at", "left").withColumn("_late", late) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        kept = assessed.where(~F.col("_late") & F.col("customerid").isNotNull() & (F.col("usage_count") > 0)).select(
            utc_date("event_time").alias("activity_date"), "customerid")
        pairs = kept.distinct()
        if path_exists(spark, f"{state_dir}/pairs"):
            first, last = kept.agg(F.min("activity_date"), F.max("activity_date")).first()
            counted = (spark.read.schema(PAIRS_SCHEMA).parquet(f"{state_dir}/pairs")
                       .where((F.col("batch_id") < batch_id) & F.col("activity_date").between(first, last)))
            pairs = pairs.join(counted, ["activity_date", "customerid"], "left_anti")
        # Dates in order let later batches skip the files that hold none of theirs.
        (pairs.sortWithinPartitions("activity_date", "customerid")
         .write.mode("overwrite").parquet(f"{state_dir}/pairs/batch_id={batch_id}"))
        # The in-batch prior maximum never falls as arrival time grows, so its
        # largest value is the greatest event time before the last arrival.
        mark = assessed.agg(
            F.max("ingested_at").alias("last_arrival"),
            F.max("event_time").alias("max_event"),
            F.max("_prior").alias("max_event_before_last"),
            F.count_if(F.col("_late")).alias("dropped_rows"),
            F.count(F.lit(1)).alias("rows"))
        mark.write.mode("overwrite").parquet(f"{state_dir}/marks/batch_id={batch_id}")
        (spark.read.schema(PAIRS_SCHEMA).parquet(f"{state_dir}/pairs").where(F.col("batch_id") == batch_id)
         .groupBy("activity_date").agg(F.count(F.lit(1)).alias("new_users"))
         .write.mode("overwrite").parquet(f"{state_dir}/days/batch_id={batch_id}"))
        assessed.unpersist()
    finally:
        rows.unpersist()


def start_active_users(events_stream: DataFrame, state_dir: str, allowance: dt.timedelta = ALLOWANCE,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream; results and marks live under ``state_dir``."""
    writer = (events_stream.writeStream
              .foreachBatch(lambda batch, batch_id: process_batch(batch, batch_id, state_dir, allowance))
              .option("checkpointLocation", f"{state_dir}/checkpoint"))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_daily_active_users(spark: SparkSession, state_dir: str) -> DataFrame:
    """Day counts so far: one row per date with an active kept event."""
    days = spark.read.schema(DAYS_SCHEMA).parquet(f"{state_dir}/days")
    return days.groupBy("activity_date").agg(F.sum("new_users").alias("active_users"))


def dropped_late_rows(spark: SparkSession, state_dir: str) -> int:
    """Rows dropped as too late so far."""
    marks = f"{state_dir}/marks"
    if not path_exists(spark, marks):
        return 0
    return int(spark.read.schema(MARKS_SCHEMA).parquet(marks).agg(F.coalesce(F.sum("dropped_rows"), F.lit(0))).first()[0])
