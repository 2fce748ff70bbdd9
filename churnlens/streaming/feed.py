"""Event feed plumbing: staging a stored table as a file stream, and small
helpers for state kept next to a streaming query's checkpoint."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery


def store(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write ``df`` as Parquet with times as 64-bit microseconds.

    Spark's own form of a time takes 96 bits, most of the room of events and
    sessions, and lets no reader skip files by time. Readers accept both.
    """
    spark, name = df.sparkSession, "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(name)
    spark.conf.set(name, "TIMESTAMP_MICROS")
    try:
        df.write.mode(mode).option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(name, before)


def stage_feed(df: DataFrame, folder: str) -> str:
    """Write ``df`` as Parquet files into ``folder`` so that a file stream can
    read it (replaying a stored table through a streaming job)."""
    store(df, folder, "append")
    return folder


def read_feed(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``folder``, oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def deliveries(events: DataFrame, count: int) -> list[DataFrame]:
    """``events`` in about equal parts, each of which arrived before the next one."""
    shares = [i / count for i in range(1, count)]
    bounds = events.agg(F.percentile_approx("ingested_at", shares)).first()[0] if shares else None
    parts, rest = [], events
    for bound in sorted(set(bounds or [])):
        parts.append(rest.where(F.col("ingested_at") <= F.lit(bound)))
        rest = rest.where(F.col("ingested_at") > F.lit(bound))
    return [*parts, rest]


def replay(events: DataFrame, state_dir: str, start: Callable[[DataFrame, str], StreamingQuery],
           count: int = 3) -> None:
    """Run a streaming job over a stored event table as a schedule would.

    Each delivery lands in the feed folder, and the job is started again from
    its checkpoint to take it up, so batches come in arrival order.
    """
    for part in deliveries(events, count):
        stage_feed(part, f"{state_dir}/feed")
        start(read_feed(events.sparkSession, f"{state_dir}/feed", events.schema), state_dir).awaitTermination()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))
