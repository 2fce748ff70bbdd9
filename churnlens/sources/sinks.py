"""Writers: raw tables in a catalog database and the validation history."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, functions as F

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _checked(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database when it is missing (an existing one is kept)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_checked(database)}{where}")


def replace_table(df: DataFrame, database: str, name: str) -> None:
    """Overwrite ``database.name`` in full with ``df`` (columns and types kept).

    Rows are dealt evenly, so the number of files follows the data volume
    (``spark.sql.adaptive.advisoryPartitionSizeInBytes`` for each).
    """
    df.hint("rebalance").write.mode("overwrite").format("parquet").saveAsTable(f"{_checked(database)}.{_checked(name)}")


def replace_raw_tables(spark: SparkSession, customers: DataFrame, usage: DataFrame, database: str,
                       location: str | None = None) -> DataFrame:
    """Write both raw tables and return one row per table: name, rows and
    columns, read back from what was written."""
    ensure_database(spark, database, location)
    replace_table(customers, database, "customers_raw")
    replace_table(usage, database, "usage_raw")
    parts = []
    for name in ("customers_raw", "usage_raw"):
        written = spark.table(f"{database}.{name}")
        parts.append(written.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(written.columns)).alias("column_count")))
    return parts[0].unionByName(parts[1])


def append_validation_history(report: DataFrame, path: str) -> None:
    """Append the report to the history at ``path``, partitioned by run date
    and stamped with the time it was recorded; nothing is ever replaced."""
    (report.withColumn("recorded_at", F.current_timestamp())
     .write.mode("append").partitionBy("run_date").parquet(path))


def read_validation_history(spark: SparkSession, path: str) -> DataFrame:
    """The history with one status per run date and check: the latest recorded."""
    hist = spark.read.parquet(path)
    latest = hist.groupBy("run_date", "check").agg(F.max_by("status", "recorded_at").alias("status"))
    return latest.select("check", "status", "run_date")
