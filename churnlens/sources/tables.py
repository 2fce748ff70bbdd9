"""Readers of the stored input tables (one Parquet dataset per table).

Readers only declare the scan; Catalyst prunes columns and pushes filters
from the operators down to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("customerid", T.LongType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("channel", T.StringType()),
    T.StructField("first_subscription_date", T.DateType()),
    T.StructField("cancel_date", T.DateType()),
])

USAGE_SCHEMA = T.StructType([
    T.StructField("CUSTOMERID", T.LongType()),
    T.StructField("action_type_id", T.LongType()),
    T.StructField("total_usage", T.LongType()),
])

TABLES = ("customers_raw", "usage_raw", "usage_events", "landing_lines", "action_labels", "channel_spend",
          "subscription_revenue", "validation_log")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def customers_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customers_raw")


def usage_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "usage_raw")


def usage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "usage_events")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def action_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "action_labels")


def channel_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "channel_spend")


def subscription_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscription_revenue")


def validation_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "validation_log")


def scan_view(spark: SparkSession, name: str, cache: bool = False) -> DataFrame:
    """Read a published view or table by name; ``cache=True`` keeps it for
    reuse across several slices (call ``unpersist()`` to refresh)."""
    df = spark.table(name)
    return df.persist() if cache else df
