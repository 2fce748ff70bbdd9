"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.session import new_state_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder and read it back.

    Later steps then start from files, so a lost executor costs only its own
    running tasks, and Spark knows the table's size when it picks a join.
    """
    spark = df.sparkSession
    path = new_state_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")
