"""CSV file readers for the customer and usage extracts.

Strict readers bind the fixed schema by position (the header line is skipped
and may carry other names) and fail on a malformed value. Spark checks a
value only when a query reads its column, so :func:`require_valid` forces
every column once; a refresh that writes all columns gets the same effect.

Lenient readers follow the analysis notebook: dates are parsed strictly
except the cancel date, which becomes NULL when unparsable; a NULL channel
becomes ``Unknown``; usage binds columns by header name.

What an integer and a date look like is the same as for dropped lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from churnlens.sources.landing import CUSTOMER_FIELDS, USAGE_FIELDS, field_ok, typed


def _text(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """All fields as text; a line with another number of fields fails."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
            .option("enforceSchema", True).csv(path))


def _valid(field: Column, kind: str) -> Column:
    """The typed value; a malformed one fails the query."""
    return F.when(field_ok(field, kind), typed(field, kind)).otherwise(
        F.raise_error(F.concat(F.lit(f"not a {kind}: "), field)).cast(kind))


def _strict(spark: SparkSession, path: str, fields: list[tuple[str, str]]) -> DataFrame:
    raw = _text(spark, path, [name for name, _ in fields])
    return raw.select(*[_valid(F.col(name), kind).alias(name) for name, kind in fields])


def load_customers_csv(spark: SparkSession, path: str) -> DataFrame:
    """Customers bound by position to the five typed columns."""
    return _strict(spark, path, CUSTOMER_FIELDS)


def load_usage_csv(spark: SparkSession, path: str) -> DataFrame:
    """Usage bound by position to ``CUSTOMERID, action_type_id, total_usage``."""
    return _strict(spark, path, USAGE_FIELDS)


def require_valid(df: DataFrame) -> DataFrame:
    """Read every column once so that a malformed value fails now."""
    df.write.format("noop").mode("overwrite").save()
    return df


def _known(field: Column, null_tokens: Sequence[str]) -> Column:
    """The field, or NULL where it holds one of the texts that stand for a missing value."""
    return F.when(~field.isin(list(null_tokens)), field) if null_tokens else field


def load_customers_lenient(spark: SparkSession, path: str, null_tokens: Sequence[str] = ("NA",)) -> DataFrame:
    """Notebook-style customers: a bad id, signup or subscription date fails,
    a bad cancel date becomes NULL, a missing channel becomes ``Unknown``;
    ``null_tokens`` are read as missing."""
    names = [name for name, _ in CUSTOMER_FIELDS]
    value = {name: _known(F.col(name), null_tokens) for name in names}
    cancelled = F.when(field_ok(value["cancel_date"], "date"), typed(value["cancel_date"], "date"))
    return _text(spark, path, names).select(
        _valid(value["customerid"], "bigint").alias("customerid"),
        _valid(value["signup_date"], "date").alias("signup_date"),
        F.coalesce(value["channel"], F.lit("Unknown")).alias("channel"),
        _valid(value["first_subscription_date"], "date").alias("first_subscription_date"),
        cancelled.alias("cancel_date"))


def load_usage_by_header(spark: SparkSession, path: str, null_tokens: Sequence[str] = ("NA",)) -> DataFrame:
    """Usage bound by header name (any column order), with ``CUSTOMERID``
    renamed to ``customerid``."""
    raw = spark.read.option("header", True).option("mode", "FAILFAST").csv(path)
    names = {c.strip(): c for c in raw.columns}
    missing = [n for n, _ in USAGE_FIELDS if n not in names]
    if missing:
        raise ValueError(f"{path}: header lacks {missing}")
    return raw.select(*[_valid(_known(F.col(f"`{names[n]}`"), null_tokens), kind).alias(n) for n, kind in USAGE_FIELDS]) \
        .withColumnRenamed("CUSTOMERID", "customerid")
