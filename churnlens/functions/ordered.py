"""Order-dependent aggregates computed in parallel: running totals and exact
discrete quantiles.

A plain ``Window.orderBy`` without a partition key moves every row into one
task. Here rows are first cut into contiguous ranges of the ordering column,
using approximate quantile boundaries (one for each shuffle partition, fetched
once); each range's totals become one small row, and every row adds the
totals of all earlier ranges to a running sum inside its own range. Each task sees only its range, so the work spreads over the
cluster while the result stays exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, functions as F


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return max(1, int(buckets))
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _search(value: Column, bounds: list, lo: int, hi: int) -> Column:
    """Number of sorted ``bounds[lo:hi]`` that are <= value, plus ``lo``: a
    balanced CASE tree, so each row makes log2(k) comparisons."""
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(value < F.lit(bounds[mid]), _search(value, bounds, lo, mid)) \
        .otherwise(_search(value, bounds, mid + 1, hi))


def range_bucket(df: DataFrame, order_col: str, buckets: int | None = None) -> Column:
    """Index of the contiguous value range that holds ``order_col``.

    Boundaries are approximate quantiles of ``order_col``, computed by one
    distributed aggregate; only the boundary values (one less than the
    shuffle partitions by default) reach the driver. Equal values always fall into the same range.
    """
    k = _bucket_count(df, buckets)
    if k == 1:
        return F.lit(0)
    probs = [i / k for i in range(1, k)]
    # The boundaries only balance the work between ranges (exactness comes
    # from the per-range windows), so a coarse sketch is enough.
    bounds = df.select(F.percentile_approx(F.col(order_col), probs, max(100, 20 * k))).first()[0]
    if not bounds:
        return F.lit(0)
    bounds = sorted(set(bounds))
    return _search(F.col(order_col), bounds, 0, len(bounds))


def running_totals(df: DataFrame, order_col: str, sum_cols: list[str],
                   buckets: int | None = None, prefix: str = "cum_",
                   total_prefix: str = "total_") -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over all rows whose ``order_col`` is
    less than or equal to this row's, and ``total_<c>``, its sum over all
    rows, for each column in ``sum_cols``.

    Rows with a NULL ``order_col`` are dropped.
    """
    base = df.where(F.col(order_col).isNotNull())
    tagged = base.withColumn("_range", range_bucket(base, order_col, buckets))
    totals = tagged.groupBy("_range").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    # One row per range: bounded by the range count, so broadcasting is safe.
    offsets = totals.select(
        "_range",
        *[F.coalesce(F.sum(f"_tot_{c}").over(earlier), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
        *[F.sum(f"_tot_{c}").over(everything).alias(f"{total_prefix}{c}") for c in sum_cols])
    inside = (Window.partitionBy("_range").orderBy(order_col)
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (tagged.join(F.broadcast(offsets), "_range")
            .select(*[F.col(c) for c in df.columns],
                    *[(F.col(f"_off_{c}") + F.sum(c).over(inside)).alias(f"{prefix}{c}")
                      for c in sum_cols],
                    *[F.col(f"{total_prefix}{c}") for c in sum_cols]))


def _as_fraction(q: float) -> tuple[int, int]:
    d = Decimal(str(q))
    if d < 0 or d > 1:
        raise ValueError(f"quantile {q} is outside [0, 1]")
    exp = -d.as_tuple().exponent if d.as_tuple().exponent < 0 else 0
    return int(d * (10 ** exp)), 10 ** exp


def discrete_quantiles(values: DataFrame, value_col: str, quantiles: list[float],
                       buckets: int | None = None) -> DataFrame:
    """Exact discrete quantiles of ``value_col``: for each q the smallest value v
    such that at least q times the count of non-NULL values are <= v.

    Returns one row with a column ``q_<i>`` per requested quantile (NULL when
    there is no value). Values are collapsed to (value, count) pairs and the
    cumulative counts are computed range by range, so no task holds more than
    its value range, and integers stay exact at any size.
    """
    present = values.where(F.col(value_col).isNotNull())
    hist = present.groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
    cum = running_totals(hist, value_col, ["_n"], buckets)
    aggs = []
    for i, q in enumerate(quantiles):
        num, den = _as_fraction(q)
        # cum / total >= num / den, in exact integer arithmetic.
        reached = F.col("cum__n") * F.lit(den) >= F.lit(num) * F.col("total__n")
        aggs.append(F.min(F.when(reached, F.col(value_col))).alias(f"q_{i}"))
    return cum.agg(*aggs)


def prior_max(df: DataFrame, order_col: str, value_col: str, out_col: str = "prior_max",
              buckets: int | None = None) -> DataFrame:
    """For each distinct ``order_col`` value t: the largest ``value_col`` over
    rows whose ``order_col`` is strictly below t (NULL for the first value).

    Computed range by range like :func:`running_totals`, so no task holds
    more than one range of ordering values.
    """
    per = (df.where(F.col(order_col).isNotNull())
           .groupBy(order_col).agg(F.max(value_col).alias("_mx")))
    tagged = per.withColumn("_range", range_bucket(per, order_col, buckets))
    ranges = tagged.groupBy("_range").agg(F.max("_mx").alias("_rmax"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("_range", F.max("_rmax").over(earlier).alias("_off"))
    inside = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (tagged.join(F.broadcast(offsets), "_range")
            .select(order_col, F.greatest(F.col("_off"), F.max("_mx").over(inside)).alias(out_col)))


def row_numbers(df: DataFrame, order_col: str, out_col: str) -> DataFrame:
    """Number all rows from 0 in the order of ``order_col``.

    Rows are sorted in ranges and stored under the checkpoint folder, so that
    both steps see the same ranges; each range then starts from the number of
    rows in those before it.
    """
    ordered = (df.repartitionByRange(order_col).sortWithinPartitions(order_col)
               .withColumn("_id", F.monotonically_increasing_id()).checkpoint()
               .withColumn("_range", F.shiftright("_id", 33)))
    sizes = ordered.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"), F.min("_id").alias("_first"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range.
    offsets = sizes.select("_range", "_first", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    return ordered.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_id") - F.col("_first") + F.col("_before")).alias(out_col))
