"""Drop lines that a large share of a site's pages repeat: menus, footers, notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import storage

# A line is boilerplate when more than this share of its site's pages have it ...
MAX_SHARE = 0.1
# ... and at least so many pages: two copies may be chance.
MIN_PAGES = 3


def _lines(text):
    return F.split(text, "\n", -1)


def _key(line):
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, site: str = "source", max_share: float = MAX_SHARE,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """Hashes of each site's boilerplate lines, one row for each site that has any.

    Counts are summed in the map tasks first, so a site or line with a third of
    all pages sends one row from each task. A site has fewer than average lines
    per page / ``max_share`` such lines, however many pages it has.
    """
    pages = docs.groupBy(F.col(site).alias("site")).agg(F.count(F.lit(1)).alias("site_pages"))
    # Blank lines carry no text: they are neither counted nor dropped.
    keys = F.array_distinct(F.transform(F.filter(_lines(F.col("text")), lambda x: F.trim(x) != ""), _key))
    counts = (docs.select(F.col(site).alias("site"), F.explode(keys).alias("line"))
              .groupBy("site", "line").agg(F.count(F.lit(1)).alias("line_pages"))
              .filter(F.col("line_pages") >= min_pages))
    return (counts.join(pages, counts["site"].eqNullSafe(pages["site"]))
            .filter(F.col("line_pages") > max_share * F.col("site_pages"))
            .groupBy(pages["site"]).agg(F.collect_list("line").alias("dropped_lines")))


def drop_boilerplate(docs: DataFrame, site: str = "source", max_share: float = MAX_SHARE,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """Remove from every text the lines that exceed ``max_share`` of its site's pages.

    Adds ``n_lines_dropped``, which replaces a column of that name. All rows and
    other columns are kept: a text left with no
    line is empty, and a NULL text stays NULL. Lines are compared without
    leading and trailing spaces. Pages with a NULL site count as one site, and
    repeated rows as pages of their own.
    """
    found = storage.staged(boilerplate_lines(docs, site, max_share, min_pages), "boilerplate")
    # The page's own columns stay in one struct, where no name can clash with those added here.
    pages = docs.select(F.struct("*").alias("page"))
    text = F.col("page")["text"]
    listed = F.col("dropped_lines").isNotNull() & text.isNotNull()
    kept = F.filter(_lines(text), lambda x: ~F.array_contains(F.col("dropped_lines"), _key(x)))
    joined = (pages.join(found, F.col("page")[site].eqNullSafe(F.col("site")), "left")
              .withColumn("kept_lines", F.when(listed, kept))
              .withColumn("n_dropped", F.when(listed, F.size(_lines(text)) - F.size("kept_lines")).otherwise(0)))
    shorter = F.when(F.col("n_dropped") > 0, F.array_join("kept_lines", "\n")).otherwise(text)
    return joined.select(
        *((shorter if c == "text" else F.col("page")[c]).alias(c) for c in docs.columns if c != "n_lines_dropped"),
        F.col("n_dropped").cast("long").alias("n_lines_dropped"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that over a tenth of their source's documents share."""
    return drop_boilerplate(storage.documents(spark, folder))
