"""From raw documents to packed training sequences, one stage after the other.

Every stage works on all that the one before it kept, and is written to shared
storage before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import storage
from churnlens.llm.boilerplate import drop_boilerplate
from churnlens.llm.decontamination import benchmark_hits
from churnlens.llm.language_id import UNKNOWN, fit_language_model, identify_languages
from churnlens.llm.packing import pack_documents
from churnlens.llm.simhash import near_duplicates


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is in a language; those without any letter go."""
    found = identify_languages(docs, fit_language_model(docs.select("doc_id", "text", "lang")))
    return found.filter(F.col("lang_pred") != UNKNOWN).select(docs.columns)


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that much of their source repeats."""
    shorter = drop_boilerplate(docs)
    changed = F.when(F.col("n_lines_dropped") > 0, F.char_length("text").cast("long"))
    return shorter.withColumn("n_chars", F.coalesce(changed, F.col("n_chars"))).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates: one with the smallest id, or any where none has an id."""
    # Ids may be missing or repeated, so rows get keys of their own; written down, they stay the same.
    keyed = storage.staged(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-rows")
    groups = near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = (keyed.select("_row", "doc_id").join(groups, "_row")
             .groupBy("component_id").agg(F.min(order).alias("first")).select("first._row"))
    return keyed.join(first, "_row", "left_semi").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    hits = benchmark_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return hits.filter(F.col("n_hit") == 0).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the remaining documents in sequences of 2,048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("boilerplate lines", drop_site_boilerplate),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = storage.documents(spark, folder)
    for _, stage in STAGES:
        docs = storage.staged(stage(spark, docs, folder), "corpus")
    return docs
