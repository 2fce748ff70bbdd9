"""Find benchmark text inside training documents.

A phrase is a window of consecutive words of a benchmark item. Each shard of the
documents gets an index of its word runs that could hold a phrase, and all
phrases are searched in it together. Words outside the benchmark's vocabulary
break runs, so ordinary text hardly enters the index.

Workers hold one block of the benchmark at a time. A benchmark of several blocks
takes a pass over the documents for each, and the spans found are merged after.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import storage
from churnlens.llm.fm_index import FmIndex
from churnlens.llm.textbytes import ALNUM, LOWER, PrefixHash, text_slices, word_bounds

WINDOW_WORDS = 10
# Benchmark bytes searched together, which bounds what is broadcast.
BLOCK_BYTES = 4 << 20
# Document bytes in one index.
SHARD_BYTES = 4 << 20

_HITS = "n_words long, n_hit long, items array<string>, spans array<struct<first:long,last:long>>"


@dataclass
class Phrases:
    """Distinct windows of a block of benchmark items, as numbers in its vocabulary."""

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]


def phrases_of(rows: list[tuple], window: int) -> Phrases:
    """Windows of the items; an item shorter than a window is one phrase, one without words none."""
    texts = pa.RecordBatch.from_pydict({"text": pa.array([t for _, t in rows], pa.string())})
    vocabulary, found, hashes, names = np.zeros(0, np.uint64), {}, [], []
    row = 0
    for _, data, offsets in text_slices(texts):
        starts, ends = word_bounds(data, offsets, ALNUM)
        words, first = PrefixHash(data, LOWER).of(starts, ends), np.searchsorted(starts, offsets)
        for a, b in zip(first, first[1:]):
            hashes.append(words[a:b])
            names.append(rows[row][0])
            row += 1
    if hashes:
        vocabulary = np.unique(np.concatenate(hashes))
    for name, words in zip(names, hashes):
        codes = np.searchsorted(vocabulary, words) + 1
        for i in range(max(len(codes) - window, 0) + 1 if len(codes) else 0):
            found.setdefault(tuple(codes[i:i + window].tolist()), set()).add(name)
    table, lengths = np.zeros((len(found), window), np.int64), np.zeros(len(found), np.int64)
    for i, phrase in enumerate(found):
        table[i, :len(phrase)], lengths[i] = phrase, len(phrase)
    return Phrases(vocabulary, table, lengths, [sorted(str(n) for n in v if n is not None) for v in found.values()])


def _blocks(benchmark: DataFrame, window: int) -> Iterator[Phrases]:
    rows, size, found = [], 0, False
    for name, text in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        rows.append((name, text))
        size += len(text or "")
        if size >= BLOCK_BYTES:
            yield phrases_of(rows, window)
            rows, size, found = [], 0, True
    if rows or not found:
        yield phrases_of(rows, window)


def search_words(words: np.ndarray, first: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(phrase number, word position) of every phrase in documents that start at the words ``first``."""
    none = np.zeros(0, np.int64)
    if not len(phrases.lengths) or not len(words):
        return none, none
    code = np.minimum(np.searchsorted(phrases.vocabulary, words), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[code] == words
    # Runs of known words within one document, at least as long as the shortest phrase.
    begins = np.zeros(len(words), bool)
    begins[first[first < len(words)]] = True
    begins |= np.concatenate([[True], ~known[:-1]])
    starts = np.flatnonzero(known & begins)
    stops = np.flatnonzero(known & np.concatenate([~known[1:] | begins[1:], [True]])) + 1
    long = stops - starts >= phrases.lengths.min()
    starts, sizes = starts[long], (stops - starts)[long]
    if not len(starts):
        return none, none
    offset = np.cumsum(sizes) - sizes
    source = np.repeat(starts - offset, sizes) + np.arange(int(sizes.sum()))
    index = FmIndex(code[source] + 1, offset)
    phrase, position = index.locate(*index.search(phrases.words, phrases.lengths))
    return phrase, source[position]


def _search(docs: DataFrame, phrases: Phrases) -> DataFrame:
    """``docs`` with the hits of one block of the benchmark."""
    block = docs.sparkSession.sparkContext.broadcast(phrases)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), _HITS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = block.value
        for batch in batches:
            for rows, data, offsets in text_slices(batch, limit=SHARD_BYTES):
                starts, ends = word_bounds(data, offsets, ALNUM)
                words, first = PrefixHash(data, LOWER).of(starts, ends), np.searchsorted(starts, offsets)
                change = np.zeros(len(words) + 1, np.int64)
                items: list[set[str]] = [set() for _ in range(rows.num_rows)]
                phrase, position = search_words(words, first, phrases)
                np.add.at(change, position, 1)
                np.add.at(change, position + phrases.lengths[phrase], -1)
                doc = np.searchsorted(first, position, "right") - 1
                for d, p in np.unique(np.stack([doc, phrase], 1), axis=0).tolist():
                    items[d].update(phrases.items[p])
                yield _with_hits(rows, first, np.cumsum(change)[:-1] > 0, items)

    return docs.mapInArrow(run, schema)


def merged_spans(spans: list[dict]) -> list[dict]:
    """Spans in order, with overlapping and touching ones joined."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: s["first"]):
        if out and span["first"] <= out[-1]["last"]:
            out[-1]["last"] = max(out[-1]["last"], span["last"])
        else:
            out.append(dict(span))
    return out


def _merge_blocks(docs: DataFrame, blocks: Iterator[Phrases]) -> DataFrame:
    """Search block after block, and merge what was found in each document."""
    # Ids may be missing or repeated, so rows get keys of their own; written down, they stay the same.
    keyed = storage.staged(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")),
                           "searched-documents")
    texts = keyed.select("row", F.col("doc")["text"].alias("text"))
    passes = []
    for block in blocks:
        found = _search(texts, block).drop("text", "n_hit")
        # The first pass keeps the word count of every document.
        passes.append(storage.staged(found.filter(F.size("items") + F.size("spans") > 0) if passes else found,
                                     "benchmark-hits"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [merged_spans(x) for x in batch.column("spans").to_pylist()]
            n_hit = [sum(s["last"] - s["first"] for s in x) for x in spans]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("n_words"), pa.array(n_hit, pa.int64()), batch.column("items"),
                 pa.array(spans, batch.column("spans").type)], ["row", "n_words", "n_hit", "items", "spans"])

    # A document has at most one row from each pass.
    hits = (reduce(DataFrame.unionByName, passes).groupBy("row")
            .agg(F.max("n_words").alias("n_words"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
                 F.flatten(F.collect_list("spans")).alias("spans"))
            .mapInArrow(merge, f"row long, {_HITS}"))
    return keyed.join(hits, "row").select("doc.*", "n_words", "n_hit", "items", "spans")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with its word count, words hit, the items that hit them, and merged spans of hit words.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
    case. NULL and wordless texts have no words and no hits; NULL or wordless
    benchmark texts match nothing. An item without an id marks words but is not
    named. Items that share an id count once. The added columns replace any of
    the same name.
    """
    docs = docs.drop("n_words", "n_hit", "items", "spans").withColumn("text", F.col("text").cast("string"))
    blocks = _blocks(benchmark, window)
    first = next(blocks)
    second = next(blocks, None)
    return _search(docs, first) if second is None else _merge_blocks(docs, chain([first, second], blocks))


def _with_hits(rows: pa.RecordBatch, first: np.ndarray, hit: np.ndarray, items: list[set[str]]) -> pa.RecordBatch:
    total = np.concatenate([[0], np.cumsum(hit)])
    begins = np.zeros(len(hit) + 1, bool)
    begins[first] = True
    a = np.flatnonzero(hit & (begins[:-1] | ~np.concatenate([[False], hit[:-1]])))
    b = np.flatnonzero(hit & (begins[1:] | ~np.concatenate([hit[1:], [False]]))) + 1
    doc = np.searchsorted(first, a, "right") - 1
    spans = pa.StructArray.from_arrays([pa.array(a - first[doc]), pa.array(b - first[doc])], ["first", "last"])
    columns = {"n_words": pa.array(np.diff(first)), "n_hit": pa.array(np.diff(total[first])),
               "items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
               "spans": pa.ListArray.from_arrays(pa.array(np.searchsorted(a, first).astype(np.int32)), spans)}
    return pa.RecordBatch.from_arrays([*rows.columns, *columns.values()], [*rows.schema.names, *columns])


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark text in every document: words hit and a digest of the items found."""
    docs = storage.documents(spark, folder).select("doc_id", "text")
    hits = benchmark_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
