"""Concatenate all documents' tokens and cut the stream into equal sequences.

The first pass encodes each document once and stores its tokens with the tokens
before it in its partition. Partition totals give each partition's place in the
whole stream, so the second pass can cut every document by itself.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import storage
from churnlens.llm.textbytes import text_slices
from churnlens.llm.tokens import TEXT_BYTES, encoder

SEQUENCE_TOKENS = 2048
END_ID = 1

_TOKENS = "part int, part_start long, doc_id long, doc_tokens long, tokens binary"
_PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
           "sequence_id long, offset long, continued boolean")


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Each document's ids and the end id, packed, with its place in its partition."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, part, done = encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        end = np.array([end_id], enc.dtype).tobytes()
        for batch in batches:
            for rows, _, _ in text_slices(batch, limit=TEXT_BYTES):
                tokens = [ids + end for ids in enc.encode(rows.column("text").fill_null("").to_pylist())]
                counts = np.array([len(t) for t in tokens], np.int64) // enc.dtype.itemsize
                before = done + np.cumsum(counts) - counts
                done += int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(counts), part, np.int32)), pa.array(before), rows.column("doc_id"),
                     pa.array(counts), pa.array(tokens, pa.binary())],
                    ["part", "part_start", "doc_id", "doc_tokens", "tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, _TOKENS)


def cut(tokens: DataFrame, tokenizer_file: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut stored tokens into sequences; a document that crosses a boundary gets a piece on each side."""
    totals = tokens.groupBy("part").agg(F.max(F.col("part_start") + F.col("doc_tokens")).alias("n"))
    # One row for each partition of the first pass, whatever the number of documents.
    sizes = sorted((r["part"], r["n"]) for r in totals.collect())
    parts = np.array([p for p, _ in sizes], np.int64)
    starts = np.cumsum([0] + [n for _, n in sizes], dtype=np.int64)
    shared = tokens.sparkSession.sparkContext.broadcast((parts, starts))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = encoder(tokenizer_file).dtype
        parts, starts = shared.value
        for batch in batches:
            part, place, counts = (batch.column(i).to_numpy() for i in (0, 1, 3))
            first = starts[np.searchsorted(parts, part)] + place
            n = (first + counts - 1) // length - first // length + 1
            doc = np.repeat(np.arange(len(n)), n)
            nth = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
            sequence = first[doc] // length + nth
            start = np.maximum(sequence * length, first[doc])
            end = np.minimum((sequence + 1) * length, first[doc] + counts[doc])
            held, seen, sums = -1, None, np.empty(len(doc), np.int64)
            for i, (d, a, b) in enumerate(zip(doc.tolist(), (start - first[doc]).tolist(), (end - first[doc]).tolist())):
                if d != held:
                    held, seen = d, np.frombuffer(batch.column(4)[d].as_buffer(), dtype).astype("<u4")
                sums[i] = zlib.crc32(seen[a:b])
            yield pa.RecordBatch.from_arrays(
                [batch.column(2).take(pa.array(doc)), pa.array(start - first[doc]), pa.array(end - start),
                 pa.array(sums), pa.array(counts[doc]), pa.array(sequence), pa.array(start - sequence * length),
                 pa.array(nth > 0)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "continued"])

    return tokens.mapInArrow(pieces, _PIECES)


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """Pack documents into sequences of ``length`` tokens, one row for each piece of a document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A NULL or
    empty text is its end id alone. Repeated rows are packed each on its own,
    NULL ids are kept, and an empty table gives no rows. Only the last sequence
    can be short of ``length``.
    """
    return cut(storage.staged(tokenize(docs, tokenizer_file, end_id), "tokens"), tokenizer_file, length)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 2,048 tokens."""
    return pack_documents(storage.documents(spark, folder),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
