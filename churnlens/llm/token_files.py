"""Binary files of token sequences with checksums, and an index for reads in any order.

A file is a run of records, each framed as

    length of the data      unsigned 64-bit, little-endian
    masked CRC-32 of the length bytes   unsigned 32-bit
    data                    the document's ids, packed
    masked CRC-32 of the data           unsigned 32-bit

A checksum is masked (rotated by 15 bits, plus a constant) so that data which
itself holds checksums stays well protected. The index is a Parquet table with
each record's document, file, byte offset and token count.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import storage
from churnlens.llm.textbytes import text_slices
from churnlens.llm.tokens import TEXT_BYTES, encoder
from churnlens.session import new_state_dir

END_ID = 2
_LENGTH = struct.Struct("<Q")
_SUM = struct.Struct("<I")
_FRAME_BYTES = _LENGTH.size + 2 * _SUM.size
_MASK_DELTA = 0xA282EAD8

_INDEX = "doc_id long, part int, file string, record_offset long, n_tokens long, token_bytes int, part_start long"
_READ = "doc_id long, start long, n_tokens long, ids_crc32 long"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + _MASK_DELTA) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    """One record: length, its checksum, the data, its checksum."""
    length = _LENGTH.pack(len(data))
    return b"".join((length, _SUM.pack(masked_crc(length)), data, _SUM.pack(masked_crc(data))))


def read_record(file: pa.NativeFile) -> bytes:
    """The next record's data; raises ``ValueError`` when a length or checksum is wrong."""
    head = file.read(_LENGTH.size + _SUM.size)
    if len(head) < _LENGTH.size + _SUM.size or masked_crc(head[:8]) != _SUM.unpack(head[8:])[0]:
        raise ValueError("damaged record length")
    size = _LENGTH.unpack(head[:8])[0]
    data, crc = file.read(size), file.read(_SUM.size)
    if len(data) < size or len(crc) < _SUM.size or masked_crc(data) != _SUM.unpack(crc)[0]:
        raise ValueError("damaged record data")
    return data


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encode documents in ascending ``doc_id`` order into files under ``folder``; return the index.

    Each task writes a file of its own name for each attempt, and only finished
    attempts enter the index, so a lost executor leaves no half-written record
    in use. NULL ids come first and NULL texts hold only the end id; rows that
    repeat an id are kept, in the order of their texts. Other columns are ignored.
    """
    rows = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, part = encoder(tokenizer_file), TaskContext.get().partitionId()
        end = np.array([end_id], enc.dtype).tobytes()
        target, base = fs.FileSystem.from_uri(folder)
        name = f"tokens-{part:06d}-{uuid.uuid4().hex}.rec"
        file, at, done = None, 0, 0
        for batch in batches:
            for docs_part, _, _ in text_slices(batch, limit=TEXT_BYTES):
                if file is None:
                    target.create_dir(base, recursive=True)
                    file = target.open_output_stream(f"{base}/{name}")
                tokens = [t + end for t in enc.encode(docs_part.column("text").fill_null("").to_pylist())]
                sizes = np.array([len(t) for t in tokens], np.int64)
                counts = sizes // enc.dtype.itemsize
                file.write(b"".join(map(frame, tokens)))
                framed = sizes + _FRAME_BYTES
                n = len(tokens)
                yield pa.RecordBatch.from_arrays(
                    [docs_part.column("doc_id"), pa.array(np.full(n, part, np.int32)), pa.array([name] * n),
                     pa.array(at + np.cumsum(framed) - framed), pa.array(counts),
                     pa.array(np.full(n, enc.dtype.itemsize, np.int32)), pa.array(done + np.cumsum(counts) - counts)],
                    ["doc_id", "part", "file", "record_offset", "n_tokens", "token_bytes", "part_start"])
                at, done = at + int(framed.sum()), done + int(counts.sum())
        if file is not None:
            file.close()

    index = rows.mapInArrow(write, _INDEX)
    index.write.parquet(f"{folder}/index")
    return index.sparkSession.read.schema(_INDEX).parquet(f"{folder}/index")


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """Read the indexed records back and check them: tokens before each document, count and CRC-32 of its ids.

    The index can be filtered or shuffled first; each record is found by its offset.
    """
    totals = index.groupBy("part").agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("n"))
    # One row for each written file, whatever the number of documents.
    sizes = sorted((r["part"], r["n"]) for r in totals.collect())
    parts = np.array([p for p, _ in sizes], np.int64)
    starts = np.cumsum([0] + [n for _, n in sizes], dtype=np.int64)
    shared = index.sparkSession.sparkContext.broadcast((parts, starts))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, base = fs.FileSystem.from_uri(folder)
        parts, starts = shared.value
        name, file, at = None, None, -1
        for batch in batches:
            sums = np.empty(batch.num_rows, np.int64)
            for i, (path, offset, n, width) in enumerate(zip(*(batch.column(c).to_pylist() for c in (2, 3, 4, 5)))):
                if path != name:
                    name, at = path, 0
                    file = pa.BufferedInputStream(source.open_input_file(f"{base}/{path}"), 1 << 20)
                if offset != at:
                    file = pa.BufferedInputStream(_opened_at(source, f"{base}/{path}", offset), 1 << 20)
                data = read_record(file)
                if len(data) != n * width:
                    raise ValueError(f"record at byte {offset} of {path} does not match the index")
                at = offset + len(data) + _FRAME_BYTES
                sums[i] = zlib.crc32(np.frombuffer(data, f"<u{width}").astype("<u4"))
            first = starts[np.searchsorted(parts, batch.column(1).to_numpy())] + batch.column(6).to_numpy()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(first), batch.column(4), pa.array(sums)],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return index.mapInArrow(read, _READ)


def _opened_at(source: fs.FileSystem, path: str, offset: int) -> pa.NativeFile:
    file = source.open_input_file(path)
    file.seek(offset)
    return file


def token_file_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' tokens as record files and return what the files hold."""
    target = new_state_dir(spark, "token-files")
    index = write_token_files(storage.documents(spark, folder),
                              os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), target)
    return read_token_files(index, target)
