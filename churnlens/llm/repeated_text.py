"""Remove byte strings that an earlier document already holds, with suffix arrays in growing levels.

Every 50-byte string has one anchor: the 10-byte piece inside it with the
smallest hash. Equal strings have the same anchor, so they meet in the same
bucket. A segment is the text around an anchor that such strings cover.

Each bucket keeps a family of suffix arrays. Every new batch of segments gets
its own array, sorted by the text from the anchor on and, for text that precedes
it, from 20 bytes before. The array is merged with each existing level; entries
with equal text there are the only ones that can share a long string, and those
are compared in full. Then levels of equal size are merged, so that a batch
meets few levels and an entry is moved few times.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import storage
from churnlens.llm.textbytes import PrefixHash, text_slices

MATCH_BYTES = 50
ANCHOR_BYTES = 10

# Text whose segments make one bucket, and segments that make one batch in it.
BUCKET_TEXT_BYTES = 8 << 20
BATCH_SEGMENTS = 60_000
# Segment bytes that a task collects before it sends them to their buckets.
SEND_BYTES = 96 << 20
# Spans that a task collects before it sends them to their documents.
SEND_SPANS = 1_000_000

_PLACE_BITS = 24
# Places in a text lie below this bit; above it, a hash tells texts of one id apart.
SALT_SHIFT = 40
_NO_ID = np.iinfo(np.int64).max


@dataclass
class Segments:
    """Segments with their document, the place of their first byte in it, and their anchor in the segment."""

    doc: np.ndarray
    start: np.ndarray
    anchor: np.ndarray
    length: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.doc)

    def offsets(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.length)])

    def take(self, chosen: np.ndarray) -> Segments:
        offsets, length = self.offsets()[:-1][chosen], self.length[chosen]
        return Segments(self.doc[chosen], self.start[chosen], self.anchor[chosen], length,
                        self.data[ranges(offsets, length)])

    @staticmethod
    def join(parts: list[Segments]) -> Segments:
        return Segments(*(np.concatenate([getattr(p, f) for p in parts])
                          for f in ("doc", "start", "anchor", "length", "data")))

    def pack(self) -> bytes:
        """Bytes that compress well: documents as steps from one to the next, and numbers byte by byte."""
        in_order = (self.doc[1:] >= self.doc[:-1]).all()
        by_doc = self if in_order else self.take(np.argsort(self.doc, kind="stable"))
        numbers = np.stack([np.diff(by_doc.doc, prepend=0), by_doc.start], 1)
        return b"".join([np.int64(len(self)).tobytes(), numbers.view(np.uint8).T.tobytes(),
                         by_doc.anchor.astype(np.uint8).tobytes(),
                         by_doc.length.astype(np.uint8).tobytes(), by_doc.data.tobytes()])

    @staticmethod
    def unpack(packed: bytes) -> Segments:
        n = int(np.frombuffer(packed, np.int64, 1)[0])
        numbers = np.frombuffer(packed, np.uint8, 16 * n, 8).reshape(16, n)
        doc, start = np.ascontiguousarray(numbers.T).view(np.int64).T
        anchor, length = np.frombuffer(packed, np.uint8, 2 * n, 8 + 16 * n).reshape(2, n).astype(np.int64)
        return Segments(np.cumsum(doc), start, anchor, length, np.frombuffer(packed, np.uint8, -1, 8 + 18 * n))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of several ranges, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def cut_segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First byte, anchor and end of every segment of several texts, and the anchors' hashes."""
    n, pieces = len(data), len(data) - ANCHOR_BYTES + 1
    if n < MATCH_BYTES:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64)
    places = np.arange(pieces)
    hashes = PrefixHash(data).of(places, places + ANCHOR_BYTES)
    low_bits = np.uint64((1 << max(_PLACE_BITS, n.bit_length())) - 1)
    least, span, width = (hashes & ~low_bits) | places.astype(np.uint64), 1, MATCH_BYTES - ANCHOR_BYTES + 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[:len(least) - width + span], least[width - span:])
    anchor = (least & low_bits).astype(np.int64)
    # Strings that lie within one text.
    change = np.zeros(n + 1, np.int32)
    np.add.at(change, offsets[:-1], 1)
    np.add.at(change, np.maximum(offsets[1:] - MATCH_BYTES + 1, offsets[:-1]), -1)
    inside = np.cumsum(change)[:len(anchor)] > 0
    begins = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | ~inside[:-1]])
    begins[offsets[offsets < len(begins)]] = True
    first = np.flatnonzero(inside & begins)
    last = np.flatnonzero(inside & np.concatenate([begins[1:] | ~inside[1:], [True]]))
    return first, anchor[first], last + MATCH_BYTES, hashes[anchor[first]]


def later_copies(content: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Places, in order, whose content a smaller document has too."""
    if not len(content):
        return np.zeros(0, np.int64)
    order = np.argsort(content)
    content, doc = content[order], doc[order]
    groups = np.concatenate([[0], np.flatnonzero(content[1:] != content[:-1]) + 1])
    least = np.repeat(np.minimum.reduceat(doc, groups), np.diff(np.append(groups, len(order))))
    return np.sort(order[doc > least])


def earlier_strings(segments: Segments) -> tuple[np.ndarray, np.ndarray]:
    """(segment number, place in it) of each 50-byte string that a smaller document among these has too."""
    offsets, strings = segments.offsets(), segments.length - MATCH_BYTES + 1
    place = ranges(offsets[:-1], strings)
    owner = np.repeat(np.arange(len(segments)), strings)
    hashes = PrefixHash(segments.data).of(place, place + MATCH_BYTES)
    repeated = later_copies(hashes, segments.doc[owner])
    return owner[repeated], place[repeated] - offsets[owner[repeated]]


@dataclass
class SuffixArray:
    """Segments with their sampled suffixes in sorted order."""

    segments: Segments
    suffixes: np.ndarray
    owner: np.ndarray

    @staticmethod
    def of(segments: Segments) -> SuffixArray:
        """A shared 50-byte string has 20 more bytes on one side of the anchor at least: two suffixes suffice."""
        reach = (MATCH_BYTES - ANCHOR_BYTES) // 2
        at, texts, owners = segments.offsets()[:-1] + segments.anchor, [], []
        for side, before, after in ((ord("a"), 0, ANCHOR_BYTES + reach), (ord("b"), reach, ANCHOR_BYTES)):
            own = np.flatnonzero((segments.anchor >= before) & (segments.anchor + after <= segments.length))
            text = np.empty((len(own), before + after + 1), np.uint8)
            text[:, 0] = side
            text[:, 1:] = segments.data[(at[own] - before)[:, None] + np.arange(before + after)]
            texts.append(text)
            owners.append(own)
        suffixes = np.concatenate(texts).view(f"S{ANCHOR_BYTES + reach + 1}").ravel()
        order = np.argsort(suffixes, kind="stable")
        return SuffixArray(segments, suffixes[order], np.concatenate(owners)[order])

    def merge(self, newer: SuffixArray) -> tuple[SuffixArray, np.ndarray]:
        """Both arrays in one order, and the segments with a suffix that a newer one shares."""
        both = np.concatenate([self.suffixes, newer.suffixes])
        # A stable sort of two sorted runs is a merge.
        order = np.argsort(both, kind="stable")
        suffixes = both[order]
        owner = np.concatenate([self.owner, newer.owner + len(self.segments)])[order]
        groups = np.concatenate([[0], np.flatnonzero(suffixes[1:] != suffixes[:-1]) + 1])
        size = np.diff(np.append(groups, len(order)))
        fresh = np.logical_or.reduceat(order >= len(self.suffixes), groups) if len(order) else np.zeros(0, bool)
        shared = np.unique(owner[np.repeat((size > 1) & fresh, size)]) if len(order) else np.zeros(0, np.int64)
        return SuffixArray(Segments.join([self.segments, newer.segments]), suffixes, owner), shared


class LevelledIndex:
    """Suffix arrays of one bucket, each about twice as large as the next."""

    def __init__(self) -> None:
        self.levels: list[SuffixArray] = []

    def add(self, batch: Segments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index a batch; return (doc, first, end) of strings, old or new, that a smaller document has."""
        found = []
        new, known = SuffixArray.of(batch), np.zeros(int(batch.length.sum()), bool)
        offsets = batch.offsets()
        empty = SuffixArray(batch.take(np.zeros(0, np.int64)), new.suffixes[:0], new.owner[:0])
        for level in [empty, *self.levels]:
            both, shared = level.merge(new)
            if len(shared):
                compared = both.segments.take(shared)
                segment, place = earlier_strings(compared)
                found.append((compared.doc[segment], compared.start[segment] + place))
                own = shared[segment] >= len(level.segments)
                known[offsets[shared[segment[own]] - len(level.segments)] + place[own]] = True
        # A segment whose every string stands in a smaller document adds nothing to the index.
        strings = batch.length - MATCH_BYTES + 1
        rest = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(known)])[offsets]) < strings)
        if len(rest):
            self.levels.append(new if len(rest) == len(batch) else SuffixArray.of(batch.take(rest)))
        while len(self.levels) > 1 and len(self.levels[-2].segments) < 2 * len(self.levels[-1].segments):
            newest = self.levels.pop()
            self.levels[-1] = self.levels[-1].merge(newest)[0]
        doc, place = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
        return joined_spans(doc, place, place + MATCH_BYTES)


def joined_spans(doc: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join overlapping and touching spans within each document."""
    if not len(doc):
        return doc, first, end
    order = np.lexsort((first, doc))
    doc, first, end = doc[order], first[order], end[order]
    salt = first >> SALT_SHIFT << SALT_SHIFT
    text = np.cumsum(np.concatenate([[0], (np.diff(doc) != 0) | (np.diff(salt) != 0)]))
    # Texts side by side, further apart than any of them is long.
    moved = text * (int((end - salt).max()) + 2) - salt
    reached = np.maximum.accumulate(end + moved)
    at = np.flatnonzero(np.concatenate([[True], (first + moved)[1:] > reached[:-1]]))
    stops = np.append(at[1:], len(doc)) - 1
    return doc[at], first[at], reached[stops] - moved[stops]


_SENT = "bucket int, spans boolean, packed binary"
_PACKS = "_part int, _packed binary"


def _span_packs(found: list, parts: int) -> pa.RecordBatch:
    """One row for each part of the documents, with all found spans of its documents."""
    doc, first, end = joined_spans(*(np.concatenate(x) for x in zip(*found)))
    part = (doc ^ (first >> SALT_SHIFT)) % parts
    order = np.argsort(part, kind="stable")
    part, spans = part[order], np.stack([doc, first, end], 1)[order]
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    return pa.RecordBatch.from_arrays(
        [pa.array(part[cuts[:-1]], pa.int32()),
         pa.array([spans[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())], ["_part", "_packed"])


def repeated_spans(texts: DataFrame, buckets: int) -> DataFrame:
    """(_part, _packed): bytes of the texts that a smaller ``doc`` holds too, packed for each part of the texts.

    ``texts`` has doc, salt and text. There are as many parts as buckets.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor, waiting, size = zstandard.ZstdCompressor(level=5), [[] for _ in range(buckets)], 0

        def sent() -> pa.RecordBatch:
            full = [(b, compressor.compress(Segments.join(x).pack())) for b, x in enumerate(waiting) if x]
            return pa.RecordBatch.from_arrays(
                [pa.array([b for b, _ in full], pa.int32()), pa.array([False] * len(full)),
                 pa.array([x for _, x in full], pa.binary())], ["bucket", "spans", "packed"])

        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                first, anchor, end, hashes = cut_segments(data, offsets)
                if not len(first):
                    continue
                row = np.searchsorted(offsets, first, "right") - 1
                doc = rows.column("doc").to_numpy()[row]
                # Copies within the slice: only the smallest document's go on, the others are known to repeat it.
                content = PrefixHash(data).of(first, end) ^ (anchor - first).astype(np.uint64)
                later = later_copies(content, doc)
                if len(later):
                    spans = joined_spans(row[later], first[later], end[later])
                    place = rows.column("salt").to_numpy()[spans[0]] - offsets[spans[0]]
                    packed = np.stack([rows.column("doc").to_numpy()[spans[0]], spans[1] + place, spans[2] + place])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(later[0]) % buckets], pa.int32()), pa.array([True]),
                         pa.array([compressor.compress(packed.tobytes())], pa.binary())], ["bucket", "spans", "packed"])
                keep = np.delete(np.arange(len(doc)), later)
                bucket = (hashes[keep] >> np.uint64(8)) % np.uint64(buckets)
                by_bucket = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[by_bucket], np.arange(buckets + 1).astype(np.uint64))
                keep = keep[by_bucket]
                length = end[keep] - first[keep]
                text, at = data[ranges(first[keep], length)], np.concatenate([[0], np.cumsum(length)])
                start = first[keep] - offsets[row[keep]] + rows.column("salt").to_numpy()[row[keep]]
                for b in np.flatnonzero(np.diff(cuts)).tolist():
                    own = slice(cuts[b], cuts[b + 1])
                    waiting[b].append(Segments(doc[keep[own]], start[own], (anchor - first)[keep[own]], length[own],
                                               text[at[cuts[b]]:at[cuts[b + 1]]]))
                size += len(text)
                if size >= SEND_BYTES:
                    yield sent()
                    waiting, size = [[] for _ in range(buckets)], 0
        if size:
            yield sent()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, bucket, levels, held, found = zstandard.ZstdDecompressor(), -1, LevelledIndex(), [], []
        for batch in batches:
            for b, spans, packed in zip(*(c.to_pylist() for c in batch.columns)):
                data = reader.decompress(packed)
                if spans:
                    found.append(np.frombuffer(data, np.int64).reshape(3, -1))
                else:
                    if held and (b != bucket or sum(map(len, held)) >= BATCH_SEGMENTS):
                        found.append(levels.add(Segments.join(held)))
                        held = []
                    if b != bucket:
                        bucket, levels = b, LevelledIndex()
                    held.append(Segments.unpack(data))
                if sum(len(x[0]) for x in found) >= SEND_SPANS:
                    yield _span_packs(found, buckets)
                    found = []
        if held:
            found.append(levels.add(Segments.join(held)))
        if found:
            yield _span_packs(found, buckets)

    return (texts.mapInArrow(send, _SENT).repartition(buckets, "bucket").sortWithinPartitions("bucket")
            .mapInArrow(index, _PACKS))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with every byte removed that lies in a 50-byte string which a smaller doc_id's text also holds.

    Adds ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and
    ``removed``, the runs of removed bytes as (first, end) pairs. Strings are
    judged on the given texts, overlap freely and never cross texts. A NULL text
    has no bytes. Rows without an id count as later than all others, and rows
    that share an id do not remove from each other. The added columns replace any
    of the same name; others are kept, except any named ``_doc``, ``_salt``,
    ``_part`` or ``_packed``, which are used on the way.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(int(_NO_ID)))
    # Texts that share an id keep their places apart.
    salt = F.shiftleft(F.pmod(F.xxhash64(text), F.lit(1 << 16)), SALT_SHIFT)
    keyed = docs.drop("kept", "n_bytes", "n_removed", "removed", "_part", "_packed").withColumns({"_doc": order, "_salt": salt})
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = max(1, -(-size // BUCKET_TEXT_BYTES))
    packs = repeated_spans(keyed.select(F.col("_doc").alias("doc"), F.col("_salt").alias("salt"), text.alias("text")),
                           buckets)
    # Texts and what was found in them meet in one part; the packs come first there.
    part = F.pmod(F.col("_doc").bitwiseXOR(F.shiftright("_salt", SALT_SHIFT)), F.lit(buckets)).cast("int")
    both = (keyed.withColumns({"_part": part, "_packed": F.lit(None).cast("binary")})
            .unionByName(packs, allowMissingColumns=True)
            .repartition(buckets, "_part").sortWithinPartitions("_part", F.col("_packed").isNull()))
    plain = [f for f in keyed.schema if f.name not in ("_doc", "_salt")]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in plain),
                        "kept binary, n_bytes long, n_removed long, removed array<struct<first:long,end:long>>"])

    def without(batch: pa.RecordBatch, spans: tuple[np.ndarray, np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
        docs_found, firsts, ends = spans
        for rows, data, offsets in text_slices(batch, limit=8 << 20):
            ids = rows.column("_doc").to_numpy()
            own_spans = np.searchsorted(docs_found, ids, "left"), np.searchsorted(docs_found, ids, "right")
            kept, counts, removed = [], np.diff(offsets), []
            for i, (salt, low, high) in enumerate(zip(rows.column("_salt").to_pylist(), *own_spans)):
                own = data[offsets[i]:offsets[i + 1]]
                first, end = firsts[low:high] - salt, ends[low:high] - salt
                inside = (first >= 0) & (first < len(own))
                first, end = first[inside].tolist(), end[inside].tolist()
                removed.append([{"first": a, "end": b} for a, b in zip(first, end)])
                edges = [0, *(x for pair in zip(first, end) for x in pair), len(own)]
                kept.append(b"".join(own[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
            names = [f.name for f in plain]
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(n) for n in names), pa.array(kept, pa.binary()), pa.array(counts),
                 pa.array(counts - np.array([len(k) for k in kept], np.int64)),
                 pa.array(removed, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])))],
                [*names, "kept", "n_bytes", "n_removed", "removed"])

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros((3, 0), np.int64)
        current, found = -1, [none]
        for batch in batches:
            parts = batch.column("_part").to_numpy()
            is_text = batch.column("_packed").is_null().to_numpy(zero_copy_only=False)
            runs = np.flatnonzero(np.diff(2 * parts.astype(np.int64) + is_text, prepend=-1, append=-1))
            for a, b in zip(runs, runs[1:]):
                if parts[a] != current:
                    current, found = parts[a], [none]
                rows = batch.slice(a, b - a)
                if is_text[a]:
                    found = [joined_spans(*(np.concatenate(x) for x in zip(*found)))]
                    yield from without(rows, found[0])
                else:
                    found += [np.frombuffer(x, np.int64).reshape(-1, 3).T
                              for x in rows.column("_packed").to_pylist()]

    return both.mapInArrow(strip, schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once strings of earlier documents are removed."""
    return remove_repeats(storage.documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
