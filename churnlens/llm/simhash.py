"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints within ``max_distance`` bits are found with the generalised
pigeonhole principle: their 64 bits are dealt into blocks, each with a threshold
of its own, such that any such pair lies within the threshold in some block.
Correlated bits share a block, and dynamic programming sets the thresholds that
should need the least work. Only speed depends on these choices, not the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import storage
from churnlens.llm.components import components, local_stars
from churnlens.llm.textbytes import LOWER, NOT_SPACE, mix, text_slices, word_bounds

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Fingerprints whose bits are studied to lay out the blocks.
LAYOUT_SAMPLE = 2_000
# Fingerprints of one bucket that a task compares at once. Larger buckets are
# cut into parts, and every two parts are compared.
BUCKET_PART = 20_000
_SMALL_BUCKET = 16


def fingerprints(data: np.ndarray, offsets: np.ndarray, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit fingerprint of each text; zero for a text without words."""
    starts, ends = word_bounds(data, offsets, NOT_SPACE)
    # The same words, lower-cased and one space apart.
    room = ends - starts + 1
    to = np.cumsum(room) - 1
    joined = np.full(int(room.sum()), 0x20, np.uint8)
    is_word = np.ones(len(joined), bool)
    is_word[to] = False
    joined[is_word] = LOWER[data[NOT_SPACE[data]]]
    first = np.searchsorted(starts, offsets)
    n = np.diff(first)
    count = np.where(n >= shingle, n - shingle + 1, np.minimum(n, 1))
    doc = np.repeat(np.arange(len(n)), count)
    begin = first[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    last = np.minimum(begin + shingle, first[doc + 1]) - 1
    text, digest = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[a:b], HASH_SEED)
                          for a, b in zip((to[begin] - room[begin] + 1).tolist(), to[last].tolist())),
                         np.uint64, len(doc))
    out = np.zeros(len(n), np.uint64)
    filled = np.flatnonzero(count)
    if len(filled):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        sums = np.add.reduceat(bits, (np.cumsum(count) - count)[filled], axis=0, dtype=np.int32)
        set_bits = 2 * sums > count[filled][:, None]
        out[filled] = np.packbits(set_bits, axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def document_fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, print) with the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(fingerprints(data, offsets, shingle).view(np.int64))],
                    ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, print long")


def bit_blocks(sample: np.ndarray, blocks: int) -> list[list[int]]:
    """Deal the 64 bits into blocks of equal size, strongly correlated bits together."""
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    centred = bits - bits.mean(0)
    norm = np.sqrt((centred ** 2).sum(0)) + 1e-9
    related = np.abs(centred.T @ centred) / np.outer(norm, norm)
    left, out = set(range(64)), []
    for k in range(blocks):
        width = (64 - sum(map(len, out))) // (blocks - k)
        block = [max(left, key=lambda b: (related[b, sorted(left - {b})].max(initial=0), -b))]
        left.discard(block[0])
        while len(block) < width:
            nxt = max(left, key=lambda b: (related[b, block].sum(), -b))
            block.append(nxt)
            left.discard(nxt)
        out.append(sorted(block))
    return out


def _near_share(sample: np.ndarray, block: list[int], most: int) -> list[float]:
    """Estimated share of all pairs within 0, 1, ... ``most`` bits of each other in a block."""
    mask = np.uint64(sum(1 << b for b in block))
    apart = np.bitwise_count((sample[:, None] ^ sample[None, :]) & mask)[np.triu_indices(len(sample), 1)]
    seen = np.bincount(apart, minlength=most + 1)[:most + 1].cumsum() / max(1, len(apart))
    # Bits taken as independent, for shares too small to show in a sample.
    ones = np.array([((sample >> np.uint64(b)) & np.uint64(1)).mean() for b in block])
    differ, chance = 2 * ones * (1 - ones), np.array([1.0] + [0.0] * most)
    for p in differ:
        chance = chance * (1 - p) + np.concatenate([[0], chance[:-1]]) * p
    return np.maximum(seen, chance.cumsum()).tolist()


def block_thresholds(sample: np.ndarray, total: int, max_distance: int) -> list[tuple[list[int], int]]:
    """Blocks and thresholds with the least estimated work; a block with threshold -1 is left out.

    Thresholds add up to ``max_distance + 1 - blocks``: a pair beyond every one
    of them would differ in more than ``max_distance`` bits.
    """
    best_cost, best = float("inf"), []
    for count in range(1, max_distance + 2):
        blocks = bit_blocks(sample, count)
        # Cheapest way to have spent ``budget`` (the sum of thresholds + 1) on the blocks so far.
        ways: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for block in blocks:
            share, nxt = _near_share(sample, block, max_distance), {}
            for spent, (cost, chosen) in ways.items():
                for t in range(-1, max_distance - spent + 1):
                    # Rows to shuffle weigh more than comparisons within a bucket.
                    work = 0.0 if t < 0 else total * comb(len(block), t) + 0.02 * share[t] * total * total / 2
                    if cost + work < nxt.get(spent + t + 1, (float("inf"),))[0]:
                        nxt[spent + t + 1] = (cost + work, [*chosen, t])
            ways = nxt
        cost, chosen = ways[max_distance + 1]
        if cost < best_cost:
            best_cost, best = cost, [(b, t) for b, t in zip(blocks, chosen) if t >= 0]
    return best


def _near_pairs(prints: np.ndarray, group: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all prints of a group within ``most`` bits; rows are sorted by group."""
    edges = np.flatnonzero(np.diff(group)) + 1
    first, last = np.concatenate([[0], edges]), np.concatenate([edges, [len(group)]])
    size = last - first
    left, right = [], []
    small = np.repeat(size <= _SMALL_BUCKET, size)
    for shift in range(1, _SMALL_BUCKET):
        near = np.flatnonzero(small[shift:] & (group[shift:] == group[:-shift])
                              & (np.bitwise_count(prints[shift:] ^ prints[:-shift]) <= most))
        left.append(prints[near])
        right.append(prints[near + shift])
    for a, b in zip(first[size > _SMALL_BUCKET].tolist(), last[size > _SMALL_BUCKET].tolist()):
        # Reach outwards from each print; what has been reached needs no more comparisons.
        apart = np.unique(prints[a:b])
        while len(apart) > 1:
            waiting, apart = [apart[0]], apart[1:]
            while waiting and len(apart):
                one = waiting.pop()
                near = np.bitwise_count(apart ^ one) <= most
                if near.any():
                    reached, apart = apart[near], apart[~near]
                    left.append(np.full(len(reached), one))
                    right.append(reached)
                    waiting.extend(reached)
    return np.concatenate(left), np.concatenate(right)


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_distance`` bits.

    ``prints`` has one column ``print`` of distinct longs. Links are enough to
    join every group of near fingerprints; not every near pair is listed.
    """
    total = prints.count()
    share = min(1.0, LAYOUT_SAMPLE / max(total, 1))
    chosen = prints.filter(F.pmod(F.xxhash64("print"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    sample = np.array([r["print"] for r in chosen.limit(2 * LAYOUT_SAMPLE).collect()] or [0], np.int64).view(np.uint64)
    masks = []
    for k, (block, t) in enumerate(block_thresholds(sample, total, max_distance)):
        whole = sum(1 << b for b in block)
        masks += [(k << 32 | i, whole & ~sum(1 << b for b in ignored))
                  for i, ignored in enumerate(combinations(block, t))]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for salt, mask in masks:
                keys = mix((own & np.uint64(mask)) ^ mix(np.array([salt + 1], np.uint64)))
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column(0)], ["bucket", "print"])

    probes = prints.mapInArrow(probe, "bucket long, print long")
    # Buckets that one task should not hold: each is cut into parts, and each pair of parts gets a group.
    large = storage.staged(
        probes.groupBy("bucket").count().filter(F.col("count") > BUCKET_PART)
        .select("bucket", F.ceil(F.col("count") / BUCKET_PART).cast("int").alias("parts")), "buckets")
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                         lambda x: F.least(x, part) * F.col("parts") + F.greatest(x, part))
    grouped = (probes.join(large, "bucket", "left")
               .select("bucket", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(others))
                       .alias("pair"), "print")
               .repartition("bucket", "pair").sortWithinPartitions("bucket", "pair"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)]

        def linked(bucket, pair, prints) -> pa.RecordBatch:
            group = np.concatenate([[0], np.cumsum((np.diff(bucket) != 0) | (np.diff(pair) != 0))])
            a, b = local_stars(*_near_pairs(prints, group, max_distance))
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            new = [batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_numpy().view(np.uint64)]
            held = [np.concatenate(x) for x in zip(held, new)]
            # The last group may go on in the next batch.
            whole = np.flatnonzero((held[0] != held[0][-1]) | (held[1] != held[1][-1]))
            if len(whole):
                yield linked(*(x[:whole[-1] + 1] for x in held))
                held = [x[whole[-1] + 1:] for x in held]
        if len(held[0]):
            yield linked(*held)

    return grouped.select("bucket", F.col("pair").cast("long"), "print").mapInArrow(verify, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked through steps of at most ``max_distance`` bits.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id of the group. NULL and blank texts have fingerprint zero and are
    linked like any other. Repeated rows stay; rows without doc_id belong to
    their group but never name it. Other columns are ignored, and an empty table
    gives no rows.
    """
    marked = storage.staged(document_fingerprints(docs, shingle), "fingerprints")
    distinct = storage.staged(marked.groupBy("print").agg(F.min("doc_id").alias("least")), "prints")
    linked = components(fingerprint_links(distinct.select("print"), max_distance))
    grouped = distinct.join(linked, distinct["print"] == linked["node"], "left").select(
        "print", "least", F.coalesce("component", "print").alias("component"))
    names = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(names, "component").select("print", "component_id")
    return marked.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, at most 4 bits apart."""
    return near_duplicates(storage.documents(spark, folder))
