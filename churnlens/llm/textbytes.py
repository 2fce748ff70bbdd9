"""Vectorised work on the UTF-8 bytes of Arrow text columns.

A batch of texts is handled as one byte array with the offset of each text, so
finding and hashing words costs a few numpy passes and no Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes handled at once; a longer single text is still handled whole.
SLICE_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

# Byte classes of the two word definitions: ASCII letters, digits and any
# non-ASCII byte; or everything but ASCII white space.
ALNUM = np.zeros(256, bool)
ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def text_slices(batch: pa.RecordBatch, column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into row slices of about ``limit`` text bytes.

    Yields the slice, its bytes, and the offsets of its texts (one more than
    rows). A NULL text has no bytes.
    """
    texts = batch.column(column).cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts):
        return
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(texts))
        yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
               offsets[first:last + 1] - offsets[first])
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray, word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; a word never runs across two texts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_byte[data]
    text_start = np.zeros(len(data) + 1, bool)
    text_start[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | text_start))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | text_start))
    return starts, ends


class PrefixHash:
    """64-bit hashes of any byte ranges of one array, after one pass over it."""

    def __init__(self, data: np.ndarray, fold: np.ndarray | None = None):
        values = _BYTE_VALUES if fold is None else _BYTE_VALUES[fold]
        n = len(data)
        self._powers = _powers(_BASE, n + 1)
        self._inverse = _powers(_BASE_INVERSE, n + 1)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[data] * self._powers[:n], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts]
                   + (ends - starts).astype(np.uint64))


_POWER_TABLES: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    known = _POWER_TABLES.get(int(base))
    if known is None or len(known) < n:
        size = max(n, SLICE_BYTES + 1)
        known = np.ones(size, np.uint64)
        known[1:] = base
        np.multiply.accumulate(known, out=known)
        if size == SLICE_BYTES + 1:
            _POWER_TABLES[int(base)] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a bucket."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(words: list[str]) -> np.ndarray:
    """Hashes of single words, equal to those that ``PrefixHash`` gives with ``LOWER``."""
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) for w in words], dtype=np.int64)
    return PrefixHash(data, LOWER).of(np.concatenate([[0], ends[:-1]]).astype(np.int64), ends)


def with_columns(rows: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """The rows' own columns followed by new ones."""
    return pa.RecordBatch.from_arrays([*rows.columns, *columns.values()], [*rows.schema.names, *columns])
