"""A compressed full-text index over integer symbols: count and locate many phrases at once."""

from __future__ import annotations

import numpy as np

# Every so many places the index keeps the position itself.
SAMPLE_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    n, step = len(rank), 1
    while True:
        ahead = np.zeros(n, np.int64)
        ahead[:n - step] = rank[step:] + 1
        key = rank * (n + 1) + ahead
        order = np.argsort(key, kind="stable")
        new = np.zeros(n, np.int64)
        new[order[1:]] = np.cumsum(np.diff(key[order]) != 0)
        if n == 0 or new[order[-1]] == n - 1:
            return order
        rank, step = new, min(2 * step, n)


class WaveletRanks:
    """How often a symbol occurs before a place, from one bit vector for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self._levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit) & 1
            before = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            zeros = len(symbols) - int(before[-1])
            self._levels.append((bit, before, zeros))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        start = np.zeros(len(place), np.int64)
        for bit, before, zeros in self._levels:
            one = ((symbol >> bit) & 1).astype(bool)
            start = np.where(one, zeros + before[start], start - before[start])
            place = np.where(one, zeros + before[place], place - before[place])
        return place - start


class FmIndex:
    """Index of several runs of symbols (1 or more); phrases never match across two runs."""

    def __init__(self, symbols: np.ndarray, run_starts: np.ndarray):
        runs = len(run_starts)
        place = np.arange(len(symbols)) + np.searchsorted(run_starts, np.arange(len(symbols)), "right")
        text = np.zeros(len(symbols) + runs, np.int64)
        text[place] = symbols
        # A separator stands before each run; they differ, so that no two suffixes compare beyond them.
        separators = np.asarray(run_starts) + np.arange(runs)
        distinct = text + runs
        distinct[separators] = np.arange(runs)
        order = suffix_order(distinct)
        before = text[order - 1]
        self._ranks = WaveletRanks(before, int(text.max(initial=1)).bit_length())
        self._before = before
        self._smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])
        kept = (order % SAMPLE_EVERY == 0) | (before == 0)
        self._kept_before = np.concatenate([[0], np.cumsum(kept)])
        # Positions without separators.
        original = np.cumsum(text > 0) - 1
        self._positions = np.where(text[order] > 0, original[order], -1)[kept]
        self._kept = kept

    def _step(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        return self._smaller[symbol] + self._ranks.rank(symbol, place)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges that start with each phrase, found from its last symbol to its first.

        ``phrases`` has one row for each, filled with zeros behind its length.
        """
        top = len(self._smaller) - 1
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self._before), np.int64)
        live = np.arange(len(phrases))
        for back in range(1, int(lengths.max(initial=0)) + 1):
            live = live[(lengths[live] >= back) & (high[live] > low[live])]
            symbol = phrases[live, lengths[live] - back]
            known = symbol < top
            high[live[~known]] = low[live[~known]] = 0
            live, symbol = live[known], symbol[known]
            low[live], high[live] = self._step(symbol, low[live]), self._step(symbol, high[live])
        return low, high

    def locate(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, position) of every occurrence in the given ranges."""
        count = high - low
        phrase = np.repeat(np.arange(len(low)), count)
        place = low[phrase] + np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count)
        position, steps = np.full(len(place), -1, np.int64), 0
        walking = np.arange(len(place))
        while len(walking):
            here = self._kept[place[walking]]
            found = walking[here]
            position[found] = self._positions[self._kept_before[place[found]]] + steps
            walking = walking[~here]
            place[walking] = self._step(self._before[place[walking]], place[walking])
            steps += 1
        return phrase, position
