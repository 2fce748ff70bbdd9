"""Likelihood of texts under a class-based bigram model learned from the corpus.

A text's probability is the product of P(class | class before) * P(word | class)
over its words and one end. Exchange clustering finds the classes: each word in
turn moves to the class that raises the likelihood of all neighbouring words most.

Word counts grow with the corpus, so three sizes of word are told apart by their
share of all tokens, which bounds their number at any size of corpus:

* words of one in ``CLASSED`` tokens or more have a class of their own choice;
* words of one in ``LISTED`` tokens or more are counted from a list that every
  worker holds;
* all others are counted by a join.

Words below the first bound move between classes together with the others that
share their last two bytes.
"""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import storage
from churnlens.llm.textbytes import text_slices

CLASSED = 50_000
LISTED = 1_000_000
CLASSES = 64
ENDINGS = 1024
MAX_ROUNDS = 12
# Clustering ends when a round raises the log-likelihood by a smaller share than this.
LEAST_GAIN = 1e-4
# Added to every word's count, and to that of one word not seen before.
EXTRA = 0.1
# Pseudo-counts, spread by class size, added to what follows each class.
TRANSITION_PRIOR = 50.0

# Longer words are known by their SHA-256, which has this length.
WORD_BYTES = 32
# The end of a text; no word holds a space.
END = b" "
_HELD_WORDS = 500_000
_HELD_PAIRS = 4_000_000


def words_of(text: bytes) -> list[bytes]:
    """A text's words, cut at ASCII white space, with A to Z in lower case."""
    return text.lower().split()


def word_key(word: bytes) -> bytes:
    return word if len(word) <= WORD_BYTES else hashlib.sha256(word).digest()


def ending(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDINGS


_ENDING_SQL = f"cast(crc32(substring(word, greatest(octet_length(word) - 1, 1), 2)) % {ENDINGS} as int)"


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for rows, data, offsets in text_slices(batch):
        data, cuts = data.tobytes(), offsets.tolist()
        yield rows, [data[a:b] for a, b in zip(cuts, cuts[1:])]


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts, with one ``END`` for each text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def summed() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array([word_key(w) for w in seen], pa.binary()),
                                              pa.array(seen.values(), pa.int64())], ["word", "n"])
            seen.clear()
            return out

        for batch in batches:
            for _, texts in _texts(batch):
                for text in texts:
                    seen.update(words_of(text))
                seen[END] += len(texts)
                if len(seen) > _HELD_WORDS:
                    yield summed()
        yield summed()

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Counts of the frequent words, and what the corpus holds in all.

    Words are numbered by falling frequency; a number from ``len(words)`` on
    stands for any other word with that ending. Units are what clustering moves:
    the most frequent words, then the endings, then the end of a text.
    """

    words: list[bytes]
    counts: np.ndarray
    unit_of: np.ndarray
    unit_tokens: np.ndarray
    unit_words: np.ndarray
    tokens: int
    distinct: int
    ends: int

    @property
    def end_unit(self) -> int:
        return len(self.unit_tokens) - 1


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)),
                       F.coalesce(F.sum(F.when(F.col("word") == END, F.col("n"))), F.lit(0))).first()
    tokens, distinct, ends = (int(x) for x in total)
    words = counts.filter(F.col("word") != END)
    # At most LISTED words can make up one in LISTED tokens, and each has at most WORD_BYTES bytes.
    listed = words.filter(F.col("n") * LISTED >= tokens).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    names, n = listed.column("word").to_pylist(), listed.column("n").to_numpy().astype(np.int64)
    single = int((n * CLASSED >= tokens).sum())
    unit_of = np.concatenate([np.arange(single), single + np.array([ending(w) for w in names[single:]], np.int64),
                              single + np.arange(ENDINGS)]).astype(np.int32)
    unit_tokens = np.bincount(unit_of[:len(n)], n, single + ENDINGS + 1)
    unit_words = np.bincount(unit_of[:len(n)], minlength=single + ENDINGS + 1).astype(float)
    rare = (words.filter(F.col("n") * LISTED < tokens).groupBy(F.expr(_ENDING_SQL).alias("e"))
            .agg(F.sum("n"), F.count(F.lit(1))))
    for e, rare_tokens, rare_words in rare.collect():
        unit_tokens[single + e] += rare_tokens
        unit_words[single + e] += rare_words
    unit_tokens[-1], unit_words[-1] = ends, min(ends, 1)
    return Vocabulary(names, n, unit_of, unit_tokens, unit_words, tokens, distinct, ends)


class _Numbers(dict):
    """Numbers of the listed words; others are noted down and go by their ending."""

    def __init__(self, words: list[bytes]):
        super().__init__(zip(words, range(len(words))))
        self.others: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        if len(word) > WORD_BYTES:
            return self[word_key(word)]
        self.others.append(word)
        return len(self) + ending(word)


def number_words(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each text as word numbers, with the words that are not listed beside them."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.words)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, row = _Numbers(shared.value), TaskContext.get().partitionId() << 40
        for batch in batches:
            for rows, texts in _texts(batch):
                found, others = [], []
                for text in texts:
                    words = words_of(text)
                    found.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)).tobytes())
                    others.append(numbers.others)
                    numbers.others = []
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(texts))), rows.column("doc_id"), rows.column("held_out"),
                     pa.array(found, pa.binary()), pa.array(others, pa.list_(pa.binary()))],
                    ["row", "doc_id", "held_out", "numbers", "others"])
                row += len(texts)

    return docs.mapInArrow(number, "row long, doc_id long, held_out boolean, numbers binary, others array<binary>")


def _stream(batch: pa.RecordBatch, end: int) -> tuple[np.ndarray, np.ndarray]:
    """All word numbers of a batch with ``end`` after each text, and where each text starts."""
    column = batch.column("numbers").to_pylist()
    lengths = np.array([len(x) // 4 for x in column], np.int64)
    numbers = np.frombuffer(b"".join(column), np.int32)
    return np.insert(numbers, np.cumsum(lengths), end), np.cumsum(lengths + 1) - lengths - 1


def neighbours(numbered: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """One row for each unit: which units follow and precede it, and how often."""
    end, units = vocabulary.end_unit, vocabulary.end_unit + 1
    shared = numbered.sparkSession.sparkContext.broadcast(np.append(vocabulary.unit_of, np.int32(end)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def summed() -> Iterator[pa.RecordBatch]:
            pairs, n = np.unique(np.concatenate(held), return_counts=True)
            for after, one, other in ((True, pairs // units, pairs % units), (False, pairs % units, pairs // units)):
                order = np.argsort(one, kind="stable")
                one, other, times = one[order], other[order].astype("<i4"), n[order].astype("<i4")
                first = np.flatnonzero(np.diff(one, prepend=-1))
                cuts = [*first.tolist(), len(one)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(one[first].astype(np.int32)), pa.array(np.full(len(first), after)),
                     pa.array([other[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                     pa.array([times[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
                    ["unit", "after", "others", "n"])

        for batch in batches:
            if batch.num_rows:
                now = shared.value[_stream(batch, len(shared.value) - 1)[0]].astype(np.int64)
                held.append(np.concatenate([[end], now[:-1]]) * units + now)
                n += len(now)
            if n > _HELD_PAIRS:
                yield from summed()
                held, n = [], 0
        if held:
            yield from summed()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, unit = np.zeros((2, units), np.int64), None

        def row() -> pa.RecordBatch:
            values = [unit]
            for side in sums:
                there = np.flatnonzero(side)
                values += [there.astype("<i4").tobytes(), side[there].astype("<i8").tobytes()]
            sums[:] = 0
            return pa.RecordBatch.from_pylist([dict(zip(("unit", "after", "n_after", "before", "n_before"), values))],
                                              pa.schema([("unit", pa.int32()), ("after", pa.binary()),
                                                         ("n_after", pa.binary()), ("before", pa.binary()),
                                                         ("n_before", pa.binary())]))

        for batch in batches:
            for one, after, others, n in zip(*(c.to_pylist() for c in batch.columns)):
                if unit is not None and one != unit:
                    yield row()
                unit = one
                sums[0 if after else 1][np.frombuffer(others, "<i4")] += np.frombuffer(n, "<i4")
        if unit is not None:
            yield row()

    partial = (numbered.filter(~F.col("held_out")).select("numbers")
               .mapInArrow(count, "unit int, after boolean, others binary, n binary"))
    return (partial.repartition("unit").sortWithinPartitions("unit")
            .mapInArrow(merge, "unit int, after binary, n_after binary, before binary, n_before binary"))


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


class Exchange:
    """Counts of class after class, and the moves of single units that raise their likelihood."""

    def __init__(self, pairs: np.ndarray):
        self.pairs = pairs.astype(float)
        self.terms = _xlogx(self.pairs)

    def likelihood(self) -> float:
        return float(self.terms.sum() - _xlogx(self.pairs.sum(0)).sum() - _xlogx(self.pairs.sum(1)).sum())

    def _add(self, at: int, after: np.ndarray, before: np.ndarray, itself: float) -> None:
        self.pairs[at] += after
        self.pairs[:, at] += before
        self.pairs[at, at] += itself
        self.terms[at], self.terms[:, at] = _xlogx(self.pairs[at]), _xlogx(self.pairs[:, at])

    def gains(self, after: np.ndarray, before: np.ndarray, itself: float) -> np.ndarray:
        """What each class would gain by a unit that is in none now, less an amount that is the same for all."""
        g, terms = self.pairs, self.terms
        own, own_term = np.diagonal(g), np.diagonal(terms)
        gain = (_xlogx(g + after) - terms).sum(1) + (_xlogx(g + before[:, None]) - terms).sum(0)
        gain += (_xlogx(own + after + before + itself) + own_term - _xlogx(own + after) - _xlogx(own + before))
        # The unit's neighbours count it wherever it goes.
        rows, columns = g.sum(1) + before, g.sum(0) + after
        return (gain - _xlogx(rows + after.sum() + itself) + _xlogx(rows)
                - _xlogx(columns + before.sum() + itself) + _xlogx(columns))

    def move(self, now: int, after: np.ndarray, before: np.ndarray, itself: float) -> int:
        """Put a unit of class ``now`` where it fits best; the last class is for ends alone."""
        self._add(now, -after, -before, -itself)
        gains = self.gains(after, before, itself)[:-1]
        best = int(np.argmax(gains))
        best = best if gains[best] > gains[now] + 1e-6 else now
        self._add(best, after, before, itself)
        return best


def _class_counts(row: dict, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.bincount(classes[np.frombuffer(row[side], "<i4")], np.frombuffer(row[f"n_{side}"], "<i8"), CLASSES)
                 for side in ("after", "before"))


def cluster(pairs: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Each unit's class, and how often class follows class.

    Tasks move their units at the same time, each on its own copy of the class
    counts, which are summed up anew for each round. The best round is kept.
    """
    context, end = pairs.sparkSession.sparkContext, vocabulary.end_unit
    classes = np.arange(end + 1) % (CLASSES - 1)
    classes[end] = CLASSES - 1

    def totals(classes: np.ndarray) -> np.ndarray:
        shared = context.broadcast(classes)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((CLASSES, CLASSES))
            for batch in batches:
                for row in batch.to_pylist():
                    sums[shared.value[row["unit"]]] += _class_counts(row | {"before": b"", "n_before": b""},
                                                                     shared.value)[0]
            one, other = np.nonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(one.astype(np.int32)), pa.array(other.astype(np.int32)),
                                              pa.array(sums[one, other].astype(np.int64))], ["one", "other", "n"])

        summed = (pairs.select("unit", "after", "n_after").mapInArrow(add, "one int, other int, n long")
                  .groupBy("one", "other").agg(F.sum("n")))
        out = np.zeros((CLASSES, CLASSES))
        for one, other, n in summed.collect():
            out[one, other] = n
        return out

    def moved(classes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        shared = context.broadcast((classes, counts))

        def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            classes, counts = shared.value
            classes, exchange = classes.copy(), Exchange(counts)
            for batch in batches:
                units = []
                for row in batch.to_pylist():
                    unit = row["unit"]
                    if unit == end:
                        continue
                    after, before = _class_counts(row, classes)
                    itself = np.frombuffer(row["n_after"], "<i8")[np.frombuffer(row["after"], "<i4") == unit].sum()
                    now = classes[unit]
                    after[now] -= itself
                    before[now] -= itself
                    classes[unit] = exchange.move(now, after, before, itself)
                    units.append(unit)
                yield pa.RecordBatch.from_arrays([pa.array(units, pa.int32()), pa.array(classes[units], pa.int32())],
                                                 ["unit", "class"])

        found = pairs.mapInArrow(move, "unit int, class int").toArrow()
        out = classes.copy()
        out[found.column(0).to_numpy()] = found.column(1).to_numpy()
        return out

    counts = totals(classes)
    likelihood = Exchange(counts).likelihood()
    for _ in range(MAX_ROUNDS):
        new = moved(classes, counts)
        new_counts = totals(new)
        new_likelihood = Exchange(new_counts).likelihood()
        gain = new_likelihood - likelihood
        if gain > 0:
            classes, counts, likelihood = new, new_counts, new_likelihood
        if gain <= LEAST_GAIN * abs(likelihood):
            break
    return classes, counts


@dataclass
class Scores:
    """Log10 terms by word number; the last number is the end of a text."""

    base: np.ndarray
    word: np.ndarray
    class_of: np.ndarray
    transition: np.ndarray
    known: np.ndarray


def log_terms(vocabulary: Vocabulary, classes: np.ndarray, pairs: np.ndarray) -> Scores:
    """Terms of a word that is not listed lack its count, which a join adds."""
    size = np.bincount(classes, vocabulary.unit_tokens, CLASSES)
    words = np.bincount(classes, vocabulary.unit_words, CLASSES)
    class_of = classes[np.append(vocabulary.unit_of, vocabulary.end_unit)]
    count = np.concatenate([np.log10(vocabulary.counts + EXTRA), np.zeros(ENDINGS), [np.log10(vocabulary.ends + EXTRA)]])
    share = (size + 1) / (size.sum() + CLASSES)
    follow = (pairs + TRANSITION_PRIOR * share) / (pairs.sum(1, keepdims=True) + TRANSITION_PRIOR)
    known = np.concatenate([np.ones(len(vocabulary.words)), np.zeros(ENDINGS), [vocabulary.ends > 0]]).astype(np.int64)
    return Scores(count, count - np.log10(size + EXTRA * (words + 1))[class_of], class_of, np.log10(follow), known)


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every text under the class model and under plain word counts.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The models
    learn from the rows where ``held_out`` is not true. Each row is scored on its
    own, repeated ids and NULL ids included. A NULL text is empty: its only token
    is its end. Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    seen in learning), ``train_tokens``, ``base_score``, ``score`` and the class
    model's ``perplexity``. An empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col("text").cast("string"))
    counts = storage.staged(count_words(rows.filter(~F.col("held_out"))), "word-counts")
    vocabulary = read_vocabulary(counts)
    numbered = storage.staged(number_words(rows, vocabulary), "numbered-words")
    classes, pairs = cluster(storage.staged(neighbours(numbered, vocabulary), "neighbours"), vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast(log_terms(vocabulary, classes, pairs))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, end_class = shared.value, CLASSES - 1
        for batch in batches:
            if not batch.num_rows:
                continue
            now, first = _stream(batch, len(terms.class_of) - 1)
            kind = terms.class_of[now]
            before = np.concatenate([[end_class], kind[:-1]])
            sums = [np.add.reduceat(x, first) for x in (terms.known[now], terms.base[now],
                                                        terms.word[now] + terms.transition[before, kind])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(np.diff(first, append=len(now))), *map(pa.array, sums)],
                ["row", "doc_id", "held_out", "n_tokens", "known", "base", "class_score"])

    listed = numbered.select("row", "doc_id", "held_out", "numbers").mapInArrow(
        score, "row long, doc_id long, held_out boolean, n_tokens long, known long, base double, class_score double")
    n = F.coalesce("n", F.lit(0))
    others = (numbered.select("row", F.explode("others").alias("word"))
              .join(counts.filter(F.col("n") * LISTED < vocabulary.tokens), "word", "left")
              .groupBy("row").agg(F.count("n").alias("more_known"), F.sum(F.log10(n + EXTRA)).alias("more")))
    more = F.coalesce("more", F.lit(0.0))
    whole = float(np.log10(vocabulary.tokens + EXTRA * (vocabulary.distinct + 1)))
    return (listed.join(others, "row", "left")
            .select("doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
                    F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
                    (F.col("base") + more - F.col("n_tokens") * whole).alias("base_score"),
                    (F.col("class_score") + more).alias("score"))
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of all documents, learned from nine tenths of them."""
    return score_documents(storage.documents(spark, folder), F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
