"""Keep documents that read like their language: repetition rules and distribution divergence.

A document's shares of character classes and of common words are compared with
the averages of all documents in its language, by Jensen-Shannon distance
(0: equal, 1: nothing in common). The common words of a language are those that
most of its documents hold. Words outside the common ones fill most of any
text and would hide all differences, so the common words are compared among
themselves, and their part of the text apart from that. Everything runs as Spark
SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm import storage

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
# Shorter documents hold too few words for a fair comparison of shares.
MIN_COMPARED_WORDS = 50
MAX_CHARACTER_DISTANCE = 0.35
MAX_WORD_DISTANCE = 0.4
# So many words of the language's usual mix are added to a text's own common words before
# they are compared: a handful of words differs from the average by chance, the more so
# the more common words there are.
USUAL_WORDS_ADDED = 15
# A text needs this part of the share that common words usually have in its language.
MIN_COMMON_PART = 0.25

# Common words of each language, and the documents that must hold such a word: a
# language with fewer documents has none, and is judged by its characters alone.
COMMON_WORDS = 24
MIN_COMMON_DOCUMENTS = 10

# Characters left of a text without all others; what no class has counts as "other".
CHARACTER_CLASSES = ("[^a-z]+", "[^A-Z]+", "[^0-9]+", "[^.,;:!?'\"()-]+", r"[^#*$%&|<>]+", r"[\x00-\x7F]+")

# Columns that the judgement adds or needs for itself.
RESULTS = ("n_words", "word_chars", "n_repeat_words", "n_symbols", "n_dup_lines", "character_shares", "word_shares",
           "character_distance", "word_distance", "base_failed", "kept", "usual_lang", "usual_character_shares",
           "usual_word_shares")

_SPACE = r"[ \x09-\x0D]+"


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once even where ``body`` loops over it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(hashes: Column, window: int) -> Column:
    """Words inside windows of equal words that a text holds twice or more."""

    def covered(sorted_windows: Column) -> Column:
        size = F.size(sorted_windows)
        twin = lambda x, i: ((i > 0) & (F.get(sorted_windows, i - 1)["h"] == x["h"])
                             | (i < size - 1) & (F.get(sorted_windows, i + 1)["h"] == x["h"]))
        starts = F.array_sort(F.transform(F.filter(sorted_windows, twin), lambda x: x["i"]))
        return _bound(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(s, i + 1) - x, F.lit(window)))),
            F.lit(0).cast("long"), lambda total, x: total + x))

    def of_windows(windows: Column) -> Column:
        numbered = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return (F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long"))
                .otherwise(_bound(F.array_sort(numbered), covered)))

    def of_words(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - window)
        windows = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(window))))
        return F.when(F.size(words) > window, _bound(windows, of_windows)).otherwise(F.lit(0).cast("long"))

    return _bound(hashes, of_words)


def _shares(counts: Column) -> Column:
    return _bound(counts, lambda c: _bound(
        F.aggregate(c, F.lit(0.0), lambda a, x: a + x),
        lambda total: F.transform(c, lambda x: F.when(total > 0, x / total).otherwise(F.lit(0.0)))))


def common_words(docs: DataFrame) -> DataFrame:
    """(words_lang, common): the words that most documents of each language hold, as a sorted list.

    Copies within a document count once, which leaves each task one row for each
    word of a language.
    """
    words = F.array_distinct(F.split(F.lower(F.col("text").cast("string")), _SPACE))
    counts = (docs.select(F.col("lang").alias("words_lang"), F.explode(words).alias("word"))
              .filter(F.col("word").rlike(r"^\p{L}+$"))
              .groupBy("words_lang", "word").agg(F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") >= MIN_COMMON_DOCUMENTS))
    place = F.row_number().over(Window.partitionBy("words_lang").orderBy(F.desc("n"), "word"))
    listed = counts.withColumn("place", place).filter(F.col("place") <= COMMON_WORDS)
    return listed.groupBy("words_lang").agg(F.sort_array(F.collect_list("word")).alias("common"))


def text_statistics(docs: DataFrame, common: DataFrame) -> DataFrame:
    """``docs`` without its text, with word, symbol and repetition counts and both histograms.

    ``common`` lists the words that the second histogram counts. Columns of
    ``docs`` with a name in ``RESULTS`` are left out.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.filter(F.split(text, _SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^ \x09-\x0D]"))

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(F.transform(w, lambda x: F.xxhash64(x)), REPEAT_WINDOW).alias("n_repeat_words"),
            F.filter(F.transform(w, lambda x: F.find_in_set(F.lower(x), F.col("common"))), lambda place: place > 0)
            .alias("common_places"))

    def word_counts(w: Column) -> Column:
        found = w["common_places"]
        return F.array(
            *((F.size(found) - F.size(F.array_remove(found, i + 1))).cast("double") for i in range(COMMON_WORDS)),
            (w["n_words"] - F.size(found)).cast("double"))

    def length_without(pattern: str) -> Column:
        return F.char_length(F.regexp_replace(text, pattern, "")).cast("long")

    line_hashes = F.transform(lines, lambda x: F.xxhash64(x))
    classes = [length_without(p) for p in CHARACTER_CLASSES]
    # The document's own columns stay in one struct, where no name can clash with those added here.
    own = [c for c in docs.columns if c != "text" and c not in RESULTS]
    texts = docs.select(F.struct(*own).alias("doc"), "text", F.col("lang").alias("text_lang"))
    joined = common.withColumn("common", F.array_join("common", ","))
    listed = (texts.join(joined, F.col("text_lang").eqNullSafe(F.col("words_lang")), "left")
              .withColumn("common", F.coalesce("common", F.lit(""))))
    found = listed.select(
        "doc", _bound(words, of_words).alias("w"),
        F.array(*classes).alias("c"),
        _bound(line_hashes, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    return found.select(
        *(F.col("doc")[c].alias(c) for c in own),
        *(F.col("w")[n].alias(n) for n in ("n_words", "word_chars", "n_repeat_words")),
        F.get("c", F.lit(4)).alias("n_symbols"), "n_dup_lines",
        _shares(F.transform("c", lambda x: x.cast("double"))).alias("character_shares"),
        _shares(_bound(F.col("w"), word_counts)).alias("word_shares"))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance with logarithms to base 2 of two arrays of shares."""
    part = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(F.lit(0.0))
    terms = F.zip_with(p, q, lambda x, y: (part(x, y) + part(y, x)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)))


def common_word_distance(shares: Column, usual: Column, n_words: Column) -> Column:
    """Distance between the mixes of common words of a text and its language; NULL if the language uses none."""
    common = lambda x: F.slice(x, 1, COMMON_WORDS)

    def from_usual(mix: Column) -> Column:
        own = F.zip_with(common(shares), mix, lambda x, u: x * n_words + USUAL_WORDS_ADDED * u)
        return jensen_shannon(_shares(own), mix)

    return F.when(F.exists(common(usual), lambda x: x > 0), _bound(_shares(common(usual)), from_usual))


def language_references(statistics: DataFrame) -> DataFrame:
    """Average shares over all documents of each language that are long enough to compare."""
    long_enough = statistics.filter(F.col("n_words") >= MIN_COMPARED_WORDS)
    means = lambda name, n: F.array(*(F.avg(F.get(name, F.lit(i))) for i in range(n))).alias(f"usual_{name}")
    return long_enough.groupBy(F.col("lang").alias("usual_lang")).agg(
        means("character_shares", len(CHARACTER_CLASSES)), means("word_shares", COMMON_WORDS + 1))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Judge each document by length, repetition and distance from its language's usual text.

    Returns the columns of ``docs`` without text and those named in ``RESULTS``, the counts, ``base_failed``,
    both distances and ``kept``. A NULL or empty text has no words and fails.
    Documents without a language are compared with each other. A distance is NULL
    for a document below the minimum length, which the repetition rules alone judge.
    Where a language has too few documents for common words, only characters are compared.
    """
    common = storage.staged(common_words(docs), "common-words")
    statistics = storage.staged(text_statistics(docs, common), "text-statistics")
    usual = storage.staged(language_references(statistics), "usual-text")
    compared = F.col("n_words") >= MIN_COMPARED_WORDS
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    others = F.lit(COMMON_WORDS)
    few_common = compared & (1 - F.get("word_shares", others)
                             < MIN_COMMON_PART * (1 - F.get("usual_word_shares", others)))
    far = ((F.col("character_distance") > MAX_CHARACTER_DISTANCE) | (F.col("word_distance") > MAX_WORD_DISTANCE)
           | few_common)
    return (statistics.join(usual, statistics["lang"].eqNullSafe(usual["usual_lang"]), "left")
            .withColumn("character_distance", F.when(compared, jensen_shannon(
                F.col("character_shares"), F.col("usual_character_shares"))))
            .withColumn("word_distance", F.when(compared, common_word_distance(
                F.col("word_shares"), F.col("usual_word_shares"), F.col("n_words"))))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & ~F.coalesce(far, F.lit(False)))
            .drop("usual_lang", "usual_character_shares", "usual_word_shares", "character_shares", "word_shares"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge_quality(storage.documents(spark, folder).select("doc_id", "text", "lang")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance")
