"""Tell a text's language in two steps: its language family, then the language within it.

Both steps use linear support vector machines over the shares of hashed letter
triples: one for each family against the rest, then one for each pair of
languages within a family, which vote.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import storage
from churnlens.llm.textbytes import LOWER, text_slices

FEATURES = 4096
# About so many labelled documents of each language train the classifiers.
SAMPLE_PER_LANGUAGE = 400
UNKNOWN = "und"

# Families of languages by ISO 639-1 code; a code that is not listed joins "other".
FAMILIES = {
    "en": "germanic", "de": "germanic", "nl": "germanic", "sv": "germanic", "da": "germanic", "no": "germanic",
    "is": "germanic", "fr": "romance", "es": "romance", "it": "romance", "pt": "romance", "ro": "romance",
    "ca": "romance", "gl": "romance", "ru": "slavic", "uk": "slavic", "be": "slavic", "bg": "slavic",
    "pl": "slavic", "cs": "slavic", "sk": "slavic", "sl": "slavic", "hr": "slavic", "sr": "slavic",
    "fi": "uralic", "et": "uralic", "hu": "uralic", "tr": "turkic", "az": "turkic", "kk": "turkic",
    "hi": "indo-aryan", "bn": "indo-aryan", "ur": "indo-aryan", "ar": "semitic", "he": "semitic",
}

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_ASCII_LETTER = _LETTER & (np.arange(256) < 0x80)
_CODE = np.where(_LETTER, LOWER, 0x20).astype(np.uint32)


def letter_triples(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The hashed triple that ends at each byte; other characters count as blanks, as does what precedes a text."""
    code = _CODE[data]
    start = offsets[:-1][offsets[:-1] < len(data)]
    one = np.concatenate([code[:1], code[:-1]])
    one[start] = 0x20
    two = np.concatenate([one[:1], one[:-1]])
    two[start] = 0x20
    return ((code * np.uint32(0x9E3779B1) ^ one * np.uint32(0x85EBCA77) ^ two * np.uint32(0xC2B2AE3D))
            * np.uint32(0x27D4EB2F) >> np.uint32(32 - FEATURES.bit_length() + 1)).astype(np.int64)


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (one row for each byte) over each text."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]), np.float64)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        out[filled] = np.add.reduceat(values, offsets[filled], axis=0, dtype=np.float64)
    return out


@dataclass
class LanguageModel:
    """Weights of all classifiers side by side, families first, then each family's pairs of languages."""

    families: list[str]
    languages: dict[str, list[str]]
    weights: np.ndarray
    intercepts: np.ndarray

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[list[str], np.ndarray]:
        size = np.maximum(np.diff(offsets), 1)[:, None]
        if not self.families:
            return [UNKNOWN] * len(size), np.zeros(len(size))
        margins = _per_text(self.weights[letter_triples(data, offsets)], offsets) / size + self.intercepts
        k = len(self.families)
        family, sure = _most_likely(margins[:, :k])
        names, score = np.empty(len(size), object), np.zeros(len(size))
        for f, name in enumerate(self.families):
            own = family == f
            languages = self.languages[name]
            pairs = len(languages) * (len(languages) - 1) // 2
            best, share = _most_votes(margins[own, k:k + pairs], len(languages))
            names[own] = np.array(languages, object)[best]
            score[own] = sure[own] * share
            k += pairs
        return names.tolist(), score


def _most_likely(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class with the largest margin and its share under a softmax of the margins."""
    if margins.shape[0] == 0:
        return np.zeros(0, int), np.zeros(0)
    power = np.exp(np.clip(margins - margins.max(1, keepdims=True), -50, 0))
    return margins.argmax(1), power.max(1) / power.sum(1)


def _most_votes(margins: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The class that wins most of its pairs, of equals the one with the larger margins, and its share of a softmax."""
    votes, total = np.zeros((len(margins), n)), np.zeros((len(margins), n))
    for margin, (a, b) in zip(margins.T, combinations(range(n), 2)):
        total[:, a] += margin
        total[:, b] -= margin
        votes[:, a] += margin >= 0
        votes[:, b] += margin < 0
    # The margins' part stays below half a vote.
    best = (votes + total / (2 + 2 * np.abs(total))).argmax(1)
    power = np.exp(np.clip(total - total.max(1, keepdims=True), -50, 0))
    return best, power[np.arange(len(best)), best] / power.sum(1)


def _triple_shares(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, limit=1 << 19):
                text = np.repeat(np.arange(rows.num_rows), np.diff(offsets))
                counts = np.bincount(text * FEATURES + letter_triples(data, offsets),
                                     minlength=rows.num_rows * FEATURES).astype(float)
                shares = counts.reshape(-1, FEATURES) / np.maximum(np.diff(offsets), 1)[:, None]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("lang"), pa.ListArray.from_arrays(
                        pa.array(np.arange(rows.num_rows + 1, dtype=np.int32) * FEATURES), pa.array(shares.ravel()))],
                    ["lang", "shares"])

    return docs.select("lang", "text").mapInArrow(run, "lang string, shares array<double>")


def _one_versus_rest(sample: DataFrame, families: list[str]) -> list[tuple[np.ndarray, float]]:
    """Weights and intercept for each family; with two, one machine serves both."""
    if len(families) == 1:
        return [(np.zeros(FEATURES), 0.0)]
    fitted = []
    for name in families if len(families) > 2 else families[:1]:
        rows = sample.select("features", (F.col("family") == name).cast("double").alias("label"))
        model = LinearSVC(maxIter=10, regParam=1e-3).fit(rows)
        fitted.append((model.coefficients.toArray(), model.intercept))
    if len(families) == 2:
        fitted.append((-fitted[0][0], -fitted[0][1]))
    return fitted


def _one_versus_one(sample: DataFrame, languages: list[str]) -> list[tuple[np.ndarray, float]]:
    """Weights and intercept for each pair of languages; a positive margin speaks for the first."""
    fitted = []
    for a, b in combinations(languages, 2):
        rows = sample.filter(F.col("lang").isin(a, b)).select("features", (F.col("lang") == a).cast("double").alias("label"))
        model = LinearSVC(maxIter=10, regParam=1e-3).fit(rows)
        fitted.append((model.coefficients.toArray(), model.intercept))
    return fitted


def fit_language_model(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Train on about ``per_language`` documents of each language, picked by a hash of their id.

    ``labelled`` has doc_id, text and lang; rows without text or lang are passed over.
    Without any labelled text, the model knows no language and predicts ``und``.
    """
    usable = labelled.filter(F.col("lang").isNotNull() & (F.trim("text") != ""))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], {}, np.zeros((FEATURES, 0), np.float32), np.zeros(0))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000.0
    share = F.coalesce(*(F.when(F.col("lang") == k, F.lit(min(1.0, per_language / n))) for k, n in counts.items()))
    chosen = _triple_shares(usable.filter(draw < share))
    family_of = F.coalesce(*(F.when(F.col("lang") == k, F.lit(FAMILIES.get(k, "other"))) for k in counts))
    sample = storage.staged(chosen.withColumn("family", family_of), "language-sample").select(
        "lang", "family", array_to_vector("shares").alias("features")).coalesce(4).persist()
    present = {r["lang"] for r in sample.select("lang").distinct().collect()} or set(counts)
    languages: dict[str, list[str]] = {}
    for code in sorted(present):
        languages.setdefault(FAMILIES.get(code, "other"), []).append(code)
    families = sorted(languages)
    fitted = _one_versus_rest(sample, families)
    for family in families:
        fitted += _one_versus_one(sample, languages[family])
    sample.unpersist()
    return LanguageModel(families, languages, np.stack([w for w, _ in fitted], 1).astype(np.float32),
                         np.array([b for _, b in fitted]))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and its ``score`` from 0 to 1, from the whole text alone.

    A text that is NULL or has no letter is ``und`` with score 0. All rows and
    other columns are kept; the added columns replace any of the same name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score").withColumn("text", F.col("text").cast("string"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema),
                        "lang_pred string, score double"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, limit=1 << 20):
                names, score = shared.value.predict(data, offsets)
                plain = _per_text(_ASCII_LETTER[data], offsets) > 0
                texts = rows.column("text")
                for i in np.flatnonzero(~plain).tolist():
                    if not any(map(str.isalpha, texts[i].as_py() or "")):
                        names[i], score[i] = UNKNOWN, 0.0
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(names, pa.string()), pa.array(score)],
                    [*rows.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(run, schema)


def held_out() -> Column:
    """One document in three never trains the model, so that its accuracy can be measured on them."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones that are not held out."""
    docs = storage.documents(spark, folder)
    model = fit_language_model(docs.filter(~held_out()).select("doc_id", "text", "lang"))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
