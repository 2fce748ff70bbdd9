"""The class model: exact word counts, true probabilities, and a gain over single words."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.llm import class_model
from churnlens.llm.class_model import CLASSES, Exchange, Vocabulary, log_terms, score_documents

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def tokens(text: str | None) -> list:
    return [*WORD.findall(re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())), None]


@pytest.mark.parametrize("listed", [class_model.LISTED, 30])
def test_plain_counts(docs, rows, listed, monkeypatch):
    """Whether words are counted from a list or by a join makes no difference."""
    monkeypatch.setattr(class_model, "LISTED", listed)
    monkeypatch.setattr(class_model, "CLASSED", min(listed, 20))
    counts = Counter(t for doc, text, *_ in rows if doc % 4 for t in tokens(text))
    n, v = counts.total(), len(counts)
    got = score_documents(docs, F.col("doc_id") % 4 == 0).collect()
    want = sorted((doc, doc % 4 == 0, len(tokens(text)), sum(t in counts for t in tokens(text)), n,
                   sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in tokens(text)))
                  for doc, text, *_ in rows)
    for row, expected in zip(sorted(got), want, strict=True):
        assert tuple(row)[:5] == expected[:5]
        assert row["base_score"] == pytest.approx(expected[5], rel=1e-9)
        assert row["score"] < 0 and row["perplexity"] > 1


def test_empty_table_and_nothing_to_learn_from(docs, empty):
    assert score_documents(empty, F.lit(False)).count() == 0
    rows = score_documents(docs, F.lit(True)).collect()
    assert len(rows) == docs.count() and all(r["n_known"] == r["train_tokens"] == 0 for r in rows)


def test_word_order_helps(spark):
    """Made-up sentences of four word kinds in a fixed order: the classes learn the order."""
    rng = random.Random(2)
    kinds = [[f"{kind}{i}" for i in range(30)] for kind in ("the", "old", "cat", "ran")]
    texts = [(i, " ".join(rng.choice(kinds[j % 4]) for j in range(40))) for i in range(400)]
    got = score_documents(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") % 10 == 0)
    held = [r for r in got.collect() if r["held_out"]]
    # Knowing the kind leaves a choice of 30 words of 120.
    assert sum(r["score"] - r["base_score"] for r in held) > 0.8 * sum(math.log10(4) * 40 for _ in held)


def test_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    counts = np.sort(rng.integers(1, 50, 90))[::-1].astype(np.int64)
    unit_of = np.concatenate([np.arange(90), 90 + np.arange(class_model.ENDINGS)]).astype(np.int32)
    unit_tokens = np.zeros(90 + class_model.ENDINGS + 1)
    unit_words = unit_tokens.copy()
    unit_tokens[:90], unit_words[:90], unit_tokens[-1], unit_words[-1] = counts, 1, 7, 1
    vocabulary = Vocabulary([b"w"] * 90, counts, unit_of, unit_tokens, unit_words, int(counts.sum()) + 7, 91, 7)
    classes = np.append(np.arange(len(unit_tokens) - 1) % (CLASSES - 1), CLASSES - 1)
    terms = log_terms(vocabulary, classes, rng.integers(0, 9, (CLASSES, CLASSES)).astype(float))
    assert np.allclose((10 ** terms.transition).sum(1), 1)
    seen = np.bincount(terms.class_of[terms.known > 0], 10 ** terms.word[terms.known > 0], CLASSES)
    size, words = (np.bincount(classes, x, CLASSES) for x in (unit_tokens, unit_words))
    # What known words leave over is the share of one unknown word in each class.
    assert np.allclose(seen + 0.1 / (size + 0.1 * (words + 1)), 1)


def test_gain_of_a_move_is_the_change_in_likelihood():
    rng = np.random.default_rng(3)
    exchange = Exchange(rng.integers(0, 40, (6, 6)))
    after, before = rng.integers(0, 5, 6).astype(float), rng.integers(0, 5, 6).astype(float)
    likelihoods = []
    for to in range(6):
        moved = Exchange(exchange.pairs)
        moved._add(to, after, before, 2.0)
        likelihoods.append(moved.likelihood())
    gains = exchange.gains(after, before, 2.0)
    assert gains - gains[0] == pytest.approx(np.array(likelihoods) - likelihoods[0])
