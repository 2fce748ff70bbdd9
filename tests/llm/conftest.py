"""Small made-up documents with odd rows, shared by the tests of text preparation."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, items string, score string"


def made_up_rows() -> list[tuple]:
    rng = random.Random(11)
    words = ["alpha", "Beta", "gamma,", "delta.", "épsilon", "zeta", "the", "of", "and", "MIT", "License", "x9"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, base = text(40), text(120)
    texts = [None, "", "   \n\t", "!!! ***", "one", base, base, base + " end", shared, text(30) + "\n" + shared,
             shared + "\n" + text(30), "a" * 300, "a" * 200, text(3000), "Released under the MIT License.\nAll rights reserved.",
             "MIT\nlicense apache license", "ünï " * 60, text(9), text(10), text(11), "x\u0000y " * 30]
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "mine", "own") for i, t in enumerate(texts)]
    return rows + [(40, shared, None, None, None, None, None)]


@pytest.fixture(scope="session")
def rows():
    return made_up_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
