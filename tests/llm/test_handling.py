"""Column names that clash, empty tables, and several languages in a family; all rows are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from churnlens.llm import boilerplate, language_id, quality
from churnlens.llm.quoted_threads import rebuild_conversations

WORDS = {
    "es": "el perro corre por la calle mientras los vecinos hablan de cosas que pasaron ayer y nadie escucha".split(),
    "it": "il cane corre nella strada mentre gli amici parlano delle cose che sono successe ieri e nessuno ascolta".split(),
    "pt": "o cachorro corre pela rua enquanto os vizinhos falam das coisas que aconteceram ontem e ninguém não ouve".split(),
    "de": "der hund läuft durch die straße während die nachbarn über dinge reden die gestern geschehen sind".split(),
}


def labelled(spark, per_language, seed=1):
    rng = random.Random(seed)
    rows = [(1000 * k + i, " ".join(rng.choices(words, k=25)), lang)
            for k, (lang, words) in enumerate(WORDS.items()) for i in range(per_language)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_three_languages_of_a_family_are_told_apart(spark):
    model = language_id.fit_language_model(labelled(spark, 40))
    assert model.languages == {"germanic": ["de"], "romance": ["es", "it", "pt"]}
    assert model.weights.shape[1] == 2 + 3
    got = language_id.identify_languages(labelled(spark, 25, seed=2), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in got) >= 0.95 * len(got)
    assert all(0 <= r["score"] <= 1 for r in got)


def test_languages_without_any_labelled_text(spark):
    docs = spark.createDataFrame([(1, "Some text.", None)], "doc_id long, text string, lang string")
    model = language_id.fit_language_model(docs)
    assert [tuple(r) for r in language_id.identify_languages(docs.drop("lang"), model).collect()] == [
        (1, "Some text.", "und", 0.0)]
    assert language_id.identify_languages(docs.limit(0), language_id.fit_language_model(docs.limit(0))).count() == 0


def test_boilerplate_keeps_columns_of_any_name(spark):
    rows = [(i, f"Text {i}\nMenu", "a", 5, "x", "y") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, dropped_lines int, _site string, page string")
    docs = docs.withColumn("n_lines_dropped", F.lit("old")).withColumn("kept_lines", F.lit(1)).withColumn(
        "_kept", F.lit(2)).withColumn("_dropped_lines", F.lit(3)).withColumn("site", F.lit("s"))
    got = boilerplate.drop_boilerplate(docs, max_share=0.5)
    assert sorted(got.columns) == sorted(docs.columns)
    assert sorted(tuple(r) for r in got.select("text", "dropped_lines", "_site", "page", "kept_lines", "_kept",
                                               "_dropped_lines", "site", "n_lines_dropped").collect()) == [
        (f"Text {i}", 5, "x", "y", 1, 2, 3, "s", 1) for i in range(4)]


def test_quality_accepts_columns_of_any_name(spark):
    docs = labelled(spark, 3)
    plain = quality.judge_quality(docs)
    taken = docs.select("*", *(F.lit("old").alias(c) for c in ("n_symbols", "word_shares", "usual_lang", "kept")),
                        *(F.lit("own").alias(c) for c in ("_w", "_c", "w", "c", "doc")))
    got = quality.judge_quality(taken)
    assert {c: got.first()[c] for c in ("_w", "_c", "w", "c", "doc")} == dict.fromkeys(("_w", "_c", "w", "c", "doc"), "own")
    assert sorted(map(tuple, got.select(plain.columns).collect())) == sorted(map(tuple, plain.collect()))


def test_common_phrases_make_no_parent(spark):
    messages = [(1, "Thanks."), (2, "> The invoice for March never arrived. Thanks.\nWe look into it."),
                (3, "The gate is shut.\nSent from my small telephone"), (4, "Who has a key?\nSent from my small telephone"),
                (5, "> It rains.\n> Sent from my small telephone\nIndeed."),
                (6, "> The gate is shut.\n> Sent from my telephone\nNot any more.")]
    got = rebuild_conversations(spark.createDataFrame(messages, "message_id long, text string")).collect()
    assert {r["message_id"]: r["parent_id"] for r in got} == {1: None, 2: None, 3: None, 4: None, 5: None, 6: 3}
