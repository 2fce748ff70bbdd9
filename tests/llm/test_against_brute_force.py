"""Each operator against a plain, slow version on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
import textwrap
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.fs
import pytest
import xxhash

import corpus_pipeline
from churnlens.llm import (boilerplate, decontamination, language_id, licenses, packing, quality, repeated_text,
                           simhash, token_files)
from churnlens.llm.quoted_threads import first_messages, rebuild_conversations
from churnlens.session import new_state_dir

ALNUM = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(rb"[^\x20\x09-\x0D]+")


def lower(text: str | None) -> bytes:
    return re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def token_ids(name: str, text: str | None, end: int) -> np.ndarray:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_repeated_strings(docs, rows, empty):
    least: dict[bytes, int] = {}
    for doc, text, *_ in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            least.setdefault(data[i:i + 50], doc)
    got = by_id(repeated_text.remove_repeats(docs))
    for doc, text, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 49):
            if least[data[i:i + 50]] < doc:
                gone[i:i + 50] = True
        assert got[doc]["n_removed"] == gone.sum()
        assert bytes(got[doc]["kept"]) == np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert sum(r["end"] - r["first"] for r in got[doc]["removed"]) == gone.sum()
    assert repeated_text.remove_repeats(empty).count() == 0


def test_levels_find_what_one_array_finds():
    rng = np.random.default_rng(5)
    texts = [rng.integers(97, 100, 400, dtype=np.uint8) for _ in range(12)]
    for i in range(1, 12):
        texts[i][50:130] = texts[i - 1][200:280]

    def spans(batches) -> set:
        index, found = repeated_text.LevelledIndex(), set()
        for batch in batches:
            parts = []
            for doc in batch:
                first, anchor, end, _ = repeated_text.cut_segments(texts[doc], np.array([0, 400]))
                parts.append(repeated_text.Segments(np.full(len(first), doc), first, anchor - first, end - first,
                                                    texts[doc][repeated_text.ranges(first, end - first)]))
            for doc, a, b in zip(*index.add(repeated_text.Segments.join(parts))):
                found |= {(int(doc), p) for p in range(a, b)}
        return found

    assert spans([range(12)]) == spans([[i] for i in range(12)]) == spans([[i] for i in reversed(range(12))])


def test_near_duplicates(docs, rows, empty):
    prints = {}
    for doc, text, *_ in rows:
        words = SPACED.findall(lower(text))
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {d: d for d in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    got = by_id(simhash.near_duplicates(docs))
    assert {d: (r["fingerprint"], r["component_id"]) for d, r in got.items()} == {
        d: (f"{prints[d]:016x}", group[d]) for d in prints}
    assert simhash.near_duplicates(empty).count() == 0


def test_one_row_of_each_near_duplicate_group_stays(spark):
    rng = random.Random(8)
    a, b, c, d = (" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(60)) for _ in range(4))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, c), (9, c), (None, c), (3, d), (2, d)]
    got = corpus_pipeline.keep_one_of_near_duplicates(
        spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, a), (None, b), (7, c), (2, d)], key=str)


def test_fingerprint_links_in_dense_and_cut_buckets(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_PART", 40)
    rng = np.random.default_rng(3)
    values = {int(x) for x in rng.integers(0, 1 << 62, 200)}
    for centre in list(values)[:3]:
        values |= {centre ^ sum(1 << int(b) for b in rng.choice(62, 3, replace=False)) for _ in range(60)}
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "print long")).collect()
    parent = {v: v for v in values}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def groups(pairs):
        parent.update({v: v for v in values})
        for a, b in pairs:
            parent[max(root(a), root(b))] = min(root(a), root(b))
        return {v: root(v) for v in values}

    near = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 4]
    assert groups([(r["a"], r["b"]) for r in links]) == groups(near)


@pytest.mark.parametrize("block_bytes", [4 << 20, 8])
def test_benchmark_hits(spark, docs, rows, empty, block_bytes, monkeypatch):
    # Blocks of a few bytes hold one item each.
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    long_text = rows[13][1].split(" ")
    items = [(1, " ".join(long_text[100:125])), (2, "apache LICENSE"), (3, None), (4, "..."), (5, "zzz " * 12),
             (1, "one"), (None, "ünï ünï")]
    windows = defaultdict(set)
    for item, text in items:
        words = ALNUM.findall(lower(text))
        for i in range(max(len(words) - 10, 0) + 1 if words else 0):
            windows[tuple(words[i:i + 10])].add(item)
    got = by_id(decontamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string")))
    for doc, text, *_ in rows:
        words, hit, found = ALNUM.findall(lower(text)), set(), set()
        for window, names in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= names
        assert (got[doc]["n_words"], got[doc]["n_hit"]) == (len(words), len(hit))
        assert got[doc]["items"] == sorted(str(x) for x in found if x is not None)
        assert sum(s["last"] - s["first"] for s in got[doc]["spans"]) == len(hit)
    assert decontamination.benchmark_hits(docs, spark.createDataFrame([], "item_id long, text string")).filter(
        "n_hit > 0").count() == 0
    assert decontamination.benchmark_hits(empty, spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_license_statements(docs, rows, empty):
    got = by_id(licenses.license_statements(docs))
    for doc, text, *_ in rows:
        words = ALNUM.findall(lower(text))
        places = [i for phrase, _ in licenses.PHRASES for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.encode().split()]
        assert (got[doc]["n_words"], got[doc]["n_base"]) == (len(words), len(places))
        assert (got[doc]["first_word"], got[doc]["last_word"]) == (min(places, default=None), max(places, default=None))
        expected = {}
        for label, notice in licenses.NOTICES:
            wanted, length = set(ALNUM.findall(lower(notice))), len(ALNUM.findall(lower(notice)))
            runs = [set(words[i:i + math.ceil(length / licenses.CONTAINMENT)]) for i in range(len(words))]
            share = max((len(wanted & run) / len(wanted) for run in runs), default=0)
            if share >= licenses.CONTAINMENT:
                expected[label] = max(share, expected.get(label, 0))
        assert got[doc]["notices"] == pytest.approx(expected)
    assert got[14]["base_labels"] == ["mit"] and "all-rights-reserved" in got[14]["notices"]
    assert licenses.license_statements(empty).count() == 0


def test_licenses_that_differ_in_one_word(spark):
    cases = [("Licensed under CC BY-NC 4.0", ["cc-by-nc"]), ("Text.\nlicensed under cc by-sa 4.0.", ["cc-by-sa"]),
             ("Licensed under CC BY 4.0", ["cc-by"]), ("Licensed under CC BY-NC-SA 4.0", ["cc-by-nc-sa"]),
             ("Photos are licensed under CC BY 4.0, while all of the music is licensed under CC BY-SA 4.0",
              ["cc-by", "cc-by-sa"]),
             ("All seats are reserved under the passenger rights rules", []),
             ("Some words all the others reserved " + "x " * 9 + "rights", [])]
    cases += [(f"See below.\n{text}.\nThanks", [label]) for label, text in licenses.NOTICES]
    rows = [(i, text) for i, (text, _) in enumerate(cases)]
    got = by_id(licenses.license_statements(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [sorted(got[i]["notices"]) for i in range(len(cases))] == [labels for _, labels in cases]


def test_wrapped_notices(spark):
    # Made-up source files with notices in comments of short lines.
    def wrapped(notice, width):
        return "int x;\n" + "\n".join(" * " + x for x in textwrap.wrap(notice, width)) + "\n */\nint main() {}"

    notices = [(label, text) for label, text in licenses.NOTICES if label in ("mit", "gpl", "bsd", "cc-by")]
    rows = [(i, wrapped(text, width)) for i, (text, width) in enumerate(
        (text, width) for _, text in notices for width in (30, 72))]
    words = notices[2][1].split()
    # The words of a notice far apart, or cut between two texts, are none.
    rows += [(20, "\n".join(f"{w} " + "other " * 9 for w in words)), (21, " ".join(words[:10])), (22, " ".join(words[10:]))]
    got = by_id(licenses.license_statements(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)))
    assert [dict(got[i]["notices"]) for i in range(2 * len(notices))] == [{label: 1.0} for label, _ in notices for _ in range(2)]
    assert not any(got[i]["notices"] for i in (20, 21, 22))


def test_quality_counts(docs, rows, empty):
    got = by_id(quality.judge_quality(docs))
    for doc, text, *_ in rows:
        words, windows = SPACED.findall((text or "").encode()), defaultdict(list)
        for i in range(len(words) - 7):
            windows[tuple(words[i:i + 8])].append(i)
        repeated = {j for v in windows.values() if len(v) > 1 for i in v for j in range(i, i + 8)}
        lines = [x for x in (text or "").encode().split(b"\n") if SPACED.search(x)]
        r = got[doc]
        assert (r["n_words"], r["n_repeat_words"], r["n_dup_lines"], r["word_chars"], r["n_symbols"]) == (
            len(words), len(repeated), len(lines) - len(set(lines)), sum(len(w.decode()) for w in words),
            len(re.findall(r"[#*$%&|<>]", text or "")))
        assert r["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r["base_failed"] and r["kept"])
    assert quality.judge_quality(empty).count() == 0


def test_texts_unlike_their_language_are_rejected(spark):
    # Made-up texts: some common words of a language among words that it does not have.
    rng, common = random.Random(4), {"en": "the of and to in is that for".split(),
                                     "de": "der die und den von zu das mit".split()}

    def text(words, n=120):
        return " ".join(rng.choice(words) if words and rng.random() < 0.3 else
                        "".join(rng.choices("abcdefghij", k=6)) for _ in range(n))

    rows = [(i, text(common[lang], 60 + i), lang) for i, lang in enumerate(["en", "de"] * 40)]
    rows += [(100, text(common["de"]), "en"), (101, text(common["en"]), "de"), (102, text(()), "en"),
             (103, text(()), "ru"), (104, text(()), "ru")]
    got = by_id(quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert {i for i, r in got.items() if not r["kept"]} == {100, 101, 102}
    assert got[103]["word_distance"] is None
    learned = quality.common_words(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r["words_lang"]: set(r["common"]) - {""} for r in learned} == {k: set(v) for k, v in common.items()}


def test_packing_covers_every_token_once(docs, rows, empty):
    name = "word_bpe_49k.json"
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    pieces = packing.pack_documents(docs, path, length=64).collect()
    places = sorted((p["sequence_id"] * 64 + p["offset"], p["length"]) for p in pieces)
    assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
    assert max(p["offset"] + p["length"] for p in pieces) <= 64
    for doc, text, *_ in rows:
        ids, own = token_ids(name, text, 1), sorted((p for p in pieces if p["doc_id"] == doc), key=lambda p: p["start"])
        assert [p["start"] for p in own] == np.cumsum([0] + [p["length"] for p in own])[:-1].tolist()
        assert sum(p["length"] for p in own) == len(ids) == own[0]["doc_tokens"]
        for p in own:
            assert p["ids_crc32"] == zlib.crc32(ids[p["start"]:p["start"] + p["length"]])
    assert packing.pack_documents(empty, path).count() == 0


def test_token_files_round_trip(spark, docs, rows, empty):
    name = "byte_bpe_50k.json"
    path, folder = os.path.join(os.environ["TOKENIZER_DIR"], name), new_state_dir(spark, "round-trip")
    index = token_files.write_token_files(docs, path, folder)
    # Records are found in any order.
    got, before = by_id(token_files.read_token_files(index.orderBy("n_tokens"), folder)), 0
    for doc, text, *_ in sorted(rows):
        ids = token_ids(name, text, 2)
        assert (got[doc]["start"], got[doc]["n_tokens"], got[doc]["ids_crc32"]) == (before, len(ids), zlib.crc32(ids))
        before += len(ids)
    source, base = pyarrow.fs.FileSystem.from_uri(folder)
    record = index.filter("doc_id = 5").first()
    data = bytearray(source.open_input_file(f"{base}/{record['file']}").read())
    data[record["record_offset"] + 14] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        reader = pyarrow.BufferReader(bytes(data))
        reader.seek(record["record_offset"])
        token_files.read_record(reader)
    target = new_state_dir(spark, "no-rows")
    assert token_files.read_token_files(token_files.write_token_files(empty, path, target), target).count() == 0


def test_boilerplate_lines(spark, empty):
    pages = [(i, f"Menu \ntext {i}\n\nfooter {i % 40}", "busy") for i in range(200)]
    pages += [(300 + i, f"Menu\nsmall {i // 2}", None) for i in range(5)] + [(400, None, "busy"), (401, "Menu", "busy")]
    pages += [(500 + i, "Menu\nsmall", "two pages") for i in range(2)]
    got = by_id(boilerplate.drop_boilerplate(spark.createDataFrame(pages, "doc_id long, text string, source string")))
    assert got[7]["text"] == "text 7\n\nfooter 7" and got[7]["n_lines_dropped"] == 1
    # The share decides on small sites as well, but two copies are too few.
    assert got[300]["text"] == "small 0" and got[500]["text"] == "Menu\nsmall"
    assert got[400]["text"] is None and got[401]["text"] == ""
    assert boilerplate.drop_boilerplate(empty).count() == 0


def test_held_out_languages(spark, data_root, docs):
    found = language_id.document_languages(spark, f"{data_root}/sf0.001")
    truth = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "lang")
    rows = found.filter("held_out").join(truth, "doc_id").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.95
    model = language_id.fit_language_model(truth.join(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
                                                      .select("doc_id", "text"), "doc_id"))
    odd = by_id(language_id.identify_languages(docs, model))
    assert [odd[i]["lang_pred"] for i in range(4)] == ["und"] * 4
    assert all(0 <= r["score"] <= 1 for r in odd.values())


def test_conversations_are_rebuilt_from_quotes(spark):
    # Made-up messages.
    messages = [(1, "How are you?"), (2, "> how  are you?\nFine."), (3, ">> How are you?\n> Fine.\nGood\nto hear."),
                (4, "> Good\n> to hear.\nYes"), (5, "> never said\nWhat?"), (6, None), (7, "> Fine.\nSure?"), (8, "> ")]
    got = {r["message_id"]: r for r in rebuild_conversations(
        spark.createDataFrame(messages, "message_id long, text string")).collect()}
    assert {k: (r["parent_id"], r["conversation_id"], r["depth"]) for k, r in got.items()} == {
        1: (None, 1, 0), 2: (1, 1, 1), 3: (2, 1, 2), 4: (3, 1, 3), 5: (None, 5, 0), 6: (None, 6, 0), 7: (2, 1, 2),
        8: (None, 8, 0)}
    assert got[3]["body"] == "Good\nto hear." and got[6]["body"] == ""


def test_quotes_of_a_part_find_their_message(spark):
    # Made-up messages.
    messages = [(1, "Thanks."), (2, "The pump is old. It leaks at night.\n\nWho can\nrepair it? Thanks."),
                (3, "> It leaks at night.\nSince when?"), (4, "> Who can repair it?\nI can."),
                (5, "> The pump is old. It leaks at\n> night.\nOh."), (6, "> Who can\n> repair it? Thanks.\nAnn."),
                (7, ">> It leaks at night.\n> Since when?\nMay."), (8, "> It leaks by day.\nNo.")]
    got = rebuild_conversations(spark.createDataFrame(messages, "message_id long, text string")).collect()
    assert {r["message_id"]: r["parent_id"] for r in got} == {1: None, 2: None, 3: 2, 4: 2, 5: 2, 6: 2, 7: 3, 8: None}


def test_first_messages_of_long_and_short_chains(spark):
    links = [(i, i - 1) for i in range(1, 14)] + [(20, 5), (31, 30)]
    got = first_messages(spark.createDataFrame(links, "message_id long, parent_id long")).collect()
    assert sorted(map(tuple, got)) == [(i, 0, i) for i in range(1, 14)] + [(20, 0, 6), (31, 30, 1)]
