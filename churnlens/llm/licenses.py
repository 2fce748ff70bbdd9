"""Find license statements in documents: named licenses, and near-complete standard notices.

A text block matches a notice when it contains at least ``containment`` of the
notice's distinct words. Blocks are runs of words, over line ends too, as long as
the notice with its share of other words. Words are ordered by how rare they are
in all documents. To reach the needed overlap, a block must hold one of a notice's
rarest words (prefix filter) and enough of its words (length filter); as blocks
are reduced to one notice's words first, the rarest one found also bounds how many
can follow it (positional filter).

Notices are often alike. Where one contains enough of another, a block must also
hold a word that sets the notice apart. Where one lies wholly inside another, a
block with all the words that the longer one adds counts for that one alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import storage
from churnlens.llm.textbytes import ALNUM, LOWER, PrefixHash, text_slices, word_bounds, word_hashes

CONTAINMENT = 0.8

# License names that count wherever their words stand together.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

# Terms of the Creative Commons licenses, by their short names.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# What common licenses have put into files and works; a license may have several notices.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
               "with the License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation"),
    ("lgpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation"),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "Affero General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
            "License"),
    ("boost", "Distributed under the Boost Software License, Version 1.0"),
    ("zlib", "This software is provided as-is, without any express or implied warranty. In no event will the authors "
             "be held liable for any damages arising from the use of this software"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("gfdl", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
             "Documentation License"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
            "to this work"),
    *((f"cc-{short.lower()}", f"Licensed under CC {short} 4.0") for short in CREATIVE_COMMONS),
    *((f"cc-{short.lower()}", f"This work is licensed under a Creative Commons {terms} 4.0 International License")
      for short, terms in CREATIVE_COMMONS.items()),
    ("all-rights-reserved", "All rights reserved"),
)

_FOUND = "n_words long, n_base long, first_word long, last_word long, base_labels array<string>, notices map<string,double>"


def _words(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends = word_bounds(data, np.array([0, len(data)]), ALNUM)
    return PrefixHash(data, LOWER).of(starts, ends)


def word_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """Occurrences in all documents of the given (few) word hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch):
                words = PrefixHash(data, LOWER).of(*word_bounds(data, offsets, ALNUM))
                total += np.bincount(_codes(words, vocabulary), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary.view(np.int64)), pa.array(total[1:])], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"] % (1 << 64): r["n"] for r in counts.collect()}


def _codes(words: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """1 + the place of each word in the sorted vocabulary; 0 for other words."""
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    return np.where(vocabulary[at] == words, at + 1, 0)


class NoticeIndex:
    """Notices as sets of word ranks, the rarest word first."""

    def __init__(self, notices, frequencies: dict[int, int], containment: float):
        self.labels = [label for label, _ in notices]
        texts = [_words(text) for _, text in notices]
        # Words of a block: the notice's own and as many others as its containment allows.
        self.run_words = [ceil(len(words) / containment) for words in texts]
        self.vocabulary = np.unique(np.concatenate(texts))
        order = sorted(range(len(self.vocabulary)), key=lambda i: (frequencies.get(int(self.vocabulary[i]), 0), i))
        self.rank = np.empty(len(order) + 1, np.int64)
        self.rank[0] = -1
        self.rank[np.array(order) + 1] = np.arange(len(order))
        self.sets = [set(self.rank[_codes(words, self.vocabulary)].tolist()) for words in texts]
        self.needed = [max(1, ceil(containment * len(own) - 1e-9)) for own in self.sets]
        self.own_words = np.zeros((len(texts), len(order)), bool)
        self.own_prefix = np.zeros((len(texts), len(order)), bool)
        self.apart: list[list[set[int]]] = []
        self.longer: list[list[set[int]]] = []
        for k, own in enumerate(self.sets):
            self.own_words[k, list(own)] = True
            self.own_prefix[k, sorted(own)[:len(own) - self.needed[k] + 1]] = True
            others = [other for label, other in zip(self.labels, self.sets) if label != self.labels[k]]
            self.apart.append([own - other for other in others if own - other and len(own & other) >= self.needed[k]])
            self.longer.append([other - own for other in others if own < other])

    def share(self, k: int, block: set[int]) -> float:
        """Containment of notice ``k`` in a block's known words; 0 if it does not match."""
        shared = block & self.sets[k]
        matches = (len(shared) >= self.needed[k] and all(shared & words for words in self.apart[k])
                   and not any(words <= block for words in self.longer[k]))
        return len(shared) / len(self.sets[k]) if matches else 0.0

    def matches(self, place: np.ndarray, rank: np.ndarray, text_end: np.ndarray) -> Iterator[tuple[int, str, float]]:
        """Notices in runs of words, as (place of the run's first word, label, containment).

        Takes place, rank and end of text of every known word.
        """
        for k, label in enumerate(self.labels):
            if not self.own_prefix[k][rank].any():
                continue
            own = np.flatnonzero(self.own_words[k][rank])
            at = place[own]
            run_end = np.minimum(at + self.run_words[k], text_end[own])
            last = np.searchsorted(at, run_end)
            rare = np.concatenate([[0], np.cumsum(self.own_prefix[k][rank[own]])])
            hopeful = np.flatnonzero((last - np.arange(len(at)) >= self.needed[k]) & (rare[last] > rare[:-1]))
            known_end = np.searchsorted(place, run_end[hopeful])
            for i, a, b in zip(hopeful.tolist(), own[hopeful].tolist(), known_end.tolist()):
                share = self.share(k, set(rank[a:b].tolist()))
                if share:
                    yield int(at[i]), label, share


def license_statements(docs: DataFrame, notices=NOTICES, phrases=PHRASES,
                       containment: float = CONTAINMENT) -> DataFrame:
    """``docs`` with counts and places of license names, and notices with the best containment of each label.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
    case; a phrase may run over a line end. A NULL or empty text has no words and
    no finds. All rows are kept, and the added columns replace any of the same name.
    """
    docs = (docs.drop("n_words", "n_base", "first_word", "last_word", "base_labels", "notices")
            .withColumn("text", F.col("text").cast("string")))
    vocabulary = np.unique(np.concatenate([_words(text) for _, text in notices]))
    index = NoticeIndex(notices, word_frequencies(docs, vocabulary), containment)
    names = [(_words(text), label) for text, label in phrases]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), _FOUND])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                yield _scan(rows, data, offsets, index, names)

    return docs.mapInArrow(run, schema)


def _scan(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, index: NoticeIndex, names) -> pa.RecordBatch:
    starts, ends = word_bounds(data, offsets, ALNUM)
    words, first = PrefixHash(data, LOWER).of(starts, ends), np.searchsorted(starts, offsets)
    n, count = rows.num_rows, np.diff(first)
    places, labels = [np.zeros(0, np.int64)], [set() for _ in range(n)]
    for phrase, label in names:
        at = np.flatnonzero(words == phrase[0])
        doc_end = first[np.searchsorted(first, at, "right")] if len(at) else at
        at = at[at + len(phrase) <= doc_end]
        for i, word in enumerate(phrase[1:], 1):
            at = at[words[at + i] == word]
        places.append(at)
        for d in np.unique(np.searchsorted(first, at, "right") - 1).tolist():
            labels[d].add(label)
    place = np.sort(np.concatenate(places))
    span = np.searchsorted(place, first)
    found = np.diff(span)
    some = found > 0
    lowest, highest = np.zeros(n, np.int64), np.zeros(n, np.int64)
    lowest[some], highest[some] = place[span[:-1][some]] - first[:-1][some], place[span[1:][some] - 1] - first[:-1][some]

    notices: list[dict[str, float]] = [{} for _ in range(n)]
    rank = index.rank[_codes(words, index.vocabulary)]
    known = np.flatnonzero(rank >= 0)
    text_of = np.searchsorted(first, known, "right") - 1
    for at, label, share in index.matches(known, rank[known], first[text_of + 1]):
        d = int(np.searchsorted(first, at, "right")) - 1
        notices[d][label] = max(share, notices[d].get(label, 0.0))
    columns = {"n_words": pa.array(count), "n_base": pa.array(found),
               "first_word": pa.array(lowest, mask=~some), "last_word": pa.array(highest, mask=~some),
               "base_labels": pa.array([sorted(x) for x in labels], pa.list_(pa.string())),
               "notices": pa.array([list(x.items()) for x in notices], pa.map_(pa.string(), pa.float64()))}
    return pa.RecordBatch.from_arrays([*rows.columns, *columns.values()], [*rows.schema.names, *columns])


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document; the score is the best notice's containment, or 1 for a named license."""
    found = license_statements(storage.documents(spark, folder).select("doc_id", "text"))
    labels = F.array_sort(F.array_union("base_labels", F.map_keys("notices")))
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.concat_ws(",", "base_labels").alias("base_labels"), F.concat_ws(",", labels).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0)
        .otherwise(F.coalesce(F.array_max(F.map_values("notices")), F.lit(0.0))).alias("score"))
