"""Rebuild conversations from messages that quote each other, and drop the quotes.

Quoted passages are hashed without regard to case and spacing and joined to the
messages that first said them, which gives each message its parent. Whole messages
are looked up first; where the nearest quote is none, its paragraphs, lines and
sentences are, the longest first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm import storage

# Shorter parts, such as "Thanks." or "Best regards,", stand in unrelated messages too.
MIN_PART_CHARS = 16

_QUOTE = re.compile(r"(?:> ?)+")
_PARAGRAPH_END = re.compile(r"\n\s*\n")
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+")
_KEYS = ("own_keys", "own_parts", "quoted_keys", "quoted_levels", "quoted_parts", "part_levels")
_PARSED = "message_id long, body string, " + ", ".join(f"{k} array<long>" for k in _KEYS)


def quote_levels(text: str) -> list[tuple[int, str]]:
    """Runs of lines with the same number of leading ``>``, as (level, text without the marks)."""
    runs: list[tuple[int, list[str]]] = []
    for line in text.split("\n"):
        mark = _QUOTE.match(line)
        level = mark[0].count(">") if mark else 0
        if not runs or runs[-1][0] != level:
            runs.append((level, []))
        runs[-1][1].append(line[mark.end():] if mark else line)
    return [(level, "\n".join(lines)) for level, lines in runs]


def _key(*passages: str) -> int:
    """A signed hash of passages, blind to case and spacing."""
    plain = "\n".join(" ".join(p.lower().split()) for p in passages)
    value = xxhash.xxh64_intdigest(plain.encode())
    return value - (1 << 64) if value >> 63 else value


def part_keys(text: str) -> list[int]:
    """Keys of a text and of its paragraphs, lines and sentences that are long enough to tell, the longest first."""
    paragraphs = _PARAGRAPH_END.split(text)
    parts = {text, *paragraphs, *text.split("\n"), *(s for p in paragraphs for s in _SENTENCE_END.split(p))}
    return list(dict.fromkeys(_key(p) for p in sorted(parts, key=lambda p: (-len(p), p))
                              if len(" ".join(p.split())) >= MIN_PART_CHARS))


def parse_message(text: str | None) -> tuple[str, list[int], list[int], list[int], list[int], list[int], list[int]]:
    """The text without quotes, then keys of it, its parts, what it quotes and parts of that.

    Keys of quotes are followed by their levels. The first key of a text also
    covers the passage one level deeper, which tells apart messages of equal
    words in different conversations.
    """
    levels: dict[int, list[str]] = {}
    for level, passage in quote_levels(text or ""):
        if passage.strip():
            levels.setdefault(level, []).append(passage)
    body = "\n".join(levels.get(0, [])).strip("\n")
    said = {level: "\n".join(passages) for level, passages in levels.items()}
    own = [_key(body, said[1]), _key(body)] if 1 in said else [_key(body)]
    # A nearer level is the better parent; within a level, the key with more context comes first.
    quoted, levels_of, parts, parts_of = [], [], [], []
    for level in sorted(set(said) - {0}):
        if level + 1 in said:
            quoted.append(_key(said[level], said[level + 1]))
        quoted.append(_key(said[level]))
        if len(levels[level]) > 1:
            quoted += [_key(p) for p in levels[level]]
        levels_of += [level] * (len(quoted) - len(levels_of))
        parts += part_keys(said[level])
        parts_of += [level] * (len(parts) - len(parts_of))
    return body, own if body else [], part_keys(body), quoted, levels_of, parts, parts_of


def parsed_messages(messages: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [parse_message(t) for t in batch.column("text").to_pylist()]
            body, *keys = zip(*found) if found else ((),) * (1 + len(_KEYS))
            yield pa.RecordBatch.from_arrays(
                [batch.column("message_id"), pa.array(body, pa.string()),
                 *(pa.array(k, pa.list_(pa.int64())) for k in keys)], ["message_id", "body", *_KEYS])

    return messages.select(F.col("message_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, _PARSED)


def _first_match(parsed: DataFrame, said: str, quoted: str, levels: str, one_source: bool = False) -> DataFrame:
    """(message_id, level, parent_id) of each message's first quote that an earlier message said.

    With ``one_source``, what several messages said decides nothing.
    """
    first_said = (parsed.select("message_id", F.explode(said).alias("key"))
                  .groupBy("key").agg(F.min("message_id").alias("original"), F.max("message_id").alias("last")))
    if one_source:
        first_said = first_said.filter("original = last")
    quotes = parsed.select("message_id", levels, F.posexplode(quoted).alias("nearness", "key")).select(
        "message_id", "nearness", "key", F.get(levels, F.col("nearness")).alias("level"))
    best = F.min_by(F.struct("level", F.col("original").alias("parent_id")), "nearness")
    return (quotes.join(first_said, "key").filter("original < message_id")
            .groupBy("message_id").agg(best.alias("best")).select("message_id", "best.*"))


def link_quotes(parsed: DataFrame) -> DataFrame:
    """(message_id, parent_id) for each message that quotes an earlier one, whole or in part."""
    whole = storage.staged(_first_match(parsed, "own_keys", "quoted_keys", "quoted_levels"), "whole-quotes")
    # Whose nearest quote is a whole message needs no search for parts.
    settled = parsed.select("message_id", F.get("quoted_levels", F.lit(0)).alias("level")).join(
        whole, ["message_id", "level"], "left_semi").select("message_id", F.lit(True).alias("settled"))
    searched = parsed.join(settled, "message_id", "left").withColumn(
        "quoted_parts", F.when(F.col("settled").isNull(), F.col("quoted_parts")))
    parts = _first_match(searched, "own_parts", "quoted_parts", "part_levels", one_source=True)
    found = whole.withColumn("part", F.lit(0)).unionByName(parts.withColumn("part", F.lit(1)))
    return found.groupBy("message_id").agg(F.min_by("parent_id", F.struct("level", "part")).alias("parent_id"))


def first_messages(links: DataFrame) -> DataFrame:
    """(message_id, ancestor, depth): the first message above each linked one, and the replies between them.

    Each round doubles how far the messages still on their way have looked back.
    Those that have arrived only serve as steps for others.
    """
    has_parent = links.select(F.col("message_id").alias("via"))
    newest = storage.staged(
        links.join(has_parent, F.col("parent_id") == F.col("via"), "left").select(
            "message_id", F.col("parent_id").alias("ancestor"), F.lit(1).cast("long").alias("depth"),
            F.col("via").isNull().alias("arrived")), "ancestors")
    arrived, moving = newest.filter("arrived"), newest.filter("NOT arrived")
    while not moving.isEmpty():
        steps = arrived.unionByName(moving).select(
            F.col("message_id").alias("via"), F.col("ancestor").alias("next"), F.col("depth").alias("more"),
            F.col("arrived").alias("at_first"))
        newest = storage.staged(
            moving.join(steps, F.col("ancestor") == F.col("via")).select(
                "message_id", F.col("next").alias("ancestor"), (F.col("depth") + F.col("more")).alias("depth"),
                F.col("at_first").alias("arrived")), "ancestors")
        arrived, moving = arrived.unionByName(newest.filter("arrived")), newest.filter("NOT arrived")
    return arrived.drop("arrived")


def rebuild_conversations(messages: DataFrame) -> DataFrame:
    """Conversations of messages linked by quotes, without the quoted text.

    ``messages`` has message_id, rising with time, and text. Returns message_id,
    parent_id, conversation_id (its first message), depth (replies since then)
    and body; order by conversation_id, depth, message_id to read one. Of
    several earlier messages with the quoted words, the first is the parent. A
    quote may also be a paragraph, line or sentence of at least ``MIN_PART_CHARS``
    characters that only one message holds. A message that quotes nothing known starts a conversation; a NULL text has an
    empty body. Rows that repeat an id are returned once each, and rows without
    an id stand alone with a NULL conversation. Other columns are ignored.
    """
    parsed = storage.staged(parsed_messages(messages), "messages")
    links = storage.staged(link_quotes(parsed), "quotes")
    placed = links.join(first_messages(links), "message_id")
    return parsed.join(placed, "message_id", "left").select(
        "message_id", "parent_id", F.coalesce("ancestor", "message_id").alias("conversation_id"),
        F.coalesce("depth", F.lit(0)).alias("depth"), "body")
