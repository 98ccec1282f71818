"""Benchmark passages in training texts, found with one Aho-Corasick automaton.

A benchmark item's windows are all runs of 13 of its words, or its whole text if
shorter.  All windows of all items form one automaton, which reads each
document once.  What it finds is mapped back to character offsets of the
original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 13
#: Bytes of benchmark text per automaton; a larger benchmark is split over several, each reading the documents in turn.
AUTOMATON_BYTES = 4_000_000
#: A document is contaminated if at least one word in this many is hit.
HIT_WORDS_IN = 20

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Bytes outside words become blanks, A-Z becomes a-z; other bytes stay.
NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)

FOUND = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("word", pa.int64()), ("words", pa.int64())]))),
])
FOUND_TYPE = (
    "struct<n_words:bigint,n_hit:bigint,items:array<string>,"
    "spans:array<struct<start:bigint,end:bigint,word:bigint,words:bigint>>>"
)


def words(text: str | None) -> list[bytes]:
    """Normalised words: letters, digits and everything outside ASCII, A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(NORMAL).split()


def automaton(items: list[tuple[str, str]]) -> ahocorasick.Automaton:
    """All windows of ``items`` (id, text); each carries its number of words and the ids that have it."""
    found: dict[bytes, tuple[int, set[str]]] = {}
    for item_id, text in items:
        own = words(text)
        for i in range(max(1, len(own) - WINDOW + 1) if own else 0):
            window = own[i:i + WINDOW]
            found.setdefault(b" " + b" ".join(window) + b" ", (len(window), set()))[1].add(item_id)
    built = ahocorasick.Automaton()
    for key, value in found.items():
        built.add_word(key.decode("latin-1"), value)
    built.make_automaton()
    return built


def find(text: str | None, built: ahocorasick.Automaton, earlier: dict | None = None) -> dict:
    """Words, hit words, ids of the items found and the spans of the hits in ``text``, with those of ``earlier``."""
    own = words(text)
    earlier = earlier or {"n_words": len(own), "n_hit": 0, "items": [], "spans": []}
    line = (b" " + b" ".join(own) + b" ").decode("latin-1")
    matches = list(built.iter(line)) if own and len(built) else []
    if not matches:
        return earlier
    blanks = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
    edges = np.zeros(len(own) + 1, np.int64)
    ids = set(earlier["items"])
    for last, (length, items) in matches:
        end = int(np.searchsorted(blanks, last))  # the words before the closing blank
        edges[end - length] += 1
        edges[end] -= 1
        ids |= items
    for span in earlier["spans"]:
        edges[span["word"]] += 1
        edges[span["word"] + span["words"]] -= 1
    hit = np.cumsum(edges[:-1]) > 0
    turns = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0])))).tolist()
    at = [m.span() for m in WORD.finditer(text)]
    spans = [
        {"start": at[a][0], "end": at[b - 1][1], "word": a, "words": b - a}
        for a, b in zip(turns[::2], turns[1::2], strict=True)
    ]
    return {"n_words": len(own), "n_hit": int(hit.sum()), "items": sorted(ids), "spans": spans}


_LOADED: dict[str, object] = {}


def _automaton_of(items: Broadcast) -> ahocorasick.Automaton:
    """This worker's automaton of a broadcast part of the benchmark, built once."""
    if _LOADED.get("items") is not items.value:
        _LOADED.update(items=items.value, automaton=automaton(items.value))
    return _LOADED["automaton"]


def _scan(docs: DataFrame, items: Broadcast, text_col: str) -> DataFrame:
    """One reading of ``docs`` (``row``, ``found``) that adds one automaton's hits to ``found``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built = _automaton_of(items)
        for batch in batches:
            found = [
                find(text, built, earlier)
                for text, earlier in zip(
                    pc.struct_field(batch["row"], text_col).cast(pa.string()).to_pylist(), batch["found"].to_pylist(), strict=True
                )
            ]
            yield pa.record_batch([batch["row"], pa.array(found, FOUND)], ["row", "found"])

    return docs.mapInArrow(scan, docs.schema)


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Each row of ``docs``, as the struct ``row``, with its words, hit words, found items, hit spans and whether it is contaminated.

    NULL and empty texts have no words and no hits. Items without an id or
    words are skipped; of items that share an id, all texts count. Repeated rows
    are each judged. An empty benchmark hits nothing.
    """
    items = benchmark.select(
        F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text")
    ).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // AUTOMATON_BYTES + 1
    found = docs.select(F.struct("*").alias("row"), F.lit(None).cast(FOUND_TYPE).alias("found"))
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        found = _scan(found, docs.sparkSession.sparkContext.broadcast([tuple(row) for row in part.collect()]), text_col)
    contaminated = (F.col("n_hit") > 0) & (HIT_WORDS_IN * F.col("n_hit") >= F.col("n_words"))
    return found.select("row", "found.*").withColumn("contaminated", contaminated)
