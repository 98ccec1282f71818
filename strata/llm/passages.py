"""Long passages that an earlier document already has, removed with an FM-index per shard.

Every run of 50 words is named after the smallest hash among its 8-word runs,
its anchor; equal runs have equal anchors wherever they stand.  Neighbouring runs with the same anchor form a span.  Only
spans whose anchor occurs in several documents can hold repeats.  Their
distinct contents are dealt by anchor into shards; each shard indexes its spans and
streams them through the index, which tells for each run of 50 words the smallest
document that has it.  An anchor with more words than a shard takes, such as a phrase
that many documents wrap in different text, gets no index: its runs of 50 words are
dealt one by one, each by a hash of all its words.  The answers go back to the documents by span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.fm_index import FmIndex
from strata.llm.words import byte_values, hashed_words, mix, runs_of, span_hashes
from strata.session import new_run_dir

WINDOW = 50
ANCHOR_WORDS = 8
#: Longer stretches under one anchor are cut into spans of this many windows.
SPAN_WINDOWS = 64
#: A shard's index is closed after this many words, between two anchors. Anchors with more words are not indexed.
SHARD_WORDS = 1_000_000

_WORDS = byte_values()
SPAN_TYPE = "row_key bigint, doc_id bigint, start int, windows int, anchor bigint, content bigint"


def spans_of(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first window, number of windows and anchor of every span in a block of texts."""
    n = len(hashes) - WINDOW + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    least = runs_of(hashes, ANCHOR_WORDS)
    width, reach = 1, WINDOW - ANCHOR_WORDS + 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[reach - width:][:n])
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = text[:n] == text[WINDOW - 1:]
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (least[1:] != least[:-1]) | (text[1:n] != text[:n - 1])
    starts = np.flatnonzero(new)
    stops = np.flatnonzero(new | ~whole)
    ends = np.append(stops, n)[np.searchsorted(stops, starts, "right")]
    pieces = -(-(ends - starts) // SPAN_WINDOWS)
    first = np.repeat(starts, pieces) + SPAN_WINDOWS * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    return text[first], first, np.minimum(np.repeat(ends, pieces) - first, SPAN_WINDOWS), least[first]


def _spans(docs: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in hashed_words(batch["text"], _WORDS):
                text, start, windows, anchor = spans_of(hashes, bounds)
                rows = batch.select(["row_key", "doc_id"]).take(pa.array(first + text))
                content = span_hashes(hashes, start, start + windows + WINDOW - 1)
                yield pa.record_batch([
                    rows["row_key"], rows["doc_id"], (start - bounds[text]).astype(np.int32), windows.astype(np.int32),
                    anchor.view(np.int64), content.view(np.int64),
                ], ["row_key", "doc_id", "start", "windows", "anchor", "content"])

    return docs.select("row_key", "doc_id", "text").mapInArrow(cut, SPAN_TYPE)


def _contents(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The hashed words of the chosen spans, read from their documents."""
    wanted = chosen.groupBy("row_key").agg(F.collect_list(F.struct("start", "windows", "anchor", "content")).alias("spans"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in hashed_words(batch["text"], _WORDS):
                rows = [
                    (span["anchor"], span["content"], owner,
                     hashes[at + span["start"]:at + span["start"] + span["windows"] + WINDOW - 1].tobytes())
                    for at, owner, spans in zip(
                        bounds.tolist(), batch["doc_id"][first:first + len(bounds) - 1].to_pylist(),
                        batch["spans"][first:first + len(bounds) - 1].to_pylist(), strict=False,
                    )
                    for span in spans
                ]
                columns = list(zip(*rows, strict=True)) or [()] * 4
                yield pa.record_batch([
                    *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())
                ], ["anchor", "content", "owner", "words"])

    return docs.join(wanted, "row_key").select("doc_id", "text", "spans").mapInArrow(
        read, "anchor bigint, content bigint, owner bigint, words binary"
    )


def _first_owners(contents: DataFrame) -> DataFrame:
    """Per distinct span: stretches of windows and the smallest document that has them."""
    kind = pa.list_(pa.struct([("at", pa.int32()), ("n", pa.int32()), ("owner", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, int, int, bytes]] = []

        def close() -> pa.RecordBatch:
            index = FmIndex([np.frombuffer(r[3], np.uint64) for r in rows], np.array([r[2] for r in rows]), WINDOW)
            found = []
            for owners in index.first_owners():
                at = np.flatnonzero(np.diff(owners, prepend=owners[0] - 1))
                sizes = np.diff(np.append(at, len(owners)))
                found.append([
                    {"at": a, "n": n, "owner": o} for a, n, o in zip(at.tolist(), sizes.tolist(), owners[at].tolist(), strict=True)
                ])
            return pa.record_batch([
                pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()), pa.array(found, kind),
            ], ["anchor", "content", "owners"])

        size = 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("anchor", "content", "owner", "words")), strict=True):
                if size >= SHARD_WORDS and row[0] != rows[-1][0]:
                    yield close()
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3]) // 8
        if rows:
            yield close()

    return contents.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        search, "anchor bigint, content bigint, owners array<struct<at:int,n:int,owner:bigint>>"
    )


def _first_owners_by_window(contents: DataFrame) -> DataFrame:
    """The same as ``_first_owners``, found for each window by itself, whatever the number of spans under one anchor."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.frombuffer(b"".join(batch["words"].to_pylist()), np.uint64)
            sizes = pc.binary_length(batch["words"]).to_numpy().astype(np.int64) // 8
            windows = sizes - WINDOW + 1
            span = np.repeat(np.arange(len(sizes)), windows)
            at = np.arange(len(span)) - np.repeat(np.cumsum(windows) - windows, windows)
            starts = np.repeat(np.cumsum(sizes) - sizes, windows) + at
            rows = batch.select(["anchor", "content", "owner"]).take(pa.array(span))
            # Two hashes of 64 bits, since one anchor can have billions of windows.
            names = [span_hashes(hashes, starts, starts + WINDOW).view(np.int64) for hashes in (words, mix(words))]
            yield pa.record_batch(
                [*rows.columns, pa.array(at, pa.int32()), *map(pa.array, names)],
                ["anchor", "content", "owner", "at", "name", "second_name"],
            )

    windows = contents.mapInArrow(cut, "anchor bigint, content bigint, owner bigint, at int, name bigint, second_name bigint")
    least = windows.groupBy("name", "second_name").agg(F.min("owner").alias("least"))
    # A span's own first document has all its windows; only smaller documents are listed window by window.
    whole = F.struct(F.lit(0).alias("at"), F.count("*").cast("int").alias("n"), F.min("owner").alias("owner"))
    smaller = F.when(F.col("least") < F.col("owner"), F.struct("at", F.lit(1).alias("n"), F.col("least").alias("owner")))
    return windows.join(least, ["name", "second_name"]).groupBy("anchor", "content").agg(
        F.concat(F.array(whole), F.collect_list(smaller)).alias("owners")
    )


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row without the words of any 50-word run that also starts in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by blanks. Words are
    runs of characters other than ASCII white space. Runs are judged on the texts as given. NULL and empty texts have no
    words. Rows that share an id never remove each other's words; rows without an id keep all of theirs and
    remove none. An empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).select(
        F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text"
    )
    path = new_run_dir(spark, "passages")
    _spans(rows.filter("doc_id IS NOT NULL AND text IS NOT NULL")).write.parquet(f"{path}/spans")
    spans = spark.read.schema(SPAN_TYPE).parquet(f"{path}/spans")

    spans.groupBy("anchor").agg(
        F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.sum(F.col("windows") + WINDOW - 1).alias("words")
    ).filter("a != b").select("anchor", (F.col("words") > SHARD_WORDS).alias("crowded")).write.parquet(f"{path}/anchors")
    shared = spark.read.schema("anchor bigint, crowded boolean").parquet(f"{path}/anchors")
    repeated = spans.join(shared, "anchor")
    chosen = repeated.groupBy("anchor", "content").agg(
        F.min(F.struct("doc_id", "row_key", "start", "windows", "crowded")).alias("first")
    ).select("anchor", "content", "first.*")
    owners = _first_owners(_contents(rows, chosen.filter("NOT crowded")))
    if not shared.filter("crowded").isEmpty():
        owners = owners.unionByName(_first_owners_by_window(_contents(rows, chosen.filter("crowded"))))
    earlier = F.filter("owners", lambda o: o["owner"] < F.col("doc_id"))
    cuts = (
        repeated.join(owners, ["anchor", "content"])
        .select("row_key", "start", earlier.alias("owners")).filter(F.size("owners") > 0)
        .dropDuplicates(["row_key", "start"])
        .groupBy("row_key").agg(F.collect_list(F.struct("start", "owners")).alias("cuts"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, own in zip(batch["text"].to_pylist(), batch["cuts"].to_pylist(), strict=True):
                words = (text or "").encode("utf-8", "replace").split()
                n_words.append(len(words))
                if own:
                    edges = np.zeros(len(words) + 1, np.int64)
                    for span in own:
                        for o in span["owners"]:
                            edges[span["start"] + o["at"]] += 1
                            edges[span["start"] + o["at"] + o["n"] + WINDOW - 1] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.record_batch([
                batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())
            ], ["doc_id", "n_words", "n_removed", "kept"])

    return rows.join(cuts, "row_key", "left").select("doc_id", "text", "cuts").mapInArrow(
        cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string"
    )
