"""Groups of documents whose word shingles overlap, found with R-trees over count vectors.

A document is the set of its runs of five words.  The shingles are hashed into
groups, and the counts per group are the document's point.  Two sets share at
most the sum of the smaller counts of each group, so an R-tree whose boxes keep the largest
counts rules out most pairs without looking at the sets; those left are
compared exactly.

To spread the work, min-hash values of the sets first tell which documents can
be alike at all.  Two sets at the threshold share none of the ``BANDS`` keys with a probability below 1e-9.
Documents connected by shared keys form a block. A block is searched by size classes,
and large classes part against part, so that a task's memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.graph import components
from strata.llm.words import byte_values, hashed_words, mix, runs_of
from strata.session import new_run_dir

SHINGLE_WORDS = 5
#: Two documents link when 100 * shared shingles >= 75 * all their shingles.
PERCENT = 75
BANDS = 56
BAND_ROWS = 4
#: At most about this many shingles of one part of a block meet those of another in a task.
PART_SHINGLES = 2_000_000
LEAF = 32

_WORDS = byte_values(lower=True)
_FACTORS = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted; a text of fewer than five words has one, without words none."""
    for _, hashes, bounds in hashed_words(texts, _WORDS):
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            yield np.unique(runs_of(hashes[a:b], min(SHINGLE_WORDS, max(b - a, 1))) ^ np.uint64(min(b - a, SHINGLE_WORDS)))


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """``BANDS`` keys for each non-empty set."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    joined = np.concatenate(sets)
    keys = np.empty((len(sets), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(sets), band + 1, np.uint64)
        for factor in _FACTORS[band * BAND_ROWS:(band + 1) * BAND_ROWS]:
            key = mix(key ^ np.minimum.reduceat(joined * factor, starts))
        keys[:, band] = key
    return keys


def _sketches(docs: DataFrame) -> DataFrame:
    """Per row: size and 128-bit key of its shingle set, and its band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, bands = [], [], []
            chunk: list[np.ndarray] = []

            def close(chunk: list[np.ndarray], bands: list) -> None:
                full = [s for s in chunk if len(s)]
                keys = iter(band_keys(full).view(np.int64)) if full else iter(())
                bands += [next(keys) if len(s) else None for s in chunk]
                chunk.clear()

            pending = 0
            for shingles in shingle_sets(batch["text"]):
                sizes.append(len(shingles))
                names.append(np.array([shingles.sum(), mix(shingles).sum()], np.uint64).tobytes())
                chunk.append(shingles)
                pending += len(shingles)
                if pending > 100_000:
                    close(chunk, bands)
                    pending = 0
            close(chunk, bands)
            yield pa.record_batch([
                batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
            ], ["doc_id", "n_shingles", "set_key", "bands"])

    return docs.mapInArrow(sketch, "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>")


def _blocks(sets: DataFrame) -> DataFrame:
    """``node`` and ``component``: documents connected by shared band keys."""
    keys = sets.select("doc_id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first != last")
    return components(keys.join(shared, "key").select(F.col("doc_id").alias("a"), F.col("first").alias("b")))


class Tree:
    """A packed R-tree: points are split at the median of their widest coordinate down to leaves of ``LEAF``."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray) -> None:
        self.points, self.sizes = points, sizes
        leaves, todo = [], [np.arange(len(points))]
        while todo:
            part = todo.pop()
            if len(part) <= LEAF:
                leaves.append(part)
                continue
            some = points[part[:: max(1, len(part) // 256)]]
            order = part[np.argsort(points[part, np.argmax(some.max(0) - some.min(0))], kind="stable")]
            todo += [order[:len(part) // 2], order[len(part) // 2:]]
        self.leaves = leaves
        self.levels = [(np.stack([points[x].max(0) for x in leaves]), np.array([sizes[x].min() for x in leaves]))]
        while len(self.levels[-1][0]) > LEAF:
            tops, least = self.levels[-1]
            at = np.arange(0, len(tops), 8)
            self.levels.append((np.maximum.reduceat(tops, at), np.minimum.reduceat(least, at)))

    def near(self, i: int) -> np.ndarray:
        """Points that may share enough with point ``i``."""
        point, size = self.points[i], self.sizes[i]
        boxes = np.arange(len(self.levels[-1][0]))
        for level, (tops, least) in enumerate(reversed(self.levels)):
            if level:
                boxes = (8 * boxes[:, None] + np.arange(8)).ravel()
                boxes = boxes[boxes < len(tops)]
            boxes = boxes[_enough(np.minimum(tops[boxes], point).sum(1, dtype=np.int64), size, least[boxes])]
        if not len(boxes):
            return boxes
        found = np.concatenate([self.leaves[b] for b in boxes])
        return found[_enough(np.minimum(self.points[found], point).sum(1, dtype=np.int64), size, self.sizes[found])]


def _enough(shared: np.ndarray, one: int, other: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes link if they share so much."""
    return (100 + PERCENT) * shared >= PERCENT * (one + other)


def links(ids: np.ndarray, sets: list[np.ndarray], guest: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all documents which are connected by any links among them.

    A pair already connected is not compared again, nor are two guests.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    bits = max(2, int(np.median(sizes)).bit_length() - 2)
    points = np.stack([np.bincount((s >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits) for s in sets])
    tree = Tree(np.minimum(points, 65535).astype(np.int32), sizes)
    group = np.arange(len(ids))
    members = {i: [i] for i in range(len(ids))}
    found = []
    for i in range(len(ids)):
        near = tree.near(i)
        near = near[(near < i) & ~(guest[near] & guest[i])]
        while len(near := near[group[near] != group[i]]):
            j = int(near[0])
            near = near[1:]
            if _enough(_shared(sets[i], sets[j]), sizes[i], sizes[j]):
                found.append((int(ids[i]), int(ids[j])))
                small, large = sorted((int(group[i]), int(group[j])), key=lambda g: len(members[g]))
                group[members[small]] = large
                members[large] += members.pop(small)
    return found


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum())


def _cells(sets: DataFrame, blocks: DataFrame) -> DataFrame:
    """Where each document of a block is compared: its own size class and, as a guest, the next one.

    Linked sets are at most one class apart. A class with too many shingles for one task is dealt into parts, and
    every part meets every other.
    """
    size_class = F.floor(F.log("n_shingles") / F.log(F.lit(1.34))).cast("int")  # a little over 100 / 75
    rows = (
        sets.join(blocks, sets["doc_id"] == blocks["node"])
        .select("doc_id", "n_shingles", F.col("component").alias("block"), size_class.alias("own"))
        .select("*", F.explode(F.array("own", F.col("own") + 1)).alias("class"))
    )
    parts = rows.groupBy("block", "class").agg(
        F.ceil(F.sum("n_shingles") * 2 / PART_SHINGLES).cast("int").alias("parts"), F.max("own").alias("top"), F.count("*").alias("n")
    ).filter("top = class AND n > 1")
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    return rows.join(parts, ["block", "class"]).select(
        "doc_id", "block", "class", (F.col("own") < F.col("class")).alias("guest"), part.alias("part"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"),
    ).select("doc_id", "block", "class", "guest", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))


def _links(docs: DataFrame, cells: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the documents that meet in a cell."""
    cell = ["block", "class", "low", "high"]
    places = cells.groupBy("doc_id").agg(F.collect_list(F.struct(*cell, "guest")).alias("cells"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingle_sets(batch["text"])], pa.binary())
            yield pa.record_batch([batch["doc_id"], batch["cells"], sets], ["doc_id", "cells", "shingles"])

    placed = docs.join(places, "doc_id").select("doc_id", "cells", "text")
    kind = placed.schema["cells"].dataType.simpleString()
    rows = (
        placed.mapInArrow(hashed, f"doc_id bigint, cells {kind}, shingles binary")
        .select("doc_id", "shingles", F.explode("cells").alias("cell")).select("doc_id", "shingles", "cell.*")
        .repartition(*cell).sortWithinPartitions(*cell)
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, members = None, []

        def found() -> pa.RecordBatch:
            ids, sets, guests = zip(*members, strict=True)
            pairs = links(np.array(ids), [np.frombuffer(s, np.uint64) for s in sets], np.array(guests))
            return pa.record_batch([pa.array([x[k] for x in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            keys = zip(*(batch[c].to_pylist() for c in cell), strict=True)
            rows = zip(*(batch[c].to_pylist() for c in ("doc_id", "shingles", "guest")), strict=True)
            for own, row in zip(keys, rows, strict=True):
                if own != key and len(members) > 1:
                    yield found()
                if own != key:
                    key, members = own, []
                members.append(row)
        if len(members) > 1:
            yield found()

    return rows.mapInArrow(compare, "a bigint, b bigint")


def group_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row with ``n_shingles``, the size of its shingle set, and ``component_id``, the smallest id reachable by links.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. NULL texts and texts without
    words have no shingles and link with nothing. Rows that share an id count as one document. A row without an
    id takes the group of its copies, if any. An empty table gives no rows. Other columns are left out.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    path = f"{new_run_dir(spark, 'shingles')}/sketches"
    _sketches(texts).write.parquet(path)
    rows = spark.read.schema("doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>").parquet(path)

    full = rows.filter("doc_id IS NOT NULL AND n_shingles > 0")
    firsts = full.groupBy("set_key").agg(F.min("doc_id").alias("first"))
    # One document stands for all with the same set.
    sets = full.join(firsts, "set_key").filter("doc_id = first").dropDuplicates(["set_key"]).drop("first")
    groups = components(_links(texts, _cells(sets, _blocks(sets))))
    named = firsts.join(groups, F.col("first") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "first").alias("component_id")
    )
    return rows.join(named, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
