"""Exact duplicates, found in a minimal perfect hash over the digests of known texts.

A catalogue holds one entry per known digest: the document that wins among its
copies and how many copies there are.  It is dealt into buckets by
digest; each bucket is a minimal perfect hash whose slots hold the full digest
and the winner.  Other documents are looked up by hashing their digest to a slot and
comparing all bytes, so a digest that is not in the catalogue never matches.  A
match is a repeat and goes; documents without a match are grouped among themselves.

Of equal texts the largest id stays.  Inside one table the half with the larger ids is therefore
the catalogue: whatever the other half repeats of it has already lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import mix
from strata.session import new_run_dir

DIGEST_BYTES = 32
#: Bits per key still unplaced, at each level of the hash.
LOAD = 2
#: About this many known digests share a bucket, whatever their total.
BUCKET_DIGESTS = 100_000

GROUP_TYPE = "digest binary, keep_id bigint, group_size bigint"
INDEX_TYPE = "bucket int, levels array<bigint>, bits binary, digests binary, winners array<bigint>, sizes array<bigint>"


class PerfectHash:
    """A minimal perfect hash: n distinct digests get the slots 0 to n - 1.

    At each level the keys left over are hashed into a bit field. A key alone on
    its bit is placed there; the others go to the next level. A key's slot is the
    number of set bits before its own.
    """

    def __init__(self, levels: np.ndarray, bits: np.ndarray) -> None:
        self.levels, self.bits = levels, bits
        self.rank = np.cumsum(bits) - bits

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys``: distinct digests as rows of four 64-bit numbers."""
        levels, fields = [], []
        while len(keys):
            size = max(1, len(keys) * LOAD)
            at = cls._positions(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(size)
            fields.append(alone)
            keys = keys[~alone[at]]
        return cls(np.array(levels, np.int64), np.concatenate(fields).astype(np.int64) if fields else np.zeros(0, np.int64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot; for a digest that was not built in, any slot or -1."""
        found = np.full(len(keys), -1, np.int64)
        left, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.levels):
            at = start + self._positions(keys[left], level, int(size))
            hit = self.bits[at] == 1
            found[left[hit]] = self.rank[at[hit]]
            left, start = left[~hit], start + int(size)
        return found

    @staticmethod
    def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        total = np.full(len(keys), level + 1, np.uint64)
        for i in range(keys.shape[1]):
            total = mix(total ^ keys[:, i])
        return (total % np.uint64(size)).astype(np.int64)


def text_digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes; NULL counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text.cast("string"), F.lit("")).cast("binary"), 256))


def _bucket(digest: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(buckets)).cast("int")


def _keys(digests: pa.ChunkedArray) -> np.ndarray:
    joined = b"".join(digests.to_numpy().tolist())
    return np.frombuffer(joined, np.uint64).reshape(-1, DIGEST_BYTES // 8)


def group_digests(rows: DataFrame) -> DataFrame:
    """One row per distinct digest: the largest ``doc_id`` and the number of rows."""
    return rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def build_index(catalogue: DataFrame, buckets: int) -> DataFrame:
    """Perfect hashes over ``catalogue`` (distinct ``digest``, ``keep_id``, ``group_size``), a row per bucket."""
    schema = pa.schema([
        ("bucket", pa.int32()), ("levels", pa.list_(pa.int64())), ("bits", pa.binary()),
        ("digests", pa.binary()), ("winners", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
    ])

    def build(table: pa.Table) -> pa.Table:
        keys = _keys(table["digest"])
        found = PerfectHash.build(keys)
        order = np.argsort(found.slots(keys))
        slots = table.take(pa.array(order))
        return pa.table([
            table["bucket"][:1], [found.levels.tolist()], [np.packbits(found.bits.astype(np.uint8)).tobytes()],
            [keys[order].tobytes()], [slots["keep_id"].to_pylist()], [slots["group_size"].to_pylist()],
        ], schema=schema)

    keyed = catalogue.select(_bucket(F.col("digest"), buckets).alias("bucket"), "digest", "keep_id", "group_size")
    return keyed.groupBy("bucket").applyInArrow(build, INDEX_TYPE)


def match_groups(groups: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """The catalogue behind ``index`` brought up to date with ``groups``, other documents grouped by ``digest``.

    A group whose digest is in the catalogue adds its size there and the winner stays. Any other is returned as it is, with ``known`` false.
    """
    schema = pa.schema([("digest", pa.binary()), ("keep_id", pa.int64()), ("group_size", pa.int64()), ("known", pa.bool_())])

    def match(left: pa.Table, right: pa.Table) -> pa.Table:
        known, slots = np.zeros(len(left), bool), schema.empty_table()
        if len(right):
            row = right.slice(0, 1)
            digests = row["digests"][0].as_py()
            winners, sizes = (row[c].combine_chunks().flatten() for c in ("winners", "sizes"))
            sizes = sizes.to_numpy().copy()
            if len(left):
                levels = row["levels"].combine_chunks().flatten().to_numpy()
                bits = np.unpackbits(np.frombuffer(row["bits"][0].as_py(), np.uint8), count=int(levels.sum()))
                keys, held = _keys(left["digest"]), np.frombuffer(digests, np.uint64).reshape(-1, DIGEST_BYTES // 8)
                at = PerfectHash(levels, bits.astype(np.int64)).slots(keys)
                known = (at >= 0) & (held[at] == keys).all(axis=1)
                sizes[at[known]] += left["group_size"].to_numpy()[known]
            whole = pa.FixedSizeBinaryArray.from_buffers(pa.binary(DIGEST_BYTES), len(sizes), [None, pa.py_buffer(digests)])
            slots = pa.table([whole.cast(pa.binary()), winners, sizes, np.ones(len(sizes), bool)], schema=schema)
        new = left.filter(pa.array(~known)).select(["digest", "keep_id", "group_size"])
        return pa.concat_tables([slots, new.append_column("known", pa.array(np.zeros(len(new), bool))).cast(schema)])

    keyed = groups.select(_bucket(F.col("digest"), buckets).alias("bucket"), "digest", "keep_id", "group_size")
    return keyed.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(match, f"{GROUP_TYPE}, known boolean")


def _digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_digest(F.col(text_col)).alias("digest"))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row with its digest, the document that stays, the number of copies and whether it is the one kept.

    NULL text counts as empty; texts of any length are digested whole.
    Of equal texts the largest id stays; a row without an id stays only if no copy has one. Rows
    that repeat the winning id are all marked kept: they are one document.
    An empty table gives no rows. Other columns are left out.

    The digests and the groups of several rows are stored under the checkpoint folder. Copies are counted before they are
    shuffled, and the last join reads both sides from storage, so Spark can split a text that very many rows share.
    """
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "copies")
    _digests(docs, id_col, text_col).write.parquet(f"{path}/rows")
    rows = spark.read.schema("doc_id bigint, digest binary").parquet(f"{path}/rows")
    n, middle = rows.agg(F.count("*"), F.percentile_approx("doc_id", 0.5)).first()
    newer = F.coalesce(F.col("doc_id") > F.lit(middle), F.lit(False))
    buckets = n // 2 // BUCKET_DIGESTS + 1
    index = build_index(group_digests(rows.filter(newer)), buckets)
    groups = match_groups(group_digests(rows.filter(~newer)), index, buckets)
    groups.filter("group_size > 1").drop("known").write.parquet(f"{path}/groups")
    repeated = spark.read.schema(GROUP_TYPE).parquet(f"{path}/groups")
    alone = F.col("group_size").isNull()
    return rows.join(repeated, "digest", "left").select(
        "doc_id", "digest",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_known(docs: DataFrame, history: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ids of a new delivery that repeat neither ``history`` nor each other.

    ``history`` is a catalogue as ``group_digests`` makes it; it is counted first. New texts are
    grouped among themselves and the largest id of each group is returned.
    """
    buckets = history.count() // BUCKET_DIGESTS + 1
    found = match_groups(group_digests(_digests(docs, id_col, text_col)), build_index(history, buckets), buckets)
    return found.filter("NOT known").select(F.col("keep_id").alias("doc_id"), "digest", "group_size")
