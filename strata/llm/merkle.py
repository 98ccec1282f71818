"""A manifest that proves of every row that it belongs to the dataset.

Each row is a leaf: the SHA-256 of its fields.  Per source, runs of ``FANOUT``
neighbouring nodes are hashed into one, level by level, up to the source's own
root; the sources' roots are hashed up in the same way to the root of the
dataset.  A row's proof is what stands beside its path to the root.

The lower levels are built inside aligned blocks of leaves.  The blocks then
work out the upper levels by a butterfly exchange: in every round groups of
``FANOUT`` blocks, one from each neighbouring subtree, tell each other their subtrees'
roots, and each block hashes the common ancestor itself.  After the last
round every block holds the root and the whole upper part of its proofs;
nothing has to be handed down again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from strata.llm.running import number_rows

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 3
#: Levels built inside one block, which thus holds at most FANOUT ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 8

_STEP = StructType([StructField("before", StringType()), StructField("after", StringType())])


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 in hex of the values, each with its byte count before it, NULL as ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(leaves: list[str], height: int) -> list[list[str]]:
    """All levels of a block's tree, from the leaves to one node, and on up to ``height``."""
    levels = [leaves]
    while len(levels[-1]) > 1 or len(levels) <= height:
        below = levels[-1]
        levels.append([_digest("".join(below[i:i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return levels


def _beside(levels: list[list[str]]) -> list[list[tuple[str, str]]]:
    """For every node below the top, the digests before and after it in its run."""
    found = []
    for level in levels[:-1]:
        runs = [level[i:i + FANOUT] for i in range(0, len(level), FANOUT)]
        found.append([("".join(run[:k]), "".join(run[k + 1:])) for run in runs for k in range(len(run))])
    return found


def _exchange(state: DataFrame, tree: str, place: str, count: str, lead: Column, most: int) -> DataFrame:
    """Rounds of exchange between the ``count`` members of each ``tree``, until all know their common root.

    Rows with the same ``place`` know the same; those with ``lead`` speak for them.  In an incomplete last
    subtree each member also answers for members that are missing.
    """
    width = 1
    while width < most:
        subtree = F.expr(f"{place} div {width}")
        members = F.least(F.lit(width), F.col(count) - subtree * width)
        state = state.withColumns({
            "_above": F.expr(f"{place} div {width * FANOUT}"), "_low": F.col(place) % width, "_digit": subtree % FANOUT,
        })
        heard = state.filter(lead & (F.col(count) > width)).select(
            tree, "_above", F.explode(F.sequence("_low", F.lit(width - 1).cast("long"), members)).alias("_low"),
            F.struct("_digit", "node").alias("said"),
        ).groupBy(tree, "_above", "_low").agg(F.sort_array(F.collect_list("said")).alias("said"))  # at most FANOUT

        def told(condition: str) -> Column:
            return F.expr(f"array_join(transform(filter(said, s -> s._digit {condition}), s -> s.node), '')")

        step = F.struct(told("< _digit").alias("before"), told("> _digit").alias("after"))
        state = state.join(heard, [tree, "_above", "_low"], "left").withColumns({
            "node": F.when(F.col("said").isNull(), F.col("node")).otherwise(F.sha2(told(">= 0"), 256)),
            "proof": F.when(F.col("said").isNull(), F.col("proof")).otherwise(F.concat("proof", F.array(step))),
        }).drop("_above", "_low", "_digit", "said").checkpoint()
        width *= FANOUT
    return state


def manifest(
    rows: DataFrame, received: Mapping[str, str] | None = None, fields: Sequence[str] = FIELDS,
    id_col: str = "doc_id", source_col: str = "source", with_proofs: bool = False, block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """Every row's ``doc_id``, ``leaf``, ``subroot`` (of its source), ``root`` and ``proof_sha256``, all in hex.

    ``received`` names columns that hold what a copy of the dataset has in place of some ``fields``.
    ``folded_root`` is the root that follows from the copy's row and the proof; ``verified`` says whether it is the true one.
    ``with_proofs`` adds ``proof``: from the leaf up, the digests before and after the path on each level.

    Leaves stand by id, NULL first, then by digest, so repeated rows are leaves of their own. A NULL source is a source that comes
    before the others. Texts of any length are hashed where they lie. An empty table gives no rows.
    """
    received = received or {}
    leaves = rows.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("part"),
        row_digest([F.col(f) for f in fields]).alias("leaf"),
        row_digest([F.col(received.get(f, f)) for f in fields]).alias("seen"),
    )
    placed = number_rows(leaves, "part", ["doc_id", "leaf", "seen"]).withColumn("block", F.expr(f"place div {FANOUT ** block_levels}"))

    def height(key: tuple) -> int:
        """A block that is not its source's first has full height, even if it has few leaves."""
        return block_levels if key[1].as_py() else 0

    def block_root(key: tuple, block: pa.Table) -> pa.Table:
        top = _levels(block.sort_by("place")["leaf"].to_pylist(), height(key))[-1][0]
        return pa.table({"part": [key[0].as_py()], "block": [key[1].as_py()], "node": [top]})

    roots = placed.select("part", "block", "place", "leaf").groupBy("part", "block").applyInArrow(
        block_root, "part string, block long, node string").checkpoint()
    parts = number_rows(
        roots.groupBy("part").agg(F.count("*").alias("blocks")).withColumn("all", F.lit(0)), "all", ["part"]
    ).withColumnRenamed("place", "part_no")
    size = parts.agg(F.count("*").alias("parts"), F.max("blocks").alias("blocks")).first()
    state = roots.join(parts, "part").withColumns({
        "parts": F.lit(size.parts).cast("long"), "proof": F.array().cast(ArrayType(_STEP)),
    })
    state = _exchange(state, "part", "block", "blocks", F.lit(True), size.blocks or 0).withColumn("subroot", F.col("node"))
    state = _exchange(state, "all", "part_no", "parts", F.col("block") == 0, size.parts)

    def prove(key: tuple, block: pa.Table, known: pa.Table) -> pa.Table:
        block, known = block.sort_by("place"), known.to_pylist()[0]
        leaves = block["leaf"].to_pylist()
        beside = _beside(_levels(leaves, height(key)))
        upper = [(step["before"], step["after"]) for step in known["proof"]]
        digests, folded, proofs = [], [], []
        for i, node in enumerate(block["seen"].to_pylist()):
            path = []
            for level in beside:
                path.append(level[i])
                i //= FANOUT
            path += upper
            digests.append(_digest("".join([text for step in path for text in step])))
            for before, after in path:
                node = _digest(before + node + after)
            folded.append(node)
            if with_proofs:
                proofs.append([{"before": b, "after": a} for b, a in path])
        root, n = known["node"], len(leaves)
        out = {
            "doc_id": block["doc_id"], "leaf": leaves, "subroot": [known["subroot"]] * n, "root": [root] * n,
            "proof_sha256": digests, "folded_root": folded, "verified": [f == root for f in folded],
        }
        step = pa.struct([("before", pa.string()), ("after", pa.string())])
        return pa.table(out | ({"proof": pa.array(proofs, pa.list_(step))} if with_proofs else {}))

    texts = [StructField(name, StringType()) for name in ("leaf", "subroot", "root", "proof_sha256", "folded_root")]
    kind = StructType([leaves.schema["doc_id"], *texts, StructField("verified", BooleanType())])
    if with_proofs:
        kind.add("proof", ArrayType(_STEP))
    known = state.select("part", "block", "node", "subroot", "proof")
    return placed.groupBy("part", "block").cogroup(known.groupBy("part", "block")).applyInArrow(prove, kind)
