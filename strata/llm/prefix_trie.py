"""A trie of conversations: every distinct beginning is one node.

A node's key is a running hash of the turns up to it, so equal beginnings meet
under one key however many conversations share them.  What a node's subtree
adds up to is found by centroid decomposition: a piece of the tree is cut at
the node that halves it, the cut-off part's total is added to every node on the
way from there to the piece's top, and the parts are treated in the same way.
The work thus stays balanced for broad and for very deep trees.  Pieces of more than ``MOST_NODES``
nodes are cut by joins over the whole table, smaller ones each inside a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.running import number_rows

#: Larger pieces are cut over the whole cluster.
MOST_NODES = 100_000
#: Ids are joined into texts of about this many before they are hashed in order.
IDS_AT_ONCE = 10_000
_KEY = ["a", "b"]


def subtree_sums(parents: list[int], *values: list[int]) -> list[list[int]]:
    """For each list of values, every node's sum over its subtree. A parent stands before its children; -1 marks a top."""
    n = len(parents)
    sums = [[0] * n for _ in values]
    home: list[list[int] | None] = [None] * n
    size = [1] * n
    pieces: list[list[int]] = []
    for v, p in enumerate(parents):
        if p < 0:
            home[v] = []
            pieces.append(home[v])
        else:
            home[v] = home[p]
        home[v].append(v)
    while pieces:
        piece = pieces.pop()
        top = piece[0]
        for v in piece:
            size[v] = 1
        for v in reversed(piece):
            if v != top:
                size[parents[v]] += size[v]
        centre = next(v for v in reversed(piece) if 2 * size[v] >= len(piece))
        rest, cut = [], [centre]
        home[centre] = None
        for v in piece:
            if v == centre:
                continue
            if v == top:
                home[v] = rest
            elif parents[v] == centre:
                home[v] = []
                pieces.append(home[v])
            else:
                home[v] = home[parents[v]]
            home[v].append(v)
            if home[v] is not rest:
                cut.append(v)
        if rest:
            pieces.append(rest)
        for own, total in zip(values, sums):
            part = sum([own[v] for v in cut])
            v = centre
            total[v] += part
            while v != top:
                v = parents[v]
                total[v] += part
    return sums


def _roll_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums and parents of whole pieces. Rows come by piece, then depth."""

    def done(rows: pa.Table) -> pa.RecordBatch:
        col = {name: rows[name].to_pylist() for name in rows.column_names}
        at = {key: i for i, key in enumerate(zip(col["piece"], col["a"], col["b"]))}
        parents = [at.get(key, -1) for key in zip(col["piece"], col["a_before"], col["b_before"])]
        leaves, saved = subtree_sums(parents, col["leaves"], col["saved"])
        col["leaves"] = [x + y for x, y in zip(leaves, col["more_leaves"])]
        col["saved"] = [x + y for x, y in zip(saved, col["more_saved"])]
        col["parent_conv"] = [col["conv"][p] if p >= 0 else outer for p, outer in zip(parents, col["parent_conv"])]
        return pa.record_batch([pa.array(col[name], pa.int64()) for name in _ROLLED], _ROLLED)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        last = batch["piece"][-1]
        if held and held[-1]["piece"][-1] != last or batch["piece"][0] != last:
            begin = pa.compute.index(batch["piece"], last).as_py()
            yield done(pa.Table.from_batches([*held, batch.slice(0, begin)]))
            held, batch = [], batch.slice(begin)
        held.append(batch)
    if held:
        yield done(pa.Table.from_batches(held))


_ROLLED = ["a", "b", "conv", "depth", "parent_conv", "n_convs", "n_children", "leaves", "saved"]


def _cut_large(nodes: DataFrame, steps: DataFrame, most: int) -> DataFrame:
    """Cuts pieces of more than ``most`` nodes at their centroids until none is left.

    A node weighs as much as the turns said at or below it, which its conversations tell without a look at its subtree.
    """
    weighed = None
    while True:
        large = nodes.groupBy("piece").agg(F.count("*").alias("n")).filter(F.col("n") > most).select("piece")
        if large.isEmpty():
            return nodes
        if weighed is None:
            lengths = steps.groupBy("conv").agg(F.max("depth").alias("length"))
            weighed = steps.join(large, "piece").join(lengths, "conv").groupBy(*_KEY).agg(
                F.sum(F.col("length") - F.col("depth") + 1).alias("weight"))
            nodes = nodes.join(weighed, _KEY, "left").checkpoint()
            large = large.checkpoint()
        inside = nodes.join(large, "piece")
        whole = inside.groupBy("piece").agg(F.max("weight").alias("whole"))
        centre = inside.join(whole, "piece").filter(2 * F.col("weight") >= F.col("whole")).groupBy("piece").agg(
            F.min(F.struct("weight", (-F.col("depth")).alias("up"), "a", "b", "a_before", "b_before", "conv")).alias("c"))
        above = nodes.select(F.col("a").alias("c_a"), F.col("b").alias("c_b"), F.col("conv").alias("c_parent"))
        centre = centre.select(
            "piece", F.col("c.weight").alias("c_weight"), (-F.col("c.up")).alias("c_depth"), F.col("c.conv").alias("c_conv"),
            F.struct("c.a", "c.b").alias("c"), F.col("c.a_before").alias("c_a"), F.col("c.b_before").alias("c_b"),
        ).join(above, ["c_a", "c_b"], "left").drop("c_a", "c_b").checkpoint()

        # Which child of the centroid leads to a node, if any: the next step of any conversation through the node.
        step = steps.select("conv", F.col("depth").alias("s_depth"), F.struct(F.col("a_before").alias("a"), F.col("b_before").alias("b")).alias("from"),
                            F.col("a").alias("child"))
        here = F.struct("a", "b") == F.col("c")
        cut = nodes.join(centre, "piece", "left").withColumn("s_depth", F.when(F.col("depth") > F.col("c_depth"), F.col("c_depth") + 1)).join(
            step, ["conv", "s_depth"], "left",
        ).withColumn("child", F.when(F.col("from") == F.col("c"), F.col("child"))).checkpoint()
        totals = cut.filter(here | F.col("child").isNotNull()).groupBy("piece").agg(F.sum("leaves").alias("c_leaves"), F.sum("saved").alias("c_saved"))
        way = steps.drop("piece").join(centre.join(totals, "piece").select("piece", F.col("c_conv").alias("conv"), "c_depth", "c_weight", "c_leaves", "c_saved"), "conv").filter(
            F.col("depth") <= F.col("c_depth")).select("piece", *_KEY, "c_weight", "c_leaves", "c_saved")
        below = F.col("child").isNotNull()
        on_way = F.col("c_leaves").isNotNull()

        def more(name: str) -> F.Column:
            return F.col(f"more_{name}") + F.when(on_way & ~F.coalesce(here, F.lit(False)), F.col(f"c_{name}")).otherwise(0)

        single = F.coalesce(here, F.lit(False))
        nodes = cut.drop("c_weight").join(way, ["piece", *_KEY], "left").select(
            *_KEY, "a_before", "b_before", "depth", "conv", "n_convs", "n_children",
            F.when(single, F.col("a")).when(below, F.col("child")).otherwise(F.col("piece")).alias("piece"),
            F.when(single, F.col("c_leaves")).otherwise(F.col("leaves")).alias("leaves"),
            F.when(single, F.col("c_saved")).otherwise(F.col("saved")).alias("saved"),
            more("leaves").alias("more_leaves"), more("saved").alias("more_saved"),
            F.when(single, F.coalesce("c_parent", "parent_conv"))
            .when(below & (F.col("depth") == F.col("s_depth")), F.col("c_conv")).otherwise(F.col("parent_conv")).alias("parent_conv"),
            (F.col("weight") - F.when(on_way & ~single, F.col("c_weight")).otherwise(0)).alias("weight"),
        ).checkpoint()


def _hash_members(ends: DataFrame) -> DataFrame:
    """Per key the SHA-256 of its conversations' ids, in order and joined by commas.

    Sorted ids are joined into long texts where they lie; only these reach the one task that hashes a key.
    """

    def runs(batch: pa.RecordBatch) -> Iterator[tuple[int, int, int, int]]:
        a, b = batch["a"].to_pylist(), batch["b"].to_pylist()
        start = 0
        for i in range(1, len(a) + 1):
            if i == len(a) or a[i] != a[start] or b[i] != b[start]:
                yield a[start], b[start], start, i
                start = i

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, len(whole), IDS_AT_ONCE):
                batch = whole.slice(begin, IDS_AT_ONCE)
                conv = batch["conv"].to_pylist()
                out = [(a, b, conv[i], ",".join(map(str, conv[i:j]))) for a, b, i, j in runs(batch)]
                yield pa.record_batch([pa.array(c) for c in zip(*out)], ["a", "b", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            out, ids = [], batch["ids"].to_pylist()
            for a, b, i, j in runs(batch):
                if (a, b) != key:
                    if key is not None:
                        out.append((*key, state.hexdigest()))
                    key, state = (a, b), sha256()
                else:
                    state.update(b",")
                state.update(",".join(ids[i:j]).encode())
            if out:
                yield pa.record_batch([pa.array(c) for c in zip(*out)], ["a", "b", "ends_sha256"])
        if key is not None:
            yield pa.record_batch([[key[0]], [key[1]], [state.hexdigest()]], ["a", "b", "ends_sha256"])

    packed = ends.repartitionByRange(*_KEY, "conv").sortWithinPartitions(*_KEY, "conv").mapInArrow(
        pack, "a long, b long, first long, ids string")
    return packed.repartition(*_KEY).sortWithinPartitions(*_KEY, "first").mapInArrow(digest, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most_nodes: int = MOST_NODES) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), the empty beginning included.

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the number of turns, ``parent_conv_id`` the ``conv_id`` of the
    beginning without the last turn. ``n_convs`` conversations begin so, ``n_children`` turns follow, and ``n_leaves`` nodes at or below have none. ``saved_tokens`` is
    what storing each turn once saves at and below the node, in bytes of text. ``ends_sha256`` is the hash of the ids of the conversations that end there.

    ``conversations`` (``conv_id``) names all conversations, so that those without turns count too. NULL roles and texts are
    empty; a NULL turn comes first; turns with the same number keep a fixed order; repeated rows are turns of their own. Rows without a conversation are left out.
    Without any conversation there are no rows.
    """
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    rows = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv"), "turn", F.xxhash64(*said).alias("a"), F.xxhash64(*said[::-1], F.lit(1)).alias("b"),
        F.octet_length(said[1]).cast("long").alias("size"),
    )
    steps = number_rows(rows, "conv", ["turn", *_KEY], hashes=_KEY).select(
        "conv", (F.col("place") + 1).alias("depth"), *_KEY, "a_before", "b_before", F.col("a_first").alias("piece"), "size")
    ends = steps.groupBy("conv").agg(F.max_by("a", "depth").alias("a"), F.max_by("b", "depth").alias("b"))
    if conversations is not None:
        every = conversations.select(F.col("conv_id").cast("long").alias("conv")).dropna().distinct()
        ends = ends.join(every, "conv", "full").fillna(0, _KEY)
    ends = ends.checkpoint()
    root = ends.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs")).first()

    nodes = steps.groupBy(*_KEY).agg(
        *[F.first(c).alias(c) for c in ("a_before", "b_before", "depth", "piece", "size")], F.min("conv").alias("conv"), F.count("*").alias("n_convs")
    ).checkpoint()
    followed = nodes.groupBy(F.col("a_before").alias("a"), F.col("b_before").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(followed, _KEY, "left").select(
        *_KEY, "a_before", "b_before", "depth", "conv", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "piece",
        F.col("n_children").isNull().cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
        F.lit(0).cast("long").alias("more_leaves"), F.lit(0).cast("long").alias("more_saved"),
        F.when(F.col("depth") == 1, F.lit(root.conv)).cast("long").alias("parent_conv"),
    )
    whole = _cut_large(nodes, steps, most_nodes).repartition("piece").sortWithinPartitions("piece", "depth").mapInArrow(
        _roll_up, ", ".join(f"{name} long" for name in _ROLLED)).checkpoint()
    top = whole.filter("depth = 1").agg(
        F.count("*").alias("n_children"), F.coalesce(F.sum("leaves"), F.lit(1)).alias("leaves"), F.coalesce(F.sum("saved"), F.lit(0)).alias("saved"),
    ).filter(F.lit(root.n_convs > 0)).select(
        *[F.lit(0).cast("long").alias(k) for k in _KEY], F.lit(root.conv).cast("long").alias("conv"), F.lit(0).cast("long").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv"), F.lit(root.n_convs).cast("long").alias("n_convs"), "n_children", "leaves", "saved")
    return whole.union(top).join(_hash_members(ends), _KEY, "left").select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent_conv").alias("parent_conv_id"), "n_convs", "n_children",
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
