"""Positions and running hashes inside groups of any size.

Rows are put in order over many partitions, so a group may span several of them.
Each partition first reports where its last group stands; from these few
totals follows where every partition has to start.  No group is ever
gathered in one task.

A running hash of the values v0, v1, ... is the sum of v[i] * BASE**i modulo
2**64.  The hash of a group's later part can thus be worked out alone and moved
behind its earlier part.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StructField, StructType

BASE = 0x9E3779B97F4A7C15
_FULL = 1 << 64


class _Group:
    """How far one group has come: its value, its rows, and per hashed column the running and the first value."""

    def __init__(self, columns: int) -> None:
        self.value, self.rows = None, 0
        self.sums, self.firsts = [0] * columns, [0] * columns

    def then(self, rows: int, sums: Sequence[int], firsts: Sequence[int]) -> tuple[int, list[int], list[int]]:
        """The same after ``rows`` more rows of the group."""
        if not self.rows:
            return rows, list(sums), list(firsts)
        scale = pow(BASE, self.rows, _FULL)
        return self.rows + rows, [(a + scale * b) % _FULL for a, b in zip(self.sums, sums)], self.firsts


def _starts(groups: pa.Array, before: _Group) -> np.ndarray:
    """Which rows begin a group (NULL is a group too)."""
    new = np.ones(len(groups), bool)
    same = pc.fill_null(pc.equal(groups[1:], groups[:-1]), False)
    both_null = pc.and_(pc.is_null(groups[1:]), pc.is_null(groups[:-1]))
    new[1:] = ~pc.or_(same, both_null).to_numpy(zero_copy_only=False)
    new[0] = not before.rows or groups[0].as_py() != before.value
    return new


def _advance(groups: pa.Array, values: np.ndarray, group: _Group) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per row its place, and per hashed column the hash before it, the hash with it and the group's first value."""
    n = len(groups)
    new = _starts(groups, group)
    begin = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    place = np.arange(n) - begin
    powers = np.full(n, BASE, np.uint64)
    powers[0] = 1
    terms = values * np.multiply.accumulate(powers)[place]
    after = np.cumsum(terms, axis=1, dtype=np.uint64)
    before = after - terms
    offset = before[:, begin]
    after, before, first = after - offset, before - offset, values[:, begin]
    if not new[0]:
        own = slice(0, int(new.argmax()) if new.any() else n)
        scale, sums = np.uint64(pow(BASE, group.rows, _FULL)), np.array(group.sums, np.uint64)[:, None]
        place[own] += group.rows
        after[:, own] = sums + scale * after[:, own]
        before[:, own] = sums + scale * before[:, own]
        first[:, own] = np.array(group.firsts, np.uint64)[:, None]
    group.value, group.rows = groups[-1].as_py(), int(place[-1]) + 1
    group.sums, group.firsts = after[:, -1].tolist(), first[:, -1].tolist()
    return place, before, after, first


def _signed(values: Sequence[int]) -> list[int]:
    return [v - _FULL if v >= _FULL // 2 else v for v in values]


def number_rows(rows: DataFrame, group: str, order: Sequence[str], hashes: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``place``, each row's position from 0 among those with the same ``group``, in ``order``.

    Every bigint column ``h`` in ``hashes`` (not NULL) becomes the hash of the group's values up to this row; ``h_before``
    is the hash up to the row before (0 for the first row), ``h_first`` the group's first value.
    NULLs come first and form a group of their own. Rows equal in ``order`` get neighbouring places in
    any order, so name enough columns. The sorted rows are checkpointed; one small row per partition goes to the driver.
    """
    placed = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).checkpoint()
    kind, columns = placed.schema[group].dataType, len(hashes)

    def values_of(batch: pa.RecordBatch) -> np.ndarray:
        values = [batch[h].to_numpy(zero_copy_only=False).view(np.uint64) for h in hashes]
        return np.stack(values) if values else np.zeros((0, len(batch)), np.uint64)

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group_now, first, single, arrow = _Group(columns), None, True, None
        for batch in batches:
            if len(batch):
                if arrow is None:
                    first, arrow = batch[group][0].as_py(), batch[group].type
                place, *_ = _advance(batch[group], values_of(batch), group_now)
                single = single and group_now.value == first
        if arrow is not None:
            state = [[TaskContext.get().partitionId()], pa.array([first], arrow), pa.array([group_now.value], arrow), [single],
                     [group_now.rows], pa.array([_signed(group_now.sums)], pa.list_(pa.int64())),
                     pa.array([_signed(group_now.firsts)], pa.list_(pa.int64()))]
            yield pa.record_batch([pa.array(s) if isinstance(s, list) else s for s in state], schema=pa.schema([
                ("part", pa.int32()), ("first", arrow), ("last", arrow), ("single", pa.bool_()), ("rows", pa.int64()),
                ("sums", pa.list_(pa.int64())), ("firsts", pa.list_(pa.int64()))]))

    longs = ArrayType(LongType())
    found = placed.select(group, *hashes).mapInArrow(ends, StructType([
        StructField("part", IntegerType()), StructField("first", kind), StructField("last", kind), StructField("single", BooleanType()),
        StructField("rows", LongType()), StructField("sums", longs), StructField("firsts", longs),
    ])).collect()
    starts, now = {}, _Group(columns)
    for row in sorted(found, key=lambda r: r.part):
        if not now.rows or now.value != row["first"]:
            now = _Group(columns)
        starts[row.part] = now
        after = _Group(columns)
        before = now if row.single else _Group(columns)
        after.rows, after.sums, after.firsts = before.then(row["rows"], [v % _FULL for v in row.sums], [v % _FULL for v in row.firsts])
        after.value = row["last"]
        now = after
    shared = rows.sparkSession.sparkContext.broadcast(starts)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = shared.value.get(TaskContext.get().partitionId())
        group_now = _Group(columns)
        if start is not None:
            vars(group_now).update(vars(start))
        for batch in batches:
            if len(batch):
                place, before, after, first = _advance(batch[group], values_of(batch), group_now)
                out = {name: batch[name] for name in batch.schema.names}
                out["place"] = pa.array(place)
                for k, h in enumerate(hashes):
                    out |= {h: pa.array(after[k].view(np.int64)), f"{h}_before": pa.array(before[k].view(np.int64)),
                            f"{h}_first": pa.array(np.ascontiguousarray(first[k]).view(np.int64))}
                yield pa.record_batch(list(out.values()), list(out))

    added = ["place", *[f"{h}{end}" for h in hashes for end in ("_before", "_first")]]
    return placed.mapInArrow(number, StructType([*placed.schema, *[StructField(name, LongType()) for name in added]]))
