"""Applying change rows to keyed tables: current state (SCD type 1) and history (SCD type 2).

Changes are totally ordered per key by

1. the sequence column(s),
2. file order (``_landed_at``, then ``_source_file``),
3. the payload columns in table order, NULL lowest,

so the result never depends on how rows were cut into batches or in which
order batches arrived.  Rows with a NULL key or NULL sequence cannot be
ordered; ``unorderable`` finds them so a caller can send them to a rejects
table.

Picking "the last row" is an aggregation, ``max(struct(order..., payload...))``,
not a ranking window: it combines partially on each partition before the
shuffle, so a key holding a large share of the rows is reduced map-side
instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILE_ORDER = ("_landed_at", "_source_file")
START = "__START_AT"
END = "__END_AT"


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def unorderable(df: DataFrame, keys: Sequence[str], sequence: Sequence[str]) -> DataFrame:
    """Rows whose key or sequence has a NULL: they cannot be placed in order."""
    cond = F.lit(False)
    for name in [*keys, *sequence]:
        cond = cond | _c(name).isNull()
    return df.filter(cond)


def orderable(df: DataFrame, keys: Sequence[str], sequence: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for name in [*keys, *sequence]:
        cond = cond & _c(name).isNotNull()
    return df.filter(cond)


def without_repeats(df: DataFrame, lineage: Sequence[str]) -> DataFrame:
    """Of rows that differ only in ``lineage`` (in order of importance) the last one.

    The rows that go can never decide a merge: one with the same values comes later in file order.
    """
    values = [c for c in df.columns if c not in lineage]
    last = F.max(F.struct(*[_c(c) for c in lineage])).alias("_last")
    found = df.groupBy(*[_c(c) for c in values]).agg(last)
    return found.select(*[F.col(f"_last.`{c}`") if c in lineage else _c(c) for c in df.columns])


def _order_struct(sequence: Sequence[str], tie_break: Sequence[str]) -> Column:
    fields = [_c(c).alias(f"o{i}") for i, c in enumerate([*sequence, *tie_break])]
    return F.struct(*fields)


def _last_known(carried: Sequence[str], before: Sequence[str], columns: Sequence[str]) -> dict[str, tuple[Column, int]]:
    """Per carried column, the greatest order prefix that ends with a value of it, and where that value stands.

    Rows are ordered by ``before``, then ``columns``.  The last row with a value in a
    column is decided by the order up to that column alone, so nothing behind it is shuffled.
    """
    order = list(dict.fromkeys([*before, *columns]))
    found = {}
    for c in carried:
        prefix = order[: order.index(c) + 1]
        fields = F.struct(*[_c(o).alias(f"o{i}") for i, o in enumerate(prefix)])
        found[c] = F.max(F.when(_c(c).isNotNull(), fields)), len(prefix) - 1
    return found


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    sequence: Sequence[str],
    columns: Sequence[str],
    tie_break: Sequence[str] = FILE_ORDER,
) -> DataFrame:
    """SCD type 1: each key's last row, whole (a NULL in it overwrites).

    ``columns`` are the output columns (keys included, in table order).
    Order is ``sequence``, then ``tie_break`` (file order by default), then
    ``columns`` themselves.  Rows with NULL keys or sequence are ignored.
    """
    rows = orderable(df, keys, sequence)
    # Each column is shuffled once, whether it orders the rows, is returned, or both.
    order = [c for c in dict.fromkeys([*sequence, *tie_break, *columns]) if c not in keys]
    last = F.max(F.struct(*[_c(c) for c in order])).alias("_last")
    return rows.groupBy(*[_c(k) for k in keys]).agg(last).select(
        *[_c(c) if c in keys else F.col(f"_last.`{c}`").alias(c) for c in columns]
    )


def _chunk_of(sequence: Column, width: int) -> Column:
    """Sequence range a version falls in: ``floor(seq / width)`` (timestamps in microseconds)."""
    return F.floor(sequence / F.lit(width)).cast("long")


def scd2_history(
    df: DataFrame,
    keys: Sequence[str],
    sequence: str,
    columns: Sequence[str],
    *,
    ignore_null_updates: bool,
    tie_break: Sequence[str] = FILE_ORDER,
    chunk_width: int | None = None,
) -> DataFrame:
    """SCD type 2: one version per distinct (key, sequence) with ``[__START_AT, __END_AT)``.

    A version holds the values of the last row of its (key, sequence) group.
    With ``ignore_null_updates`` a NULL field means "unchanged": walking a
    key's rows in order, a NULL takes the previous row's (filled) value, so a
    late row inherits from the version before it and every later version is
    refilled.  ``__START_AT`` is the sequence value and ``__END_AT`` the key's
    next greater sequence value (NULL for the open version).

    Plan: one aggregation per (key, sequence), which combines partially before
    its shuffle, then windows over the (smaller) version rows.  With
    ``chunk_width`` a key's versions are cut into sequence ranges of that width
    (microseconds for timestamps): the running fill and the next sequence are
    computed per (key, range), and what crosses a range boundary comes from a
    per-range summary of one row per (key, range).  A key holding a large
    share of all versions is then spread over many tasks instead of one.
    """
    rows = orderable(df, keys, [sequence])
    group = [*keys, sequence]
    carried = [c for c in columns if c not in group]
    if ignore_null_updates:
        # Last non-NULL value of each column within the group, in row order.
        known = _last_known(carried, tie_break, [c for c in columns if c not in group])
        versions = rows.groupBy(*[_c(g) for g in group]).agg(
            *[last.alias(f"_g{i}") for i, (last, _) in enumerate(known.values())]
        ).select(
            *[_c(g) for g in group],
            *[F.col(f"_g{i}.o{at}").alias(f"_g{i}") for i, (_, at) in enumerate(known.values())],
        )
    else:
        order = _order_struct([], [*tie_break, *carried])
        last = F.max(
            F.struct(order.alias("o"), F.struct(*[_c(c) for c in carried]).alias("p"))
        ).alias("_last")
        versions = rows.groupBy(*[_c(g) for g in group]).agg(last).select(
            *[_c(g) for g in group],
            *[F.col(f"_last.p.`{c}`").alias(f"_g{i}") for i, c in enumerate(carried)],
        )
    value_cols = [f"_g{i}" for i in range(len(carried))]
    seq = _c(sequence)

    if chunk_width is None:
        w = Window.partitionBy(*[_c(k) for k in keys]).orderBy(seq)
        running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        filled = {
            v: (F.last(F.col(v), ignorenulls=True).over(running) if ignore_null_updates else F.col(v))
            for v in value_cols
        }
        result = versions.select(
            *[_c(g) for g in group],
            *[filled[v].alias(v) for v in value_cols],
            F.lead(seq).over(w).alias(END),
        )
    else:
        numeric = F.unix_micros(seq) if dict(versions.dtypes)[sequence] == "timestamp" else seq
        # Never NULL here; saying so keeps the join below from adding a filter to one of the two
        # uses of these rows, which would stop Spark from shuffling them only once.
        chunked = versions.withColumn("_chunk", F.coalesce(_chunk_of(numeric, chunk_width), F.lit(0)))
        part = [*[_c(k) for k in keys], F.col("_chunk")]
        w = Window.partitionBy(*part).orderBy(seq)
        running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = chunked.select(
            *[_c(g) for g in group],
            "_chunk",
            *[
                (F.last(F.col(v), ignorenulls=True).over(running) if ignore_null_updates else F.col(v)).alias(v)
                for v in value_cols
            ],
            F.lead(seq).over(w).alias("_next_in_chunk"),
        )
        # One row per (key, range), aggregated from ``local``, which is already
        # partitioned by (key, range): its first sequence and, from its last
        # version, the range's last non-NULL value of each column.
        summary_aggs = [F.min(seq).alias("_first")]
        if ignore_null_updates:
            # One aggregate per column, so that unused columns are pruned here as in ``local``.
            summary_aggs += [F.max_by(F.col(v), seq).alias(f"_last{v}") for v in value_cols]
        summary = local.groupBy(*part).agg(*summary_aggs)
        wc = Window.partitionBy(*[_c(k) for k in keys]).orderBy("_chunk")
        before = wc.rowsBetween(Window.unboundedPreceding, -1)
        carry = summary.select(
            *part,
            F.lead("_first").over(wc).alias("_next_chunk"),
            *[
                F.last(F.col(f"_last{v}"), ignorenulls=True).over(before).alias(f"_carry{v}")
                for v in (value_cols if ignore_null_updates else [])
            ],
        )
        joined = local.join(carry, [*keys, "_chunk"], "inner")
        result = joined.select(
            *[_c(g) for g in group],
            *[
                (F.coalesce(F.col(v), F.col(f"_carry{v}")) if ignore_null_updates else F.col(v)).alias(v)
                for v in value_cols
            ],
            F.coalesce(F.col("_next_in_chunk"), F.col("_next_chunk")).alias(END),
        )

    value_of = dict(zip(carried, value_cols))
    out = [_c(c) if c in group else F.col(value_of[c]).alias(c) for c in columns]
    return result.select(*out, seq.alias(START), F.col(END))


def current_version(
    df: DataFrame,
    keys: Sequence[str],
    sequence: str,
    columns: Sequence[str],
    *,
    ignore_null_updates: bool,
    tie_break: Sequence[str] = FILE_ORDER,
) -> DataFrame:
    """The open version of each key of ``scd2_history``, without building the history.

    The open version is the last (key, sequence) group; with
    ``ignore_null_updates`` each column holds its last non-NULL value over all
    of the key's rows.  Either way it is one aggregation per key, combined
    partially before the shuffle, with no window.
    """
    rows = orderable(df, keys, [sequence])
    order = _order_struct([sequence], [*tie_break, *columns])
    carried = [c for c in columns if c not in keys and c != sequence]
    if ignore_null_updates:
        known = _last_known(carried, [sequence, *tie_break], [c for c in columns if c not in keys])
        aggs = [last.alias(f"_g{i}") for i, (last, _) in enumerate(known.values())]
        values = {c: F.col(f"_g{i}.o{at}") for i, (c, (_, at)) in enumerate(known.items())}
    else:
        aggs = [F.max(F.struct(order.alias("o"), F.struct(*[_c(c) for c in carried]).alias("p"))).alias("_last")]
        values = {c: F.col(f"_last.p.`{c}`") for c in carried}
    latest = rows.groupBy(*[_c(k) for k in keys]).agg(F.max(_c(sequence)).alias("_seq"), *aggs)
    out = [
        _c(c) if c in keys else (F.col("_seq").alias(c) if c == sequence else values[c].alias(c))
        for c in columns
    ]
    return latest.select(
        *out, F.col("_seq").alias(START), F.lit(None).cast(latest.schema["_seq"].dataType).alias(END)
    )


def current(history: DataFrame) -> DataFrame:
    """The open version of each key."""
    return history.filter(F.col(END).isNull())


def as_of(history: DataFrame, instant: Column) -> DataFrame:
    """The version of each key valid at ``instant``; keys born later are absent."""
    return history.filter(
        (F.col(START) <= instant) & (F.col(END).isNull() | (F.col(END) > instant))
    )
