"""Joins that hold when one key has a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def reshuffled(df: DataFrame, key: str) -> DataFrame:
    """``df`` as the compact side of a join on the text column ``key``, such that Spark can split hot keys.

    Adaptive execution spreads a hot key over many tasks only if both sides come straight from a shuffle.  A
    side that was just aggregated by the key does not: Spark joins it where it lies.  The key is therefore handed on as a new expression, so
    that Spark shuffles this side once more.
    """
    return df.withColumn(key, F.concat(F.col(key), F.lit("")))


def with_version_at(
    facts: DataFrame, versions: DataFrame, key: str, at: Column, start: str, columns: Sequence[str], width: int,
) -> DataFrame:
    """Each row of ``facts`` with ``columns`` from its key's version that was valid at ``at``.

    A version is valid from ``start`` until the key's next one. Rows with a NULL key or time, or before the key's first version, get NULLs.
    ``at`` and ``start`` are whole numbers of the same unit.

    Facts and versions of a key are put in one order and cut into ranges of ``width``. Each range finds its last version by itself; what
    crosses a range's edge comes from one summary row per range. So a key with very many facts and
    versions is spread over many tasks, and no fact ever meets all versions of its key.
    """
    dated = facts.withColumn("_at", at.cast("long"))
    known = F.col(key).isNotNull() & F.col("_at").isNotNull()
    nothing = F.lit(None).cast(versions.select(F.struct(*columns)).schema[0].dataType)
    lines = dated.filter(known).select(key, "_at", F.struct(*facts.columns).alias("_fact"), nothing.alias("_version"))
    both = lines.unionByName(versions.select(
        key, F.col(start).cast("long").alias("_at"), F.lit(None).cast(lines.schema["_fact"].dataType).alias("_fact"),
        F.struct(*columns).alias("_version"),
    )).withColumn("_range", F.floor(F.col("_at") / width))

    inside = Window.partitionBy(key, "_range").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.max_by("_version", F.when(F.col("_version").isNotNull(), F.col("_at")))
    carried = both.groupBy(key, "_range").agg(newest.alias("_newest")).select(
        key, "_range", F.last("_newest", ignorenulls=True).over(earlier).alias("_carried"))
    found = both.withColumn("_version", F.last("_version", ignorenulls=True).over(inside)).filter("_fact IS NOT NULL").join(
        carried, [key, "_range"]
    ).select("_fact.*", F.coalesce("_version", "_carried").alias("_version"))
    return found.unionByName(dated.filter(~known).select(*facts.columns, nothing.alias("_version"))).select(
        *facts.columns, *[F.col(f"_version.{c}").alias(c) for c in columns])
