"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``edges`` (``a``, ``b``: bigint).

    Every round points each node's larger neighbours, then its smaller ones, at the smallest node
    nearby, until all edges point straight at their component's smallest node.
    No node's neighbours are ever gathered in one place. Each round is checkpointed.
    """
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u != v").distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("v", "u"))
        lows = both.groupBy(F.col("u").alias("_u")).agg(F.min("v").alias("low"))
        low = F.least("low", "u")
        large = both.join(lows, F.col("u") == F.col("_u")).filter("v > u").select(F.col("v").alias("u"), low.alias("v"))
        lows = large.groupBy(F.col("u").alias("_u")).agg(F.min("v").alias("low"))
        small = large.join(lows, F.col("u") == F.col("_u")).select(
            F.when(F.col("v") == F.col("low"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("low").alias("v")
        )
        links = small.filter("u != v").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct()
            )
        before = now
