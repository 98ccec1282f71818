"""The ingestion job: landing files to raw, flagged, valid and quarantined bronze tables.

For each of the six feeds two checkpointed streams run:

* landing folder -> ``bronze_<feed>`` (raw rows plus lineage, append-only);
* ``bronze_<feed>`` -> ``bronze_<feed>_flagged`` (plus ``is_quarantined``,
  partitioned by the flag).

``bronze_<feed>_valid`` and ``bronze_<feed>_quarantined`` are the two
partitions of the flagged table, so publishing them costs no copy and a
reader of one partition never scans the other.  All feeds' streams of a
stage run concurrently.  Rerunning reads only files that landed since the
previous run; with nothing new it appends nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import quality
from strata.plans.layout import Layout, flagged_schema, raw_schema
from strata.retail import bronze
from strata.retail.feeds import FEEDS
from strata.sources.landing import LandingSource
from strata.sources.tables import is_stored, read_stored
from strata.streaming.streams import await_all, read_stream, start_append

#: The digest column of released rows.
ORIGINAL = "_original"


def land(spark: SparkSession, sources: Mapping[str, LandingSource], layout: Layout) -> None:
    """Appends newly landed files of every feed to its raw bronze table."""
    queries = []
    for name, source in sources.items():
        feed = FEEDS[name]
        df = bronze.raw(spark, source, feed, stream=True)
        queries.append(
            start_append(df, layout.table(feed.dataset), layout.checkpoint(feed.dataset), name=feed.dataset)
        )
    await_all(queries)


def gate(spark: SparkSession, names, layout: Layout) -> None:
    """Flags the raw bronze rows appended since the last run of every feed into its flagged table."""
    queries = []
    for name in names:
        feed = FEEDS[name]
        raw = read_stream(spark, layout.table(feed.dataset), raw_schema(feed))
        flagged = bronze.gate(raw, feed)
        queries.append(
            start_append(
                flagged,
                layout.flagged(feed),
                layout.checkpoint(f"{feed.dataset}_flagged"),
                partition_by=[quality.FLAG],
                name=f"{feed.dataset}_flagged",
            )
        )
    await_all(queries)


def raw_table(spark: SparkSession, layout: Layout, name: str) -> DataFrame:
    feed = FEEDS[name]
    return read_stored(spark, layout.table(feed.dataset), raw_schema(feed))


def flagged_table(spark: SparkSession, layout: Layout, name: str) -> DataFrame:
    feed = FEEDS[name]
    return read_stored(spark, layout.flagged(feed), flagged_schema(feed))


def row_digest(rows: DataFrame) -> Column:
    """Tells stored rows apart by all their values."""
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in rows.columns])), 256))


def released_table(spark: SparkSession, layout: Layout, name: str) -> DataFrame:
    """Repaired rows released from the feed's quarantine, each with the digest of the row it was (``ORIGINAL``)."""
    schema = T.StructType([*flagged_schema(FEEDS[name]), T.StructField(ORIGINAL, T.BinaryType())])
    return read_stored(spark, layout.released(FEEDS[name]), schema)


def valid_table(spark: SparkSession, layout: Layout, name: str) -> DataFrame:
    """The published valid rows, released ones included."""
    rows = bronze.valid(flagged_table(spark, layout, name))
    if not is_stored(spark, layout.released(FEEDS[name])):
        return rows
    return rows.unionByName(released_table(spark, layout, name).drop(ORIGINAL))


def quarantined_table(spark: SparkSession, layout: Layout, name: str) -> DataFrame:
    """The published quarantined rows, without those that were released."""
    rows = bronze.quarantined(flagged_table(spark, layout, name))
    if not is_stored(spark, layout.released(FEEDS[name])):
        return rows
    gone = released_table(spark, layout, name).select(ORIGINAL).distinct()
    return rows.withColumn(ORIGINAL, row_digest(rows)).join(gone, ORIGINAL, "left_anti").drop(ORIGINAL)


def run(spark: SparkSession, sources: Mapping[str, LandingSource], layout: Layout) -> None:
    """One run of the ingestion job: land new files, then flag the new rows."""
    land(spark, sources, layout)
    gate(spark, list(sources), layout)


def expectations(spark: SparkSession, layout: Layout, names) -> DataFrame:
    """Pass, fail and unknown counts of every bronze rule over all rows ingested so far."""
    return reduce(DataFrame.unionByName, [
        quality.measure_flagged(
            valid_table(spark, layout, n), quarantined_table(spark, layout, n), FEEDS[n].rules, FEEDS[n].dataset
        )
        for n in names
    ])


def summary(spark: SparkSession, layout: Layout, names) -> DataFrame:
    """Per bronze dataset: raw rows, valid rows and quarantined rows."""
    counts = ["input_rows", "valid_rows", "quarantined_rows"]
    datasets = [(FEEDS[n].dataset, 0, 0, 0) for n in names]  # a dataset without rows is reported too
    out = spark.createDataFrame(datasets, "dataset string, input_rows int, valid_rows int, quarantined_rows int")
    for name in names:
        feed = FEEDS[name]
        raw_rows = raw_table(spark, layout, name).select(
            F.lit(feed.dataset).alias("dataset"),
            F.lit(1).alias("input_rows"),
            F.lit(0).alias("valid_rows"),
            F.lit(0).alias("quarantined_rows"),
        )
        flagged = flagged_table(spark, layout, name).select(
            F.lit(feed.dataset).alias("dataset"),
            F.lit(0).alias("input_rows"),
            (~F.col(quality.FLAG)).cast("int").alias("valid_rows"),
            F.col(quality.FLAG).cast("int").alias("quarantined_rows"),
        )
        out = out.unionByName(raw_rows).unionByName(flagged)
    return out.groupBy("dataset").agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])


def row_counts(spark: SparkSession, layout: Layout, names) -> dict[str, int]:
    """Raw bronze row count per dataset (one small aggregate per table)."""
    return {FEEDS[n].dataset: raw_table(spark, layout, n).count() for n in names}
