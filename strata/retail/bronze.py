"""Bronze layer: raw feeds with lineage, and their quality gates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import quality
from strata.retail.feeds import FEEDS, Feed
from strata.sources.landing import LandingSource, read_feed


def raw(spark: SparkSession, source: LandingSource, feed: Feed, *, stream: bool = False) -> DataFrame:
    """Every landed row of ``feed`` unchanged, plus ``_source_file``, ``_landed_at``, ``_ingested_at``."""
    return read_feed(spark, source, feed.schema, stream=stream)


def gate(bronze: DataFrame, feed: Feed) -> DataFrame:
    """The bronze rows with ``is_quarantined`` from the feed's rules (never NULL)."""
    return quality.flag(bronze, feed.rules)


def gate_columns(feed: Feed) -> list[str]:
    """Columns of a published gate table: the feed's columns, file lineage and the flag."""
    return [*feed.schema.names, "_source_file", "_landed_at", quality.FLAG]


def valid(flagged: DataFrame) -> DataFrame:
    return quality.split(flagged)[0]


def quarantined(flagged: DataFrame) -> DataFrame:
    return quality.split(flagged)[1]


def reasons(flagged_by_feed: dict[str, DataFrame]) -> DataFrame:
    """For every quarantined row of every feed, one row per structural rule it breaks."""
    parts = [
        quality.reasons(
            quarantined(df), FEEDS[name].rules, FEEDS[name].dataset, F.col(FEEDS[name].record_key)
        )
        for name, df in flagged_by_feed.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def metrics(bronze_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Pass, fail and unknown counts of every bronze rule on its feed."""
    parts = [quality.measure(df, FEEDS[name].rules, FEEDS[name].dataset) for name, df in bronze_by_feed.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
