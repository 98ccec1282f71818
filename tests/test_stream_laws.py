"""Stream laws: late files count when they land, and restarting a stream adds nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.plans import ingestion, transformation
from strata.plans.layout import Layout
from strata.retail.feeds import FEEDS, export_source, staged_source
from strata.retail.queries import gold_web_conversions
from strata.plans.queries import stream_table_append
from tests.compare import norm


def rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_conversion_mart_kept_up_to_date_over_drops(spark, data_dir, scratch):
    landing = f"{data_dir}/sf0.01"
    events = spark.read.parquet(f"{landing}/web_events.parquet")
    layout = Layout(f"{scratch}/lake", buckets=4)
    source = {"clickstream": staged_source(f"{scratch}/landing", FEEDS["clickstream"])}
    # Drops cut by file hash, so files carrying older events land after newer ones.
    for part in range(3):
        drop = events.filter(F.pmod(F.xxhash64("file_name"), F.lit(3)) == part)
        drop.write.mode("append").parquet(f"{scratch}/landing/web_events")
        mart = transformation.refresh_web_conversions(spark, source, layout, dt.date(2026, 11, 1))
    assert rows(mart) == rows(gold_web_conversions(spark, landing))


def test_restarted_streams_add_no_rows(spark, data_dir, scratch):
    landing = f"{data_dir}/sf0.001"
    layout = Layout(f"{scratch}/lake", buckets=4)
    sources = {"clickstream": export_source(landing, FEEDS["clickstream"])}
    ingestion.run(spark, sources, layout)
    first = ingestion.flagged_table(spark, layout, "clickstream").count()
    ingestion.run(spark, sources, layout)
    assert ingestion.flagged_table(spark, layout, "clickstream").count() == first
    assert first == spark.read.parquet(f"{landing}/web_events.parquet").count()
    flags = {r[0] for r in ingestion.flagged_table(spark, layout, "clickstream").select("is_quarantined").collect()}
    assert flags <= {True, False}


def test_stream_read_back_keeps_a_boolean_flag(spark, data_dir):
    df = stream_table_append(spark, f"{data_dir}/sf0.001")
    assert dict(df.dtypes)["is_quarantined"] == "boolean"
    assert df.filter(F.col("is_quarantined").isNull()).count() == 0
