"""Stored tables: damage is never taken for emptiness, and feeds without rows are no failure."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions.money import percent_half_up
from strata.plans import ingestion, queries, transformation
from strata.plans.layout import Layout
from strata.retail import marts, silver
from strata.retail.feeds import FEEDS, export_source
from strata.sources import tables
from strata.sources.tables import PART, materialize, read_stored, read_table, replace_parts

AS_OF = dt.date(2026, 11, 1)


def test_only_a_table_never_written_reads_as_empty(spark, scratch):
    assert read_stored(spark, f"{scratch}/none", "a int").count() == 0
    spark.range(3).write.parquet(f"{scratch}/table")
    with open(f"{scratch}/table/part-99999.parquet", "wb") as file:
        file.write(b"made-up damage")
    with pytest.raises(Exception, match="part-99999"):
        read_stored(spark, f"{scratch}/table", "id bigint").collect()


def test_a_job_killed_between_writing_and_swapping_leaves_the_old_table(spark, scratch, monkeypatch):
    path = f"{scratch}/table"
    swap = tables._point_to

    def killed(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(tables, "_point_to", killed)
    with pytest.raises(KeyboardInterrupt):
        materialize(spark.range(3), path)
    assert read_stored(spark, path, "id bigint").count() == 0  # begun, but never finished
    monkeypatch.setattr(tables, "_point_to", swap)
    materialize(spark.range(5), path)
    monkeypatch.setattr(tables, "_point_to", killed)
    for _ in range(2):
        with pytest.raises(KeyboardInterrupt):
            materialize(spark.range(9), path)
        assert read_table(spark, path).count() == 5
    monkeypatch.setattr(tables, "_point_to", swap)
    assert materialize(read_table(spark, path).filter("id > 1"), path).count() == 3  # may read what it replaces
    assert materialize(spark.range(0), path).count() == 0


def test_parts_are_replaced_together_and_others_stay(spark, scratch):
    path = f"{scratch}/table"
    replace_parts(spark.range(10).withColumn(PART, (F.col("id") % 3).cast("int")), path, [0, 1, 2])
    replace_parts(spark.range(100, 101).withColumn(PART, F.lit(1)), path, [1, 2])
    assert sorted(r.id for r in read_table(spark, path).collect()) == [0, 3, 6, 9, 100]
    assert read_table(spark, path, [2]).count() == 0
    with pytest.raises(Exception, match="not being replaced"):
        replace_parts(spark.range(1).withColumn(PART, F.lit(0)), path, [2])
    assert read_table(spark, path, [0]).count() == 4


def test_damaged_order_lines_stop_the_job(spark, data_dir, scratch):
    landing, layout = f"{data_dir}/sf0.001", Layout(f"{scratch}/lake", buckets=2)
    ingestion.run(spark, {n: export_source(landing, FEEDS[n]) for n in FEEDS}, layout)
    transformation.run(spark, layout, AS_OF)
    before = read_table(spark, layout.table("silver_order_items")).count()
    with open(f"{layout.table('silver_order_items_all')}/_data/_place=0/_part=0/part-99999.parquet", "wb") as file:
        file.write(b"made-up damage")
    with pytest.raises(Exception, match="part-99999"):
        transformation.run(spark, layout, AS_OF)
    assert read_table(spark, layout.table("silver_order_items")).count() == before > 0


def test_feeds_without_rows(spark, data_dir, scratch):
    for feed in FEEDS.values():
        rows = spark.read.parquet(f"{data_dir}/sf0.001/{feed.landing}.parquet")
        rows.filter(F.lit(feed.landing in ("products", "order_lines"))).write.parquet(f"{scratch}/{feed.landing}.parquet")
    assert queries.ingestion_run(spark, scratch).count() == 6
    counts = {r.table_name: r.row_count for r in queries.transformation_run(spark, scratch).collect()}
    assert counts["silver_products"] > 0 and counts["silver_customers"] == counts["gold_web_conversions"] == 0
    assert len(counts) == 11
    for name in ("stream_table_append", "web_conversions_stream"):
        assert getattr(queries, name)(spark, scratch).count() == 0


def test_percentages_are_exact(spark):
    rows = spark.createDataFrame([(5_789_511, 10_000_019), (1, 800), (1, 0), (2, 3)], "a long, b long")
    got = [r[0] for r in rows.select(percent_half_up(F.col("a"), F.col("b"))).collect()]
    assert got == [57.89, 0.13, None, 66.67]


def test_an_event_a_second_over_a_day_late_is_late(spark):
    rows = spark.createDataFrame(
        [("2026-08-01T00:00:00", dt.datetime(2026, 8, 2, 0, 0, 1)), ("2026-08-01T00:00:00", dt.datetime(2026, 8, 2))],
        "event_timestamp string, _landed_at timestamp",
    )
    row = silver.clickstream_lateness(rows).first()
    assert (row.events, row.late_events, row.max_lag_minutes) == (2, 1, 1440)


def test_deletes_pending_need_a_current_version(spark):
    changes = spark.createDataFrame(
        [("d", 5, ("a",)), ("d", 5, ("b",)), ("d", 5, ("c",))], "op string, ts_ms long, before struct<customer_id: string>"
    )
    current = spark.createDataFrame([("a", 4), ("b", 6)], "customer_id string, __START_AT long")
    assert [r.customer_id for r in marts.customer_deletes_pending(changes, current).collect()] == ["a"]


def test_session_funnel_needs_the_steps_in_order(spark):
    at = [dt.datetime(2026, 8, 1, h) for h in range(5)]
    rows = [  # made-up sessions
        ("full", "mobile", "product_view", at[1]), ("full", "mobile", "add_to_cart", at[2]), ("full", "mobile", "purchase", at[3]),
        ("early cart", "mobile", "add_to_cart", at[0]), ("early cart", "mobile", "product_view", at[1]),
        ("early cart", "mobile", "purchase", at[3]),
        ("bought before", None, "purchase", at[0]), ("bought before", None, "product_view", at[1]),
        ("bought before", None, "add_to_cart", at[1]), (None, "mobile", "purchase", at[0]),
    ]
    events = spark.createDataFrame(rows, "session_id string, device_type string, event_type string, event_timestamp timestamp")
    got = {r.device_type: tuple(r)[1:] for r in marts.session_funnel(events).collect()}
    assert got == {"mobile": (2, 2, 1, 1), None: (1, 1, 1, 0)}


def test_tier_changes_skip_unknown_tiers(spark):
    history = spark.createDataFrame(
        [("a", None, 1), ("a", "gold", 2), ("a", None, 3), ("a", "gold", 4), ("a", "silver", 5), ("a", "gold", 7), ("b", "gold", 1)],
        "customer_id string, loyalty_tier string, __START_AT long",
    )
    got = [tuple(r) for r in marts.tier_changes(history).orderBy("start_ts_ms").collect()]
    assert got == [("a", "gold", "silver", 5, 7), ("a", "silver", "gold", 7, None)]
