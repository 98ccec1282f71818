"""Joins on hot keys: right against plain loops, and spread over many tasks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from strata.operators.joins import with_version_at
from strata.retail import marts


@pytest.fixture()
def small_shuffles(spark):
    """Makes Spark treat a few kilobytes as a skewed partition, and never broadcast."""
    wanted = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    }
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def test_one_order_with_a_third_of_all_lines_is_split(spark, small_shuffles):
    order = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("o"), F.col("id").cast("string")))
    lines = spark.range(60_000).select(
        F.col("id").cast("string").alias("order_item_id"), order.alias("order_id"), F.lit("p").alias("product_id"), F.sha2(F.col("id").cast("string"), 256).alias("sku"),
        F.lit(1).alias("quantity"), F.lit(2.0).alias("unit_price")).repartition(16)
    orders = lines.groupBy("order_id").agg(F.max(F.lit("c")).alias("customer_id")).select(
        "*", F.current_timestamp().alias("timestamp"), F.lit("web").alias("sales_channel"), F.lit("ZAR").alias("currency"))
    enriched = marts.orders_enriched(lines, orders)
    rows = enriched.collect()
    assert len(rows) == 60_000 and sum(r.total_zar for r in rows) == 120_000
    assert "skew=true" in enriched._jdf.queryExecution().executedPlan().toString()


def test_the_version_valid_at_each_fact(spark):
    draw = random.Random(5)
    versions = [(k, t, draw.choice(["gold", None])) for k in ("hot", "a", "b") for t in draw.sample(range(0, 1000, 5), 150 if k == "hot" else 4)]
    facts = [(i, draw.choice(["hot", "hot", "a", "b", "unknown", None]), draw.choice([None, *range(-20, 1100, 5)])) for i in range(500)]
    found = with_version_at(
        spark.createDataFrame(facts, "i int, k string, t long"), spark.createDataFrame(versions, "k string, since long, tier string"),
        "k", F.col("t"), "since", ["tier", "since"], width=50)
    assert found.columns == ["i", "k", "t", "tier", "since"]
    got = {r.i: (r.since, r.tier) for r in found.collect()}
    assert len(got) == 500
    for i, k, t in facts:
        valid = [(since, tier) for key, since, tier in versions if key == k and t is not None and since <= t]
        assert got[i] == max(valid, default=(None, None), key=lambda v: v[0])
