"""Per-batch merges: any cut into micro-batches, and any replay, give the batch result."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from strata.plans import ingestion, transformation
from strata.plans.layout import Layout
from strata.retail.feeds import FEEDS, staged_source
from strata.retail import silver
from strata.retail.flow import BatchFlow
from strata.sources.tables import exists, read_stored
from strata.streaming import merge as merging
from strata.streaming.merge import KeyedMerge
from strata.streaming.streams import await_all
from tests.compare import norm

AS_OF = dt.date(2026, 11, 1)


def land(spark, data_dir, scratch, names, part, parts):
    """Lands one of ``parts`` drops of the feed tables: the landing files hashing to ``part``."""
    for name in names:
        feed = FEEDS[name]
        rows = spark.read.parquet(f"{data_dir}/sf0.01/{feed.landing}.parquet")
        drop = rows.filter(F.pmod(F.xxhash64("file_name"), F.lit(parts)) == part)
        drop.write.mode("append").parquet(f"{scratch}/landing/{feed.landing}")
    return {n: staged_source(f"{scratch}/landing", FEEDS[n]) for n in names}


def as_rows(df, drop=("_ingested_at",)):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(norm(v) for v in r) for r in df.select(*cols).collect()), key=repr)


def test_merges_over_many_batches_equal_one_batch(spark, data_dir, scratch):
    names = ["customers_cdc", "orders", "products", "order_items"]
    # Few buckets, so that later drops touch buckets that already hold rows.
    layout = Layout(f"{scratch}/lake", buckets=3)
    batches = 0
    for part in range(4):
        ingestion.run(spark, land(spark, data_dir, scratch, names, part, 4), layout)
        queries = transformation.merge_streams(spark, layout, AS_OF)
        await_all(queries)
        batches += sum(len(q.recentProgress) for q in queries)
    assert batches >= 16
    flow = BatchFlow(spark, f"{data_dir}/sf0.01", AS_OF)
    for table, expected in [
        ("silver_customers", flow.silver_customers),
        ("silver_orders", flow.silver_orders),
        ("silver_products", flow.silver_products),
        ("silver_order_items_all", flow.silver_order_items_all),
    ]:
        stored = read_stored(spark, layout.table(table), expected.schema)
        assert as_rows(stored) == as_rows(expected), table


def test_replayed_batch_changes_nothing(spark, data_dir, scratch):
    flow = BatchFlow(spark, f"{data_dir}/sf0.001", AS_OF)
    feed = flow.customers_feed
    merge = KeyedMerge(
        target=f"{scratch}/target", log=f"{scratch}/log", keys=["customer_id"],
        merge=silver.silver_customers, compact=transformation._all_versions, buckets=4,
    )
    first, second = feed.randomSplit([0.5, 0.5], seed=7)
    merge(first, 0)
    merge(second, 1)
    once = as_rows(read_stored(spark, f"{scratch}/target", flow.silver_customers.schema))
    merge(second, 1)
    merge(first, 0)
    assert as_rows(read_stored(spark, f"{scratch}/target", flow.silver_customers.schema)) == once
    assert once == as_rows(flow.silver_customers)


def test_order_lines_are_their_own_log(spark, data_dir, scratch):
    flow = BatchFlow(spark, f"{data_dir}/sf0.001", AS_OF)
    layout = Layout(scratch, buckets=4)
    merge = transformation.merge_handler(spark, layout, "silver_order_items_all")
    first, second = flow.valid("order_items").randomSplit([0.5, 0.5], seed=7)
    for k, batch in enumerate([second, first, second]):  # the last one is a replay
        merge(batch, k)
    expected = flow.silver_order_items_all
    assert as_rows(read_stored(spark, layout.table("silver_order_items_all"), expected.schema)) == as_rows(expected)
    assert not exists(spark, layout.log("silver_order_items_all"))


def test_a_small_late_batch_works_out_its_own_keys_only(spark, data_dir, scratch):
    feed = BatchFlow(spark, f"{data_dir}/sf0.001", AS_OF).customers_feed
    seen = []

    def merge(history):
        seen.append({r.customer_id for r in history.select("customer_id").distinct().collect()})
        return silver.silver_customers(history)

    keep = KeyedMerge(
        target=f"{scratch}/target", log=f"{scratch}/log", keys=["customer_id"],
        merge=merge, compact=transformation._all_versions, buckets=16,
    )
    late = [r[0] for r in feed.select("customer_id").dropna().distinct().orderBy("customer_id").limit(2).collect()]
    first = F.col("ts_ms") == feed.groupBy().agg(F.min("ts_ms")).first()[0]
    is_late = F.col("customer_id").isin(late) & (F.pmod("ts_ms", F.lit(2)) == 0) | first
    keep(feed.filter(~F.coalesce(is_late, F.lit(False))), 0)
    files = {f.path for f in spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{scratch}/target/_data").select("path").collect()}
    keep(feed.filter(is_late), 1)
    now = {f.path for f in spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{scratch}/target/_data").select("path").collect()}
    assert len(seen[1]) <= 3 < len(seen[0])
    assert files <= now and len(now - files) <= 3  # buckets of other keys are left alone
    stored = read_stored(spark, f"{scratch}/target", silver.silver_customers(feed).schema)
    assert as_rows(stored) == as_rows(silver.silver_customers(feed))


@pytest.mark.parametrize("buckets", [8, 5])  # as many as the session has shuffle partitions, and another number
@pytest.mark.parametrize("table, feed", [("silver_orders", "orders"), ("silver_order_items_all", "order_items")])
def test_rows_are_shuffled_once_for_each_table_they_are_stored_in(spark, data_dir, scratch, monkeypatch, buckets, table, feed):
    plans, store = [], merging.replace_parts

    def watched(rows, *where, **how):
        plans.append((rows._jdf.queryExecution().executedPlan().toString(), how))
        store(rows, *where, **how)

    monkeypatch.setattr(merging, "replace_parts", watched)
    flow, layout = BatchFlow(spark, f"{data_dir}/sf0.001", AS_OF), Layout(scratch, buckets=buckets)
    rows = flow.orders_feed if feed == "orders" else flow.valid(feed)
    transformation.merge_handler(spark, layout, table)(rows, 0)
    assert len(plans) == (2 if table == "silver_orders" else 1)
    for plan, how in plans:
        assert "REPARTITION_BY" in plan and "ENSURE_REQUIREMENTS" not in plan  # no shuffle but the one by key
        assert how == {"gathered": True}  # and none to write the buckets
    files = [f.parent for f in Path(layout.table(table)).rglob("*.parquet")]
    assert len(files) == len(set(files)) == buckets


def test_the_log_keeps_no_repeats(spark, scratch):
    rows = [("a", 1, "x", f"f{i}", dt.datetime(2026, 8, 1, i)) for i in range(5)] + [("a", 2, None, "f9", dt.datetime(2026, 8, 2))]
    changed = spark.createDataFrame(rows, "k string, seq long, v string, _source_file string, _landed_at timestamp")
    kept = transformation._all_versions(changed).orderBy("seq").collect()
    assert [(r.seq, r.v, r._source_file) for r in kept] == [(1, "x", "f4"), (2, None, "f9")]
