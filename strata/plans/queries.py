"""Named queries that run the stored, incremental flow.

Each takes ``(spark, landing_dir)`` for a landing export folder (see
``strata.retail.queries``), runs its streams to completion in a fresh folder
under the session's checkpoint root, and returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import quality
from strata.plans import ingestion, transformation
from strata.plans.layout import Layout, flagged_schema
from strata.plans.replay import replay_quarantined_tiers
from strata.retail import bronze
from strata.retail.contracts import SILVER_PRODUCTS
from strata.retail.feeds import FEEDS, export_source
from strata.retail.flow import BatchFlow
from strata.retail.queries import REPORT_DATE
from strata.session import new_run_dir
from strata.sources.landing import read_landed
from strata.sources.tables import materialize, read_stored
from strata.streaming.streams import await_all, read_stream, start_append


def run_layout(spark: SparkSession, label: str) -> Layout:
    """A fresh deployment folder whose merge buckets match the session's shuffle partitions."""
    setting = spark.conf.get("spark.sql.shuffle.partitions", "64")
    buckets = int(setting) if setting.isdigit() else 64
    return Layout(new_run_dir(spark, label), buckets=buckets)


def export_sources(landing_dir: str, names=None, max_files_per_trigger: int | None = None):
    """Landing sources of the named feeds (all six by default) in a landing export folder."""
    return {
        n: export_source(landing_dir, FEEDS[n], max_files_per_trigger=max_files_per_trigger)
        for n in (names or FEEDS)
    }


def _bronze(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    layout = run_layout(spark, FEEDS[name].dataset)
    ingestion.land(spark, export_sources(landing_dir, [name]), layout)
    return ingestion.raw_table(spark, layout, name)


def bronze_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Raw products, appended incrementally with lineage."""
    return _bronze(spark, landing_dir, "products")


def bronze_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _bronze(spark, landing_dir, "orders")


def bronze_order_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _bronze(spark, landing_dir, "order_items")


def bronze_inventory(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _bronze(spark, landing_dir, "inventory")


def bronze_clickstream(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _bronze(spark, landing_dir, "clickstream")


def bronze_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _bronze(spark, landing_dir, "customers_cdc")


def _gate(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Runs the ingestion job for one feed and returns its flagged table as published."""
    layout = run_layout(spark, f"gate_{name}")
    ingestion.run(spark, export_sources(landing_dir, [name]), layout)
    return ingestion.flagged_table(spark, layout, name).select(*bronze.gate_columns(FEEDS[name]))


def gate_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Products flagged by their structural rules, stored partitioned by the flag."""
    return _gate(spark, landing_dir, "products")


def gate_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _gate(spark, landing_dir, "orders")


def gate_order_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _gate(spark, landing_dir, "order_items")


def gate_inventory(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _gate(spark, landing_dir, "inventory")


def gate_clickstream(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _gate(spark, landing_dir, "clickstream")


def gate_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _gate(spark, landing_dir, "customers_cdc")


def quarantine_split(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The published valid and quarantined order-item tables, each row tagged with its route."""
    layout = run_layout(spark, "quarantine_split")
    ingestion.run(spark, export_sources(landing_dir, ["order_items"]), layout)
    columns = [*FEEDS["order_items"].schema.names, "_source_file", quality.FLAG]
    ok = ingestion.valid_table(spark, layout, "order_items").select(*columns)
    bad = ingestion.quarantined_table(spark, layout, "order_items").select(*columns)
    return ok.withColumn("route", F.lit("valid")).unionByName(bad.withColumn("route", F.lit("quarantined")))


def ingest_incremental(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Click events read one landed file per micro-batch into an append-only table."""
    feed = FEEDS["clickstream"]
    layout = run_layout(spark, "ingest_incremental")
    source = export_source(landing_dir, feed, max_files_per_trigger=1)
    stream = read_landed(spark, source, feed.schema, stream=True).drop("_landed_at")
    await_all([start_append(stream, layout.table("clickstream"), layout.checkpoint("clickstream"))])
    return read_stored(spark, layout.table("clickstream"), stream.schema)


def stream_table_append(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Flagged click events appended to a flag-partitioned table, then streamed back out."""
    layout = run_layout(spark, "stream_table_append")
    ingestion.land(spark, export_sources(landing_dir, ["clickstream"]), layout)
    ingestion.gate(spark, ["clickstream"], layout)
    feed = FEEDS["clickstream"]
    back = read_stream(spark, layout.flagged(feed), flagged_schema(feed)).select(
        "event_id", "event_type", "event_timestamp", "device_type", "_source_file", quality.FLAG
    )
    await_all([start_append(back, layout.table("read_back"), layout.checkpoint("read_back"))])
    return read_stored(spark, layout.table("read_back"), back.schema)


def materialize_snapshot(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The web conversion mart stored twice in a row; the second refresh replaces the first."""
    path = run_layout(spark, "materialize_snapshot").table("gold_web_conversions")
    for _ in range(2):
        stored = materialize(BatchFlow(spark, landing_dir, REPORT_DATE).web_conversions, path)
    return stored


def scd1_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Products merged batch by batch (latest file wins) into the stored current-state table."""
    layout = run_layout(spark, "scd1_stream")
    ingestion.land(spark, export_sources(landing_dir, ["products"]), layout)
    ingestion.gate(spark, ["products"], layout)
    await_all(transformation.merge_streams(spark, layout, REPORT_DATE, {"silver_products"}))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in SILVER_PRODUCTS.fields])
    return read_stored(spark, layout.table("silver_products"), schema)


def scd2_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customer change events merged batch by batch into the stored history."""
    layout = run_layout(spark, "scd2_stream")
    ingestion.land(spark, export_sources(landing_dir, ["customers_cdc"]), layout)
    ingestion.gate(spark, ["customers_cdc"], layout)
    await_all(transformation.merge_streams(spark, layout, REPORT_DATE, {"silver_customers"}))
    return transformation.stored_silver(spark, layout, ["silver_customers"])["silver_customers"]


def web_conversions_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Click events flow through bronze, gate and silver as streams; the mart is a streaming aggregate."""
    layout = run_layout(spark, "web_conversions_stream")
    return transformation.refresh_web_conversions(
        spark, export_sources(landing_dir, ["clickstream"]), layout, REPORT_DATE
    )


def ingestion_run(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The whole ingestion job over all six feeds; per dataset input, valid and quarantined rows."""
    layout = run_layout(spark, "ingestion_run")
    ingestion.run(spark, export_sources(landing_dir), layout)
    return ingestion.summary(spark, layout, list(FEEDS))


def transformation_run(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ingestion, then the whole transformation job; row counts of every silver and gold table."""
    layout = run_layout(spark, "transformation_run")
    ingestion.run(spark, export_sources(landing_dir), layout)
    transformation.run(spark, layout, REPORT_DATE)
    return transformation.table_counts(
        spark, layout, [*transformation.SILVER_TABLES, *transformation.GOLD]
    )


def quarantine_replay(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The stored customer history after events with a badly written loyalty tier were repaired and released."""
    layout, _ = _stored(spark, landing_dir, ["customers_cdc"], {"silver_customers"}, "quarantine_replay")
    replay_quarantined_tiers(spark, layout)
    return transformation.stored_silver(spark, layout, ["silver_customers"])["silver_customers"]


# --- stored silver and gold tables ----------------------------------------------------------

def _stored(spark: SparkSession, landing_dir: str, feeds: list[str], tables: set[str], label: str):
    """Ingests the named feeds and brings the named silver tables up to date; their layout and contents."""
    layout = run_layout(spark, label)
    ingestion.run(spark, export_sources(landing_dir, feeds), layout)
    return layout, transformation.refresh(spark, layout, tables, REPORT_DATE)


def _silver(spark: SparkSession, landing_dir: str, feed: str, table: str) -> DataFrame:
    return _stored(spark, landing_dir, [feed], {table}, table)[1][table]


def silver_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The stored customer history, merged from the valid change events."""
    return _silver(spark, landing_dir, "customers_cdc", "silver_customers")


def silver_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The stored order history, merged from the valid order headers."""
    return _silver(spark, landing_dir, "orders", "silver_orders")


def silver_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The stored product table: the latest file wins."""
    return _silver(spark, landing_dir, "products", "silver_products")


def silver_order_items_all(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The stored table of all current order lines."""
    return _silver(spark, landing_dir, "order_items", "silver_order_items_all")


def silver_order_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The stored table of current order lines that pass the line-total check."""
    return _silver(spark, landing_dir, "order_items", "silver_order_items")


def silver_clickstream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The stored, append-only log of conformed web events."""
    return _silver(spark, landing_dir, "clickstream", "silver_clickstream")


def silver_inventory(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The stored, append-only series of conformed stock snapshots."""
    return _silver(spark, landing_dir, "inventory", "silver_inventory")


def scd_rejects(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The stored rejects of the merges: change rows without a sequence value."""
    tables = {"silver_customers", "silver_orders", "silver_order_items_all"}
    layout, _ = _stored(spark, landing_dir, ["customers_cdc", "orders", "order_items"], tables, "scd_rejects")
    return transformation.rejects_table(spark, layout)


def _gold(spark: SparkSession, landing_dir: str, feeds: list[str], tables: set[str], name: str) -> DataFrame:
    layout, stored = _stored(spark, landing_dir, feeds, tables, name)
    return materialize(transformation.GOLD[name](stored, REPORT_DATE), layout.table(name))


def gold_customer_360(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The stored customer mart, built from stored silver tables."""
    tables = {"silver_customers", "silver_orders", "silver_order_items"}
    return _gold(spark, landing_dir, ["customers_cdc", "orders", "order_items"], tables, "gold_customer_360")


def gold_product_performance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The stored product mart, built from stored silver tables."""
    tables = {"silver_products", "silver_order_items", "silver_inventory"}
    return _gold(spark, landing_dir, ["products", "order_items", "inventory"], tables, "gold_product_performance")


def gold_web_conversions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The stored web conversion mart, built from the stored event log."""
    return _gold(spark, landing_dir, ["clickstream"], {"silver_clickstream"}, "gold_web_conversions")
