"""The transformation job: valid bronze rows to silver tables and gold marts.

Silver, incrementally, one checkpointed stream per table:

* ``silver_customers`` and ``silver_orders``: history (SCD2) merges,
* ``silver_products`` and ``silver_order_items_all``: current-state (SCD1) merges,
* ``silver_clickstream`` and ``silver_inventory``: conformed append-only logs.

Merges use ``KeyedMerge``, so late changes take their place in history whatever
the arrival order, and only the keys of new changes are worked out again.  Each
stream counts its table's business rules on the rows it reads anyway.  Rows that
cannot be ordered go to ``scd_rejects``.  Then, in batch and only after all
silver streams finished: the clean and quarantined order-line tables, the
silver rule metrics, the declared table contracts and the three gold marts,
each replaced by overwrite.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.money import percent_half_up
from strata.operators import changes
from strata.plans import ingestion
from strata.plans.layout import Layout, flagged_schema
from strata.retail import contracts, marts, silver
from strata.retail.feeds import CLICKSTREAM, FEEDS
from strata.sources.tables import materialize, read_stored
from strata.streaming.merge import KeyedMerge
from strata.streaming.metrics import measured, metrics_report
from strata.streaming.streams import await_all, read_log_stream, read_stream, start_batches, start_log

SILVER_TABLES = [
    "silver_customers", "silver_orders", "silver_products", "silver_order_items_all",
    "silver_order_items", "silver_order_items_quarantined", "silver_clickstream", "silver_inventory",
]
ORDER_LINE_TABLES = {"silver_order_items", "silver_order_items_quarantined"}
REJECTS = "dataset string, record_key string, _source_file string"
SILVER_METRICS = "silver_expectation_batches"
# The conformed click log: the feed's columns with a typed event time.
SILVER_CLICKSTREAM = T.StructType(
    [T.StructField(f.name, T.TimestampType() if f.name == "event_timestamp" else f.dataType) for f in CLICKSTREAM.fields]
)


def _valid_stream(spark: SparkSession, layout: Layout, name: str) -> DataFrame:
    feed = FEEDS[name]
    flagged = read_stream(spark, layout.flagged(feed), flagged_schema(feed))
    return flagged.filter(~F.col("is_quarantined"))


def _rejected(dataset: str, key: str, seq: str):
    def pick(batch: DataFrame) -> DataFrame:
        return changes.unorderable(batch, [key], [seq]).select(
            F.lit(dataset).alias("dataset"),
            F.col(key).cast("string").alias("record_key"),
            F.col("_source_file"),
        )

    return pick


def _latest_change(keys: list[str], sequence: list[str], tie_break=changes.FILE_ORDER):
    """Compacts the changes of a current-state table to the one that decides each key."""
    return lambda rows: changes.latest_per_key(rows, keys, sequence, rows.columns, tie_break)


def _all_versions(rows: DataFrame) -> DataFrame:
    """Compacts the changes of a history: only repeats are of no use."""
    return changes.without_repeats(rows, [c for c in ("_landed_at", "_source_file", "_ingested_at") if c in rows.columns])


def _merge_sources(spark: SparkSession, layout: Layout):
    """Per merged table: its change rows, key, sequence, merge, and compaction of its log (None: it needs no log)."""
    return {
        "silver_customers": (
            lambda: silver.customers_change_feed(_valid_stream(spark, layout, "customers_cdc")),
            "customer_id", "ts_ms", silver.silver_customers, _all_versions,
        ),
        "silver_orders": (
            lambda: silver.orders_change_feed(_valid_stream(spark, layout, "orders")),
            "order_id", "timestamp", silver.silver_orders, _all_versions,
        ),
        "silver_products": (
            lambda: _valid_stream(spark, layout, "products"),
            "product_id", "_landed_at", silver.silver_products,
            _latest_change(["product_id"], list(changes.FILE_ORDER), ()),
        ),
        "silver_order_items_all": (
            lambda: _valid_stream(spark, layout, "order_items"),
            "order_item_id", "sku", silver.silver_order_items_all, None,  # the table keeps every column of a change
        ),
    }


def _watch(layout: Layout, table: str, as_of: dt.date):
    """Wraps a table's batch handler so that it reports the table's business rules, if it has any."""
    rules = streamed_rules(as_of).get(table)
    return lambda handler: measured(handler, rules, table, layout.table(SILVER_METRICS)) if rules else handler


def merge_handler(spark: SparkSession, layout: Layout, table: str) -> KeyedMerge:
    """What takes a batch of changes into a merged table."""
    _, key, sequence, merge, compact = _merge_sources(spark, layout)[table]
    return KeyedMerge(
        target=layout.table(table), log=layout.log(table) if compact else None, keys=[key], merge=merge, compact=compact,
        buckets=layout.buckets, rejects=layout.table(f"scd_rejects/{table}"), unorderable=_rejected(table, key, sequence),
    )


def merge_streams(spark: SparkSession, layout: Layout, as_of: dt.date, tables=None):
    """Starts the merge streams (all four, or the named subset); returns the running queries."""
    layout.pin_buckets(spark)
    return [
        start_batches(
            changed[0](), _watch(layout, table, as_of)(merge_handler(spark, layout, table)), layout.checkpoint(table), name=table,
        )
        for table, changed in _merge_sources(spark, layout).items() if tables is None or table in tables
    ]


def log_streams(spark: SparkSession, layout: Layout, as_of: dt.date, tables=None):
    """Starts the conformed append-only log streams (both, or the named subset)."""
    conform = {
        "silver_clickstream": ("clickstream", silver.silver_clickstream),
        "silver_inventory": ("inventory", silver.silver_inventory),
    }
    return [
        start_log(
            fn(_valid_stream(spark, layout, feed)), layout.table(table), layout.checkpoint(table),
            name=table, watch=_watch(layout, table, as_of),
        )
        for table, (feed, fn) in conform.items() if tables is None or table in tables
    ]


def rejects_table(spark: SparkSession, layout: Layout) -> DataFrame:
    """Every change row the merges could not order: ``(dataset, record_key, _source_file)``."""
    tables = ("silver_customers", "silver_orders", "silver_order_items_all")
    parts = [read_stored(spark, layout.table(f"scd_rejects/{t}"), REJECTS) for t in tables]
    return reduce(DataFrame.unionByName, parts)


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc)


def streamed_rules(as_of: dt.date) -> dict[str, dict[str, str]]:
    """The business rules that streams count on the rows each table receives."""
    return {name: rules for name, rules in silver.silver_rules(_midnight(as_of)).items() if name != "silver_order_items_all"}


def expectations(spark: SparkSession, layout: Layout, as_of: dt.date) -> DataFrame:
    """Silver rule counts: incoming rows of five tables so far, and the current order lines now."""
    items_all = read_stored(spark, layout.table("silver_order_items_all"), _items_all_schema())
    return metrics_report(spark, layout.table(SILVER_METRICS), streamed_rules(as_of)).unionByName(
        silver.expectations({"silver_order_items_all": items_all}, _midnight(as_of))
    )


def _together(*writes: Callable[[], object]) -> None:
    """Runs independent Spark writes as concurrent jobs from driver threads; re-raises a failure."""
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for done in [pool.submit(w) for w in writes]:
            done.result()


def run(spark: SparkSession, layout: Layout, as_of: dt.date) -> None:
    """One run of the transformation job over whatever bronze holds now.

    Silver streams first; then the clean and quarantined order lines; then,
    as concurrent jobs, the rule report, the table contracts and the marts.
    """
    await_all(merge_streams(spark, layout, as_of) + log_streams(spark, layout, as_of))

    items_all = read_stored(spark, layout.table("silver_order_items_all"), _items_all_schema())
    _together(
        lambda: materialize(silver.silver_order_items(items_all), layout.table("silver_order_items")),
        lambda: materialize(
            silver.silver_order_items_quarantined(items_all), layout.table("silver_order_items_quarantined")
        ),
    )

    tables = stored_silver(spark, layout)
    _together(
        lambda: materialize(expectations(spark, layout, as_of), layout.table("silver_expectations")),
        lambda: materialize(
            contracts.check(tables["silver_products"], tables["silver_order_items"]), layout.table("table_contract")
        ),
        *gold_writes(layout, tables, as_of),
    )


def _items_all_schema() -> T.StructType:
    items = flagged_schema(FEEDS["order_items"])
    return T.StructType([T.StructField(f.name, f.dataType) for f in items.fields])


def silver_schema(spark: SparkSession, name: str) -> T.StructType:
    """The schema of a stored silver table, from the function that builds it."""

    def bronze(feed: str) -> DataFrame:
        return spark.createDataFrame([], flagged_schema(FEEDS[feed]))

    build = {
        "silver_customers": lambda: silver.silver_customers(silver.customers_change_feed(bronze("customers_cdc"))),
        "silver_orders": lambda: silver.silver_orders(silver.orders_change_feed(bronze("orders"))),
        "silver_products": lambda: silver.silver_products(bronze("products")),
        "silver_order_items_all": lambda: silver.silver_order_items_all(bronze("order_items")),
        "silver_order_items": lambda: silver.silver_order_items(bronze("order_items")),
        "silver_order_items_quarantined": lambda: silver.silver_order_items_quarantined(bronze("order_items")),
        "silver_clickstream": lambda: silver.silver_clickstream(bronze("clickstream")),
        "silver_inventory": lambda: silver.silver_inventory(bronze("inventory")),
    }
    return build[name]().schema


def stored_silver(spark: SparkSession, layout: Layout, names=SILVER_TABLES) -> dict[str, DataFrame]:
    """The named stored silver tables, read back whole; one that never received a row is empty."""
    return {name: read_stored(spark, layout.table(name), silver_schema(spark, name)) for name in names}


def customer_mart(tables: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    enriched = marts.orders_enriched(tables["silver_order_items"], changes.current(tables["silver_orders"]))
    return marts.customer_360(changes.current(tables["silver_customers"]), enriched, as_of)


def product_mart(tables: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    stock = marts.current_stock(marts.latest_inventory_snapshot(tables["silver_inventory"]))
    return marts.product_performance(tables["silver_products"], marts.product_sales(tables["silver_order_items"]), stock)


def conversion_mart(tables: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    return marts.web_conversions(tables["silver_clickstream"])


#: Each mart from the stored silver tables and the reporting date.
GOLD = {
    "gold_customer_360": customer_mart,
    "gold_product_performance": product_mart,
    "gold_web_conversions": conversion_mart,
}


def gold_writes(layout: Layout, tables: dict[str, DataFrame], as_of: dt.date) -> list[Callable[[], object]]:
    """The three mart refreshes over stored silver, each replacing its table when called."""
    return [partial(materialize, mart(tables, as_of), layout.table(name)) for name, mart in GOLD.items()]


def refresh(spark: SparkSession, layout: Layout, tables: set[str], as_of: dt.date) -> dict[str, DataFrame]:
    """Brings only the named silver tables up to date with stored bronze and returns them.

    Their rule counts (``expectations``) and the product table's contract report are brought up to date too.
    """
    needed = tables | ({"silver_order_items_all"} if tables & ORDER_LINE_TABLES else set())
    await_all(merge_streams(spark, layout, as_of, needed) + log_streams(spark, layout, as_of, needed))
    items = read_stored(spark, layout.table("silver_order_items_all"), _items_all_schema())
    if "silver_order_items" in tables:
        materialize(silver.silver_order_items(items), layout.table("silver_order_items"))
    if "silver_order_items_quarantined" in tables:
        materialize(silver.silver_order_items_quarantined(items), layout.table("silver_order_items_quarantined"))
    stored = stored_silver(spark, layout, tables)
    if "silver_products" in tables:
        materialize(contracts.check_products(stored["silver_products"]), layout.table("silver_products_contract"))
    return stored


def table_counts(spark: SparkSession, layout: Layout, names) -> DataFrame:
    """``(table_name, row_count)`` of stored tables, as one small union of counts."""
    parts = []
    for name in names:
        df = read_stored(spark, layout.table(name), "_source_file string")  # counting needs no column
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _conversions_handler(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Complete mode: each batch carries the whole, small result table.
        batch.withColumn(
            "conversion_rate_percentage",
            percent_half_up(F.col("successful_purchases"), F.col("total_click_events")),
        ).transform(materialize, path)

    return write


def refresh_web_conversions(spark: SparkSession, sources, layout: Layout, as_of: dt.date) -> DataFrame:
    """Streams new click files through bronze, gate and silver, then updates the conversion mart.

    The mart is a streaming aggregation whose state holds one row per device
    type; each micro-batch rewrites the small complete result.  Late files
    count whenever they land; there is no lateness limit.
    """
    ingestion.run(spark, sources, layout)
    await_all(log_streams(spark, layout, as_of, tables={"silver_clickstream"}))
    events = read_log_stream(spark, layout.table("silver_clickstream"), SILVER_CLICKSTREAM)
    counts = events.groupBy("device_type").agg(
        F.count("event_id").alias("total_click_events"),
        F.count_if(F.col("event_type") == "purchase").alias("successful_purchases"),
    )
    path = layout.table("gold_web_conversions")
    await_all([
        start_batches(
            counts, _conversions_handler(path), layout.checkpoint("gold_web_conversions"),
            output_mode="complete",
        )
    ])
    return read_stored(spark, path, marts.web_conversions(spark.createDataFrame([], SILVER_CLICKSTREAM)).schema)
