"""Named retail queries over a landing export folder.

Each function takes ``(spark, landing_dir)`` -- a folder holding one Parquet
export per feed (``products``, ``order_headers``, ``order_lines``,
``stock_snapshots``, ``web_events``, ``customer_changes``), whose rows carry
``file_name`` and ``landed_at`` -- and returns the table as a lazy DataFrame.
Reports are pinned to ``REPORT_DATE`` so that reruns are reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import changes, quality
from strata.retail import bronze, contracts, feeds, marts, reports, silver
from strata.retail.feeds import FEEDS, export_source
from strata.retail.flow import BatchFlow
from strata.sources.landing import read_landed, landing_audit as audit_sources

# The reporting date the marts are computed for.
REPORT_DATE = dt.date(2026, 11, 1)
# The instant of the point-in-time customer lookup: 2026-09-15T00:00:00Z in epoch milliseconds.
HISTORY_INSTANT_MS = 1789430400000


def _flow(spark: SparkSession, landing_dir: str) -> BatchFlow:
    return BatchFlow(spark, landing_dir, REPORT_DATE)


# --- bronze -----------------------------------------------------------------------------

def landing_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows landed per source feed, with the feed's file format."""
    return audit_sources(
        spark,
        {
            name: (export_source(landing_dir, FEEDS[name]), FEEDS[name].schema, FEEDS[name].format)
            for name in feeds.AUDIT_ORDER
        },
    )


def ingest_cdc_envelope(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customer change events with nested before/after images, plus their landing file."""
    feed = FEEDS["customers_cdc"]
    return read_landed(spark, export_source(landing_dir, feed), feed.schema).select(
        *feed.schema.names, "_source_file"
    )


def ingest_lineage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stock snapshots as landed, with source file, landing time and load time."""
    return _flow(spark, landing_dir).raw("inventory")


def quarantine_flag(spark: SparkSession, landing_dir: str, *, literal: bool = False) -> DataFrame:
    """Order lines with the quarantine flag of the order-item rules."""
    feed = FEEDS["order_items"]
    lines = spark.read.parquet(f"{landing_dir}/{feed.landing}.parquet").select(
        *feed.schema.names, "file_name"
    )
    return quality.flag(lines, feed.rules, literal=literal)


def quarantine_flag_literal(spark: SparkSession, landing_dir: str) -> DataFrame:
    return quarantine_flag(spark, landing_dir, literal=True)


def quarantine_reasons(spark: SparkSession, landing_dir: str) -> DataFrame:
    flow = _flow(spark, landing_dir)
    return bronze.reasons({name: flow.flagged(name) for name in FEEDS})


def expectation_metrics(spark: SparkSession, landing_dir: str) -> DataFrame:
    flow = _flow(spark, landing_dir)
    return bronze.metrics({name: flow.raw(name) for name in FEEDS})


# --- silver ---------------------------------------------------------------------------------

def customers_change_feed(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _flow(spark, landing_dir).customers_feed


def orders_change_feed(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _flow(spark, landing_dir).orders_feed


def scd1_upsert(spark: SparkSession, landing_dir: str) -> DataFrame:
    return silver.orders_current_state(_flow(spark, landing_dir).orders_feed)


def scd2_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    return silver.orders_plain_history(_flow(spark, landing_dir).orders_feed)


def scd2_ignore_nulls(spark: SparkSession, landing_dir: str) -> DataFrame:
    return silver.orders_filled_history(_flow(spark, landing_dir).orders_feed)


def silver_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _flow(spark, landing_dir).silver_customers


def scd2_current(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _flow(spark, landing_dir).current_customers


def customer_history_as_of(spark: SparkSession, landing_dir: str) -> DataFrame:
    history = _flow(spark, landing_dir).silver_customers
    return changes.as_of(history, F.lit(HISTORY_INSTANT_MS)).select(
        "customer_id", "email", "first_name", "last_name", "loyalty_tier", "country",
        "is_active", "__START_AT",
    )


def silver_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _flow(spark, landing_dir).silver_orders


def silver_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _flow(spark, landing_dir).silver_products


def silver_order_items_all(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _flow(spark, landing_dir).silver_order_items_all


def silver_order_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _flow(spark, landing_dir).silver_order_items


def silver_order_items_literal(spark: SparkSession, landing_dir: str) -> DataFrame:
    return silver.silver_order_items(_flow(spark, landing_dir).silver_order_items_all, literal=True)


def silver_order_items_quarantined(spark: SparkSession, landing_dir: str) -> DataFrame:
    return silver.silver_order_items_quarantined(_flow(spark, landing_dir).silver_order_items_all)


def silver_clickstream(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _flow(spark, landing_dir).silver_clickstream


def silver_inventory(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _flow(spark, landing_dir).silver_inventory


def scd_rejects(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _flow(spark, landing_dir).rejects()


def silver_expectations(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _flow(spark, landing_dir).silver_expectations()


def table_contract(spark: SparkSession, landing_dir: str) -> DataFrame:
    flow = _flow(spark, landing_dir)
    return contracts.check(flow.silver_products, flow.silver_order_items)


# --- gold -----------------------------------------------------------------------------------

def currency_to_zar(spark: SparkSession, landing_dir: str) -> DataFrame:
    return marts.currency_rates(_flow(spark, landing_dir).raw("orders"))


def orders_enriched(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _flow(spark, landing_dir).orders_enriched


def customer_order_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    return marts.customer_order_summary(_flow(spark, landing_dir).orders_enriched)


def gold_customer_360(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _flow(spark, landing_dir).customer_360()


def gold_customer_360_distinct(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _flow(spark, landing_dir).customer_360(distinct_orders=True)


def product_sales(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _flow(spark, landing_dir).product_sales


def latest_inventory_snapshot(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _flow(spark, landing_dir).latest_inventory


def current_stock(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _flow(spark, landing_dir).current_stock


def stockout_risk(spark: SparkSession, landing_dir: str) -> DataFrame:
    flow = _flow(spark, landing_dir)
    return marts.stockout_risk(flow.silver_products, flow.current_stock)


def daily_stock_by_product(spark: SparkSession, landing_dir: str) -> DataFrame:
    return marts.daily_stock_by_product(_flow(spark, landing_dir).silver_inventory)


def gold_product_performance(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _flow(spark, landing_dir).product_performance


def gold_web_conversions(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _flow(spark, landing_dir).web_conversions


def top_customers_by_value(spark: SparkSession, landing_dir: str) -> DataFrame:
    return marts.top_customers_by_value(_flow(spark, landing_dir).customer_360())


def top_products_by_revenue(spark: SparkSession, landing_dir: str) -> DataFrame:
    return marts.top_products_by_revenue(_flow(spark, landing_dir).product_performance)


def dim_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    return marts.dim_customers(_flow(spark, landing_dir).current_customers)


def dim_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    return marts.dim_products(_flow(spark, landing_dir).silver_products)


def fact_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    return marts.fact_orders(_flow(spark, landing_dir).orders_enriched)


def fact_inventory(spark: SparkSession, landing_dir: str) -> DataFrame:
    return marts.fact_inventory(_flow(spark, landing_dir).silver_inventory)


def fact_clickstream(spark: SparkSession, landing_dir: str) -> DataFrame:
    return marts.fact_clickstream(_flow(spark, landing_dir).silver_clickstream)


# --- investigation and trend reports --------------------------------------------------------

def orphan_order_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean order lines whose order header never arrived."""
    flow = _flow(spark, landing_dir)
    return marts.orphan_order_lines(flow.silver_order_items, flow.raw("orders"))


def clickstream_lateness(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per event day: valid events, events landed over a day late, and the largest lag."""
    return silver.clickstream_lateness(_flow(spark, landing_dir).valid("clickstream"))


def daily_revenue_by_channel(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per order day and sales channel: orders, lines and revenue in rand."""
    return marts.daily_revenue_by_channel(_flow(spark, landing_dir).orders_enriched)


def customer_deletes_pending(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customers deleted at the source after their current version (deletes are not applied)."""
    flow = _flow(spark, landing_dir)
    return marts.customer_deletes_pending(flow.raw("customers_cdc"), flow.current_customers)


def orders_current_channel_mix(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Share of current orders that each sales channel and currency has."""
    return marts.channel_mix(_flow(spark, landing_dir).current_orders)


def customer_tier_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every change of a customer's loyalty tier, with its start and end."""
    return marts.tier_changes(_flow(spark, landing_dir).silver_customers)


def stock_discrepancies(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Warehouse days on which available stock is not on hand minus reserved."""
    return marts.stock_discrepancies(_flow(spark, landing_dir).silver_inventory)


def session_funnel(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How many web sessions per device go from viewing to filling the cart to buying."""
    return marts.session_funnel(_flow(spark, landing_dir).silver_clickstream)


# --- reports across feeds -------------------------------------------------------------------

def revenue_by_tier_at_purchase(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Revenue by the tier and country that customers had when they ordered."""
    flow = _flow(spark, landing_dir)
    return reports.revenue_by_tier_at_purchase(flow.orders_enriched, flow.silver_customers)


def revenue_by_referrer(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Revenue by the referrer that brought in the session in which the order was placed."""
    flow = _flow(spark, landing_dir)
    return reports.revenue_by_referrer(flow.orders_enriched, flow.silver_clickstream)


def star_schema_integrity(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How many fact rows of each relationship find their partner."""
    return reports.star_schema_integrity({
        query.__name__: query(spark, landing_dir)
        for query in (dim_customers, dim_products, fact_orders, fact_inventory, fact_clickstream)
    })


def feed_health_daily(spark: SparkSession, landing_dir: str) -> DataFrame:
    """What each feed brought on each day, days without a landing included."""
    flow = _flow(spark, landing_dir)
    return reports.feed_health_daily({f.dataset: (flow.flagged(name), f.schema.names) for name, f in FEEDS.items()})
