"""Silver layer: conformed logs and merged (current-state and history) tables.

Every function takes and returns DataFrames, so the same logic serves the
batch jobs and the per-batch stream mergers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.parse import parse_date, parse_timestamp, utc_date
from strata.operators import changes, quality
from strata.retail.feeds import CUSTOMER_ROW

LINEAGE = ["_source_file", "_landed_at", "_ingested_at"]

# History merges cut each key's versions into one-day sequence ranges, so a key
# with a very long history is spread over many tasks.
DAY_MS = 86_400_000
DAY_US = 86_400_000_000

CUSTOMER_COLUMNS = [*CUSTOMER_ROW.names, "ts_ms"]
ORDER_COLUMNS = ["order_id", "customer_id", "timestamp", "sales_channel", "currency"]
PRODUCT_COLUMNS = ["product_id", "sku", "name", "category", "weight_kg", "price_usd"]
ITEM_COLUMNS = ["order_item_id", "order_id", "product_id", "sku", "quantity", "unit_price"]


# --- conforming -----------------------------------------------------------------------------

def customers_change_feed(valid_customers: DataFrame) -> DataFrame:
    """Valid customer change events flattened to customer fields, with typed dates.

    Events without an ``after`` image (deletes) are dropped; ``before`` is not
    read.  ``op``, ``ts_ms`` and file lineage are kept for ordering the merge.
    """
    fields = []
    for name in CUSTOMER_ROW.names:
        c = F.col(f"after.{name}")
        if name in ("registration_date", "updated_at"):
            c = parse_timestamp(c)
        fields.append(c.alias(name))
    return valid_customers.filter(F.col("after").isNotNull()).select(
        *fields, "op", "ts_ms", "_source_file", "_landed_at"
    )


def orders_change_feed(valid_orders: DataFrame) -> DataFrame:
    """Valid order headers with the order time parsed to a timestamp (junk becomes NULL)."""
    return valid_orders.withColumn("timestamp", parse_timestamp(F.col("timestamp")))


def silver_clickstream(valid_events: DataFrame) -> DataFrame:
    """Append-only event log: typed event time, lineage and flag dropped, nothing merged."""
    return valid_events.withColumn(
        "event_timestamp", parse_timestamp(F.col("event_timestamp"))
    ).drop(*LINEAGE, quality.FLAG)


def silver_inventory(valid_snapshots: DataFrame) -> DataFrame:
    """Append-only snapshot series: typed snapshot date, lineage and flag dropped."""
    return valid_snapshots.withColumn(
        "snapshot_date", parse_date(F.col("snapshot_date"))
    ).drop(*LINEAGE, quality.FLAG)


def clickstream_lateness(valid_events: DataFrame, late_after_minutes: int = 24 * 60) -> DataFrame:
    """Per UTC event day: valid events, those landed more than ``late_after_minutes`` after
    they happened, and the largest lag in whole minutes.

    Events with unparseable times form the NULL day with no lag.  Late events
    are counted where they belong in time, which is why the merges and marts
    never rely on arrival order.
    """
    happened = parse_timestamp(F.col("event_timestamp"))
    lag = F.unix_micros(F.col("_landed_at")) - F.unix_micros(happened)
    return valid_events.select(utc_date(happened).alias("event_date"), lag.alias("lag")).groupBy(
        "event_date"
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("lag") > late_after_minutes * 60_000_000).alias("late_events"),
        F.floor(F.max("lag") / F.lit(60_000_000)).alias("max_lag_minutes"),
    )


# --- merges ---------------------------------------------------------------------------------

def silver_customers(change_feed: DataFrame) -> DataFrame:
    """Customer history (SCD2) by ``ts_ms``, NULL updates meaning unchanged; deletes not applied."""
    return changes.scd2_history(
        change_feed, ["customer_id"], "ts_ms", CUSTOMER_COLUMNS,
        ignore_null_updates=True, chunk_width=DAY_MS,
    )


def current_customers(change_feed: DataFrame) -> DataFrame:
    """The open version of each customer of ``silver_customers``, computed without the history."""
    return changes.current_version(
        change_feed, ["customer_id"], "ts_ms", CUSTOMER_COLUMNS, ignore_null_updates=True
    )


def current_orders(change_feed: DataFrame) -> DataFrame:
    """The open version of each order of ``silver_orders``, computed without the history."""
    return changes.current_version(
        change_feed, ["order_id"], "timestamp", [*ORDER_COLUMNS, *LINEAGE, quality.FLAG],
        ignore_null_updates=True,
    )


def silver_orders(change_feed: DataFrame) -> DataFrame:
    """Order history (SCD2) by order time, NULL updates meaning unchanged, lineage and flag kept."""
    return changes.scd2_history(
        change_feed,
        ["order_id"],
        "timestamp",
        [*ORDER_COLUMNS, *LINEAGE, quality.FLAG],
        ignore_null_updates=True,
        chunk_width=DAY_US,
    )


def orders_current_state(change_feed: DataFrame) -> DataFrame:
    """Current state of each order (SCD1): its last change row, whole."""
    return changes.latest_per_key(change_feed, ["order_id"], ["timestamp"], ORDER_COLUMNS)


def orders_plain_history(change_feed: DataFrame) -> DataFrame:
    """Order history (SCD2) with values as they arrived (no NULL filling)."""
    return changes.scd2_history(
        change_feed, ["order_id"], "timestamp", ORDER_COLUMNS,
        ignore_null_updates=False, chunk_width=DAY_US,
    )


def orders_filled_history(change_feed: DataFrame) -> DataFrame:
    """Order history (SCD2) where NULL fields inherit the previous version's value."""
    return changes.scd2_history(
        change_feed, ["order_id"], "timestamp", ORDER_COLUMNS,
        ignore_null_updates=True, chunk_width=DAY_US,
    )


def silver_products(valid_products: DataFrame) -> DataFrame:
    """Current catalog (SCD1) by product id: the row from the latest file wins, whole."""
    return changes.latest_per_key(
        valid_products, ["product_id"], list(changes.FILE_ORDER), PRODUCT_COLUMNS, tie_break=()
    )


def silver_order_items_all(valid_items: DataFrame) -> DataFrame:
    """Current order lines (SCD1) by item id, sequenced by SKU (code point order).

    The greatest SKU wins whatever the arrival order; equal SKUs go to the
    later file.  Lineage and the (false) flag are kept.
    """
    return changes.latest_per_key(
        valid_items, ["order_item_id"], ["sku"], [*ITEM_COLUMNS, *LINEAGE, quality.FLAG]
    )


def line_total_check(items: DataFrame, *, literal: bool = False) -> Column:
    """TRUE for a clean line.

    With a ``line_total`` column the line must match ``quantity * unit_price``
    within 0.01; without one the amount must be computable (not NULL).
    ``literal`` keeps the historic rule ``ABS(quantity * unit_price) < 0.01``,
    which passes only lines worth nothing.
    """
    amount = F.col("quantity") * F.col("unit_price")
    if literal:
        return F.abs(amount) < F.lit(0.01)
    if "line_total" in items.columns:
        return F.abs(F.col("line_total") - amount) < F.lit(0.01)
    return amount.isNotNull()


def silver_order_items(items_all: DataFrame, *, literal: bool = False) -> DataFrame:
    """Clean current order lines that gold reads; lineage and flag dropped."""
    return items_all.filter(line_total_check(items_all, literal=literal)).select(*ITEM_COLUMNS)


def silver_order_items_quarantined(items_all: DataFrame) -> DataFrame:
    """Current order lines failing the line-total check, lineage kept for investigation."""
    check = line_total_check(items_all)
    return items_all.filter(~F.coalesce(check, F.lit(False))).select(*ITEM_COLUMNS, *LINEAGE)


def rejects(customer_feed: DataFrame, order_feed: DataFrame, valid_items: DataFrame) -> DataFrame:
    """Change rows that reach a merge but cannot be ordered (NULL key or sequence)."""

    def tagged(df: DataFrame, dataset: str, key: str, seq: str) -> DataFrame:
        return changes.unorderable(df, [key], [seq]).select(
            F.lit(dataset).alias("dataset"),
            F.col(key).cast("string").alias("record_key"),
            F.col("_source_file"),
        )

    return (
        tagged(customer_feed, "silver_customers", "customer_id", "ts_ms")
        .unionByName(tagged(order_feed, "silver_orders", "order_id", "timestamp"))
        .unionByName(tagged(valid_items, "silver_order_items_all", "order_item_id", "sku"))
    )


# --- report-only business rules -------------------------------------------------------------

def silver_rules(as_of: dt.datetime) -> dict[str, dict[str, str]]:
    """The silver layer's business rules per dataset (SQL predicates, TRUE = acceptable)."""
    epoch = int(as_of.timestamp())
    return {
        "silver_customers": {
            "valid_loyalty_tier": "loyalty_tier IN ('bronze', 'silver', 'gold')",
            "registration_not_future": f"registration_date <= timestamp_seconds({epoch})",
        },
        "silver_products": {"retail_above_cost": "price_usd > weight_kg"},
        "silver_clickstream": {
            "purchase_has_order": "NOT (event_type = 'purchase' AND order_id IS NULL)",
            "product_event_has_product": (
                "NOT (event_type IN ('product_view', 'add_to_cart') AND product_id IS NULL)"
            ),
        },
        "silver_inventory": {
            "available_matches": "quantity_available = quantity_on_hand - quantity_reserved",
            "reserved_not_exceeding": "quantity_reserved <= quantity_on_hand",
        },
        "silver_orders": {"valid_order": "order_id IS NOT NULL AND customer_id IS NOT NULL"},
        "silver_order_items_all": {"line_total_matches": "quantity * unit_price IS NOT NULL"},
    }


def expectations(measured: dict[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """Pass, fail and unknown counts of the silver rules over the rows each dataset receives."""
    rules = silver_rules(as_of)
    parts = [quality.measure(df, rules[name], name) for name, df in measured.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
