"""Gold layer: customer, product and web marts, and star-schema views.

Aggregations run before joins (each side is reduced to one row per key
first), so joins see at most one row per key on the small side.  No join is
forced to broadcast; Spark picks a broadcast only when a side's measured size
is under its threshold, and adaptive execution re-plans from runtime sizes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.money import percent_half_up, rate_lookup
from strata.functions.parse import utc_date
from strata.operators import changes
from strata.operators.joins import reshuffled
from strata.operators.ranking import top_n

# Fixed exchange rates into South African rand; any other code (and NULL) is 1.0.
EXCHANGE_RATES_TO_ZAR = {"ZAR": 1.0, "USD": 17.50, "EUR": 19.20, "AUD": 11.80}
DEFAULT_RATE = 1.0
STOCKOUT_THRESHOLD = 25


def exchange_rate(currency_col, rates=None, default: float = DEFAULT_RATE):
    return rate_lookup(currency_col, rates or EXCHANGE_RATES_TO_ZAR, default)


def currency_rates(orders: DataFrame) -> DataFrame:
    """Each distinct currency code (NULL included) with its rate into rand."""
    return orders.select("currency").distinct().select(
        "currency", exchange_rate(F.col("currency")).alias("exchange_rate")
    )


def orders_enriched(clean_items: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Clean lines inner-joined to their order's open version, with rate and rand value.

    ``current_orders`` holds the open version of each order.  ``unit_price`` is
    treated as being in the order's currency.
    """
    orders = reshuffled(
        current_orders.select("order_id", "customer_id", "timestamp", "sales_channel", "currency"), "order_id"
    )
    rate = exchange_rate(F.col("currency"))
    return clean_items.join(orders, "order_id", "inner").select(
        "order_item_id", "order_id", "product_id", "sku", "quantity", "unit_price",
        "customer_id", "timestamp", "sales_channel", "currency",
        rate.alias("exchange_rate"),
        (F.col("quantity") * F.col("unit_price") * rate).alias("total_zar"),
    )


def orphan_order_lines(clean_items: DataFrame, landed_orders: DataFrame) -> DataFrame:
    """Clean lines whose order has no landed header at all, not even a quarantined one."""
    return clean_items.join(landed_orders.select("order_id"), "order_id", "left_anti").select(
        "order_item_id", "order_id", "product_id", "sku", "quantity", "unit_price"
    )


def customer_deletes_pending(customer_changes: DataFrame, current_customers: DataFrame) -> DataFrame:
    """Customers whose latest delete event is newer than their current version.

    Deletes are never applied to the customer history, so this lists the
    customers still shown as current that the source system has deleted.
    """
    deletes = customer_changes.filter(
        (F.col("op") == "d") & F.col("before.customer_id").isNotNull() & F.col("ts_ms").isNotNull()
    ).groupBy(F.col("before.customer_id").alias("customer_id")).agg(
        F.max("ts_ms").alias("last_delete_ms")
    )
    current = current_customers.select(
        "customer_id", F.col(changes.START).alias("current_version_start_ms")
    )
    return deletes.join(current, "customer_id").filter("last_delete_ms > current_version_start_ms")


def daily_revenue_by_channel(enriched: DataFrame) -> DataFrame:
    """Per UTC order day and sales channel: distinct orders, lines and rand revenue."""
    return enriched.groupBy(
        utc_date(F.col("timestamp")).alias("order_date"), F.col("sales_channel")
    ).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_zar").alias("revenue_zar"),
    )


def customer_order_summary(enriched: DataFrame, *, distinct_orders: bool = False) -> DataFrame:
    """Per customer: rand spend, order lines (or distinct orders) and latest order time."""
    count = F.count_distinct("order_id") if distinct_orders else F.count("order_id")
    return enriched.groupBy("customer_id").agg(
        F.sum("total_zar").alias("lifetime_value_zar"),
        count.alias("order_count"),
        F.max("timestamp").alias("last_order_date"),
    )


def customer_360(
    current_customers: DataFrame,
    enriched: DataFrame,
    as_of: dt.date,
    *,
    distinct_orders: bool = False,
) -> DataFrame:
    """Lifetime value, frequency and recency per current customer (inactive ones too).

    Customers without lines keep NULL measures; lines of unknown customers
    are ignored.  Recency is days from the UTC date of the last order to
    ``as_of`` (negative when the order is later).
    """
    summary = customer_order_summary(enriched, distinct_orders=distinct_orders)
    return current_customers.select(
        "customer_id", "first_name", "last_name", "loyalty_tier", "country"
    ).join(summary, "customer_id", "left").select(
        "customer_id", "first_name", "last_name", "loyalty_tier", "country",
        "lifetime_value_zar", "order_count", "last_order_date",
        F.datediff(F.lit(as_of), utc_date(F.col("last_order_date"))).alias("days_since_last_order"),
    )


def product_sales(clean_items: DataFrame) -> DataFrame:
    """Per product: units and US-dollar revenue over all clean lines (orphans included)."""
    return clean_items.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue_usd"),
    )


INVENTORY_COLUMNS = [
    "snapshot_id", "snapshot_date", "product_id", "sku", "warehouse_id",
    "quantity_on_hand", "quantity_reserved", "quantity_available",
]


def latest_inventory_snapshot(inventory: DataFrame) -> DataFrame:
    """Per (product, warehouse): the snapshot with the greatest date (NULL lowest).

    Ties go to the greatest ``snapshot_id``, then the greatest remaining
    columns.  Computed as a max over an ordering struct, which combines
    partially before the shuffle.
    """
    keys = ["product_id", "warehouse_id"]
    order = ["snapshot_date", "snapshot_id", "sku", "quantity_on_hand", "quantity_reserved", "quantity_available"]
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("best")
    return inventory.groupBy(*keys).agg(best).select(
        *[F.col(c) if c in keys else F.col(f"best.{c}").alias(c) for c in INVENTORY_COLUMNS]
    )


def current_stock(latest: DataFrame) -> DataFrame:
    """Per product: available units summed over each warehouse's latest snapshot."""
    return latest.groupBy("product_id").agg(F.sum("quantity_available").alias("current_stock"))


def stockout_risk(products: DataFrame, stock: DataFrame, threshold: int = STOCKOUT_THRESHOLD) -> DataFrame:
    """Catalog products with their stock (0 when unknown) and ``stock < threshold``."""
    units = F.coalesce(F.col("current_stock"), F.lit(0)).cast("bigint")
    return products.select("product_id").join(stock, "product_id", "left").select(
        "product_id", units.alias("current_stock"), (units < threshold).alias("stockout_risk")
    )


def product_performance(
    products: DataFrame, sales: DataFrame, stock: DataFrame, threshold: int = STOCKOUT_THRESHOLD
) -> DataFrame:
    """Units, dollar revenue, current stock and stockout alert for every catalog product."""
    units = F.coalesce(F.col("current_stock"), F.lit(0)).cast("bigint")
    return (
        products.select("product_id", "sku", "name", "category")
        .join(sales, "product_id", "left")
        .join(stock, "product_id", "left")
        .select(
            "product_id", "sku", "name", "category",
            F.coalesce(F.col("units_sold"), F.lit(0)).cast("bigint").alias("units_sold"),
            F.coalesce(F.col("revenue_usd"), F.lit(0.0)).alias("revenue_usd"),
            units.alias("current_stock"),
            (units < threshold).alias("stockout_risk"),
        )
    )


def web_conversions(clickstream: DataFrame) -> DataFrame:
    """Events, purchases and conversion rate per device type (NULL its own group)."""
    return clickstream.groupBy("device_type").agg(
        F.count("event_id").alias("total_click_events"),
        F.count_if(F.col("event_type") == "purchase").alias("successful_purchases"),
    ).withColumn(
        "conversion_rate_percentage",
        percent_half_up(F.col("successful_purchases"), F.col("total_click_events")),
    )


def daily_stock_by_product(inventory: DataFrame) -> DataFrame:
    """Available units per product per snapshot day, over the warehouses that counted it.

    Per (product, warehouse, day) the snapshot with the greatest id counts.
    """
    order = ["snapshot_id", "sku", "quantity_on_hand", "quantity_reserved", "quantity_available"]
    per_wh = inventory.filter(F.col("snapshot_date").isNotNull()).groupBy(
        "product_id", "warehouse_id", "snapshot_date"
    ).agg(F.max(F.struct(*[F.col(c) for c in order])).alias("best"))
    return per_wh.groupBy("product_id", "snapshot_date").agg(
        F.count(F.lit(1)).alias("warehouses"),
        F.sum("best.quantity_available").alias("total_available"),
    )


def top_customers_by_value(c360: DataFrame, n: int = 10) -> DataFrame:
    ranked = top_n(
        c360.filter(F.col("lifetime_value_zar").isNotNull()),
        n,
        [F.col("lifetime_value_zar").desc(), F.col("customer_id").asc()],
    )
    return ranked.select("rank", "customer_id", "lifetime_value_zar", "order_count")


def top_products_by_revenue(performance: DataFrame, n: int = 10) -> DataFrame:
    ranked = top_n(performance, n, [F.col("revenue_usd").desc(), F.col("product_id").asc()])
    return ranked.select("rank", "product_id", "sku", "name", "revenue_usd", "units_sold")


# --- star schema ----------------------------------------------------------------------------

def dim_customers(current_customers: DataFrame) -> DataFrame:
    return current_customers.select(
        "customer_id", "email", "first_name", "last_name", "loyalty_tier", "country"
    )


def dim_products(products: DataFrame) -> DataFrame:
    return products.select("product_id", "sku", "name", "category", "weight_kg", "price_usd")


def fact_orders(enriched: DataFrame) -> DataFrame:
    return enriched.select(
        "order_item_id", "order_id", "customer_id", "product_id", "timestamp",
        "quantity", "unit_price", "currency", "total_zar",
    )


def fact_inventory(inventory: DataFrame) -> DataFrame:
    return inventory.select(
        "snapshot_id", "snapshot_date", "product_id", "warehouse_id",
        F.col("quantity_on_hand").alias("qty_on_hand"),
        F.col("quantity_reserved").alias("qty_reserved"),
        F.col("quantity_available").alias("qty_avail"),
    )


def fact_clickstream(clickstream: DataFrame) -> DataFrame:
    return clickstream.select(
        "event_id", "session_id", "customer_id", "event_type", "event_timestamp",
        "product_id", "order_id", "device_type", "referrer",
    )


# --- current state and behaviour reports ----------------------------------------------------

def channel_mix(current_orders: DataFrame) -> DataFrame:
    """Current orders per sales channel and currency, and their share of all current orders."""
    counted = current_orders.groupBy("sales_channel", "currency").agg(F.count(F.lit(1)).alias("orders"))
    total = counted.agg(F.sum("orders").alias("_total"))  # one row
    return counted.join(F.broadcast(total)).select("*", (F.col("orders") / F.col("_total")).alias("share")).drop("_total")


def tier_changes(customer_history: DataFrame) -> DataFrame:
    """Every change of a customer's known loyalty tier, with its start and the start of the next one."""
    versions = Window.partitionBy("customer_id").orderBy(changes.START)
    known = customer_history.filter("loyalty_tier IS NOT NULL").select(
        "customer_id", F.lag("loyalty_tier").over(versions).alias("from_tier"), F.col("loyalty_tier").alias("to_tier"),
        F.col(changes.START).alias("start_ts_ms"),
    )
    next_start = F.lead("start_ts_ms").over(Window.partitionBy("customer_id").orderBy("start_ts_ms"))
    return known.filter("from_tier != to_tier").withColumn("end_ts_ms", next_start)


def stock_discrepancies(inventory: DataFrame) -> DataFrame:
    """Per warehouse and day with a discrepancy: snapshots, discrepant ones, and the units they are off.

    Repeated snapshots count once; one with a missing quantity cannot be judged and is not discrepant.
    """
    off = F.abs(F.col("quantity_available") - (F.col("quantity_on_hand") - F.col("quantity_reserved")))
    return inventory.distinct().groupBy("warehouse_id", "snapshot_date").agg(
        F.count(F.lit(1)).alias("snapshots"), F.count_if(off > 0).alias("discrepant_snapshots"), F.sum(off).alias("units_off"),
    ).filter("discrepant_snapshots > 0")


def session_funnel(events: DataFrame) -> DataFrame:
    """Per device type: sessions, and those that viewed a product, then filled the cart, then bought."""
    session = ["session_id", "device_type"]
    at = F.col("event_timestamp")
    viewed = F.min(F.when(F.col("event_type") == "product_view", at)).over(Window.partitionBy(*session))
    steps = (
        events.filter("session_id IS NOT NULL AND event_timestamp IS NOT NULL")
        .select(*session, "event_type", "event_timestamp", viewed.alias("viewed"))
        .groupBy(*session).agg(
            F.first("viewed").alias("viewed"),
            F.min(F.when((F.col("event_type") == "add_to_cart") & (at >= F.col("viewed")), at)).alias("filled"),
            F.max(F.when(F.col("event_type") == "purchase", at)).alias("bought"),
        )
    )
    return steps.groupBy("device_type").agg(
        F.count(F.lit(1)).alias("sessions"), F.count("viewed").alias("viewed"), F.count("filled").alias("added_to_cart"),
        F.count_if(F.col("bought") >= F.col("filled")).alias("purchased"),
    )
