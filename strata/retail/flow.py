"""The whole retail flow as lazy batch DataFrames over one landing export.

``BatchFlow`` wires the layers together -- raw bronze, gates, silver
conforming and merges, gold -- without storing anything, so Catalyst sees
each requested table as one plan (filters and column pruning reach the
Parquet scans).  The stored, incremental version of the same flow is in
``strata.plans``.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from strata.retail import bronze, marts, silver
from strata.retail.feeds import FEEDS, export_source


class BatchFlow:
    """Bronze, silver and gold tables of the retail flow over a landing export folder."""

    def __init__(self, spark: SparkSession, landing_dir: str, as_of: dt.date):
        self.spark = spark
        self.landing_dir = landing_dir
        self.as_of = as_of

    @property
    def as_of_instant(self) -> dt.datetime:
        return dt.datetime.combine(self.as_of, dt.time(), tzinfo=dt.timezone.utc)

    # bronze
    def raw(self, feed: str) -> DataFrame:
        return bronze.raw(self.spark, export_source(self.landing_dir, FEEDS[feed]), FEEDS[feed])

    def flagged(self, feed: str) -> DataFrame:
        return bronze.gate(self.raw(feed), FEEDS[feed])

    def valid(self, feed: str) -> DataFrame:
        return bronze.valid(self.flagged(feed))

    # silver
    @cached_property
    def customers_feed(self) -> DataFrame:
        return silver.customers_change_feed(self.valid("customers_cdc"))

    @cached_property
    def orders_feed(self) -> DataFrame:
        return silver.orders_change_feed(self.valid("orders"))

    @cached_property
    def silver_customers(self) -> DataFrame:
        return silver.silver_customers(self.customers_feed)

    @cached_property
    def silver_orders(self) -> DataFrame:
        return silver.silver_orders(self.orders_feed)

    @cached_property
    def silver_products(self) -> DataFrame:
        return silver.silver_products(self.valid("products"))

    @cached_property
    def silver_order_items_all(self) -> DataFrame:
        return silver.silver_order_items_all(self.valid("order_items"))

    @cached_property
    def silver_order_items(self) -> DataFrame:
        return silver.silver_order_items(self.silver_order_items_all)

    @cached_property
    def silver_clickstream(self) -> DataFrame:
        return silver.silver_clickstream(self.valid("clickstream"))

    @cached_property
    def silver_inventory(self) -> DataFrame:
        return silver.silver_inventory(self.valid("inventory"))

    def rejects(self) -> DataFrame:
        return silver.rejects(self.customers_feed, self.orders_feed, self.valid("order_items"))

    def silver_expectations(self) -> DataFrame:
        return silver.expectations(
            {
                "silver_customers": self.customers_feed,
                "silver_products": self.valid("products"),
                "silver_clickstream": self.silver_clickstream,
                "silver_inventory": self.silver_inventory,
                "silver_orders": self.orders_feed,
                "silver_order_items_all": self.silver_order_items_all,
            },
            self.as_of_instant,
        )

    # gold
    @cached_property
    def current_customers(self) -> DataFrame:
        return silver.current_customers(self.customers_feed)

    @cached_property
    def current_orders(self) -> DataFrame:
        return silver.current_orders(self.orders_feed)

    @cached_property
    def orders_enriched(self) -> DataFrame:
        return marts.orders_enriched(self.silver_order_items, self.current_orders)

    @cached_property
    def latest_inventory(self) -> DataFrame:
        return marts.latest_inventory_snapshot(self.silver_inventory)

    @cached_property
    def current_stock(self) -> DataFrame:
        return marts.current_stock(self.latest_inventory)

    @cached_property
    def product_sales(self) -> DataFrame:
        return marts.product_sales(self.silver_order_items)

    def customer_360(self, *, distinct_orders: bool = False) -> DataFrame:
        return marts.customer_360(
            self.current_customers, self.orders_enriched, self.as_of, distinct_orders=distinct_orders
        )

    @cached_property
    def product_performance(self) -> DataFrame:
        return marts.product_performance(self.silver_products, self.product_sales, self.current_stock)

    @cached_property
    def web_conversions(self) -> DataFrame:
        return marts.web_conversions(self.silver_clickstream)
