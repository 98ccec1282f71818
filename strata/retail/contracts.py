"""Declared contracts of the two silver tables that promise a schema and a primary key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from strata.operators.quality import check_contract

S, L, D = T.StringType(), T.LongType(), T.DoubleType()

# product_id STRING NOT NULL, sku, name, category STRING, weight_kg, price_usd DOUBLE; key product_id
SILVER_PRODUCTS = T.StructType(
    [T.StructField("product_id", S, False)]
    + [T.StructField(n, S) for n in ("sku", "name", "category")]
    + [T.StructField(n, D) for n in ("weight_kg", "price_usd")]
)
# order_item_id STRING NOT NULL, order_id, product_id, sku STRING, quantity BIGINT, unit_price DOUBLE
SILVER_ORDER_ITEMS = T.StructType(
    [T.StructField("order_item_id", S, False)]
    + [T.StructField(n, S) for n in ("order_id", "product_id", "sku")]
    + [T.StructField("quantity", L), T.StructField("unit_price", D)]
)


def check_products(silver_products: DataFrame) -> DataFrame:
    """Violation counts of the product table alone."""
    return check_contract(silver_products, "silver_products", SILVER_PRODUCTS, "product_id")


def check(silver_products: DataFrame, silver_order_items: DataFrame) -> DataFrame:
    """Violation counts (not_null, primary_key, columns) of both declared tables."""
    return check_products(silver_products).unionByName(
        check_contract(silver_order_items, "silver_order_items", SILVER_ORDER_ITEMS, "order_item_id")
    )
