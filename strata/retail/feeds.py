"""The six retail feeds: landing names, fixed schemas and bronze quality rules.

Every business column is nullable and nothing is inferred.  CSV files bind
columns by position, so the order of each schema matters.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

from strata.sources.landing import LandingSource, envelope_schema


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, L, D, B = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType()

PRODUCTS = _schema(
    ("product_id", S), ("sku", S), ("name", S), ("category", S), ("weight_kg", D), ("price_usd", D)
)
ORDERS = _schema(
    ("order_id", S), ("customer_id", S), ("timestamp", S), ("sales_channel", S), ("currency", S)
)
ORDER_ITEMS = _schema(
    ("order_item_id", S), ("order_id", S), ("product_id", S), ("sku", S),
    ("quantity", L), ("unit_price", D),
)
INVENTORY = _schema(
    ("snapshot_id", S), ("snapshot_date", S), ("product_id", S), ("sku", S), ("warehouse_id", S),
    ("quantity_on_hand", L), ("quantity_reserved", L), ("quantity_available", L),
)
CLICKSTREAM = _schema(
    ("event_id", S), ("session_id", S), ("customer_id", S), ("event_type", S),
    ("event_timestamp", S), ("product_id", S), ("page_url", S), ("referrer", S),
    ("device_type", S), ("order_id", S),
)
CUSTOMER_ROW = _schema(
    ("customer_id", S), ("email", S), ("first_name", S), ("last_name", S),
    ("registration_date", S), ("loyalty_tier", S), ("country", S), ("is_active", B),
    ("updated_at", S),
)
CUSTOMERS_CDC = envelope_schema(CUSTOMER_ROW)


@dataclass(frozen=True)
class Feed:
    """One source feed and its bronze dataset."""

    source: str          # the source system's feed name
    landing: str         # landing folder, and table name in a consolidated export
    format: str          # landed file format: 'csv' or 'json'
    schema: T.StructType
    rules: dict[str, str] = field(default_factory=dict)
    record_key: str = ""  # column identifying a row when explaining quarantine

    @property
    def dataset(self) -> str:
        return f"bronze_{self.table_suffix}"

    @property
    def table_suffix(self) -> str:
        return {"orders": "orders", "customers_cdc": "customers"}.get(self.source, self.source)


# Bronze structural rules, as SQL predicates that are TRUE for acceptable rows.
FEEDS: dict[str, Feed] = {
    "products": Feed(
        "products", "products", "csv", PRODUCTS,
        {
            "valid_product_id": "product_id IS NOT NULL",
            "valid_sku": "sku IS NOT NULL",
        },
        "product_id",
    ),
    "orders": Feed(
        "orders", "order_headers", "csv", ORDERS,
        {
            "valid_order_id": "order_id IS NOT NULL",
            "valid_customer_ref": "customer_id IS NOT NULL",
        },
        "order_id",
    ),
    "order_items": Feed(
        "order_items", "order_lines", "csv", ORDER_ITEMS,
        {
            "valid_order_item_id": "order_item_id IS NOT NULL",
            "valid_order_ref": "order_id IS NOT NULL",
            "valid_product_ref": "product_id IS NOT NULL",
            "valid_quantity": "quantity IS NULL OR quantity > 0",
        },
        "order_item_id",
    ),
    "inventory": Feed(
        "inventory", "stock_snapshots", "csv", INVENTORY,
        {
            "valid_snapshot_id": "snapshot_id IS NOT NULL",
            "valid_product_ref": "product_id IS NOT NULL",
            "valid_quantity_on_hand": "quantity_on_hand IS NULL OR quantity_on_hand >= 0",
        },
        "snapshot_id",
    ),
    "clickstream": Feed(
        "clickstream", "web_events", "json", CLICKSTREAM,
        {
            "valid_event_id": "event_id IS NOT NULL",
            "valid_event_type": "event_type IS NOT NULL",
            "valid_event_timestamp": "event_timestamp IS NOT NULL",
        },
        "event_id",
    ),
    "customers_cdc": Feed(
        "customers_cdc", "customer_changes", "json", CUSTOMERS_CDC,
        {
            "valid_customer_id": "after.customer_id IS NOT NULL",
            "valid_email": "after.email IS NOT NULL",
            "valid_loyalty_tier": "after.loyalty_tier IS NULL OR after.loyalty_tier IN ('bronze', 'silver', 'gold')",
        },
        "after.customer_id",
    ),
}

# Feed order used by the audit and the jobs.
AUDIT_ORDER = ["products", "orders", "inventory", "order_items", "clickstream", "customers_cdc"]


def export_source(landing_dir: str, feed: Feed, *, max_files_per_trigger: int | None = None) -> LandingSource:
    """A consolidated landing export: ``<landing_dir>/<feed landing>.parquet`` with lineage columns.

    The export may be one Parquet file or a folder of part files; the path is
    written as a glob (``{name}``) so a file stream accepts either.
    """
    return LandingSource(
        path=f"{landing_dir}/{{{feed.landing}.parquet}}",
        format="parquet",
        glob=None,
        carries_lineage=True,
        max_files_per_trigger=max_files_per_trigger,
    )


def staged_source(staged_dir: str, feed: Feed, *, max_files_per_trigger: int | None = None) -> LandingSource:
    """A folder per feed of Parquet landing files that carry lineage columns."""
    return LandingSource(
        path=f"{staged_dir}/{feed.landing}",
        format="parquet",
        carries_lineage=True,
        max_files_per_trigger=max_files_per_trigger,
    )


def folder_source(
    landing_root: str, feed: Feed, *, max_files_per_trigger: int | None = None, multiline: bool = False
) -> LandingSource:
    """Raw landing folders of CSV or JSON-lines files: ``<landing_root>/<feed landing>/``.

    ``multiline`` allows quoted CSV values with line breaks, at the cost of
    reading each file in one task.
    """
    return LandingSource(
        path=f"{landing_root}/{feed.landing}",
        format=feed.format,
        glob=None,
        carries_lineage=False,
        max_files_per_trigger=max_files_per_trigger,
        root=landing_root,
        multiline=multiline,
    )
