"""Silver conforming and the order-line check."""

from __future__ import annotations

import datetime as dt

from strata.retail import silver

ITEMS = (
    "order_item_id string, order_id string, product_id string, sku string, quantity bigint, "
    "unit_price double, _source_file string, _landed_at timestamp, _ingested_at timestamp, "
    "is_quarantined boolean"
)
T0 = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)


def items(spark, rows, with_total=False):
    schema = ITEMS + (", line_total double" if with_total else "")
    return spark.createDataFrame([(*r[:6], "f", T0, T0, False, *r[6:]) for r in rows], schema)


def ids(df):
    return sorted(r.order_item_id for r in df.collect())


def test_line_check_without_a_line_total(spark):
    df = items(spark, [("a", "o", "p", "s", 2, 50.0), ("b", "o", "p", "s", None, 5.0), ("c", "o", "p", "s", 3, 0.0)])
    assert ids(silver.silver_order_items(df)) == ["a", "c"]
    assert ids(silver.silver_order_items_quarantined(df)) == ["b"]
    # The historic rule passes only lines worth nothing; a NULL amount reaches neither table.
    assert ids(silver.silver_order_items(df, literal=True)) == ["c"]


def test_line_check_with_a_line_total(spark):
    df = items(spark, [("a", "o", "p", "s", 2, 50.0, 100.0), ("b", "o", "p", "s", 2, 50.0, 101.0)], with_total=True)
    assert ids(silver.silver_order_items(df)) == ["a"]
    assert ids(silver.silver_order_items_quarantined(df)) == ["b"]


def test_conformed_logs_keep_values_and_drop_lineage(spark):
    events = spark.createDataFrame(
        [("e1", "Mobile ", "Purchase", "2026-08-01 10:00:00", "f", T0, T0, False)],
        "event_id string, device_type string, event_type string, event_timestamp string, "
        "_source_file string, _landed_at timestamp, _ingested_at timestamp, is_quarantined boolean",
    )
    row = silver.silver_clickstream(events).first()
    assert row.asDict() == {
        "event_id": "e1", "device_type": "Mobile ", "event_type": "Purchase",
        "event_timestamp": dt.datetime(2026, 8, 1, 10),
    }
