"""Gold marts on small hand-made inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.retail import marts

UTC = dt.timezone.utc
ITEMS = "order_item_id string, order_id string, product_id string, sku string, quantity bigint, unit_price double"
ORDERS = (
    "order_id string, customer_id string, timestamp timestamp, sales_channel string, currency string, "
    "__START_AT timestamp, __END_AT timestamp"
)
CUSTOMERS = "customer_id string, first_name string, last_name string, loyalty_tier string, country string"


def test_customer_360_value_frequency_recency(spark):
    t = dt.datetime(2026, 8, 1, 12, tzinfo=UTC)
    items = spark.createDataFrame([("i1", "o1", "p1", "s", 2, 10.0), ("i2", "o1", "p2", "s", 1, 5.0)], ITEMS)
    orders = spark.createDataFrame([("o1", "c1", t, "web", "USD", t, None)], ORDERS)
    customers = spark.createDataFrame([("c1", "A", "B", "gold", "ZA"), ("c2", "C", "D", None, "US")], CUSTOMERS)
    enriched = marts.orders_enriched(items, orders)
    got = {r.customer_id: r for r in marts.customer_360(customers, enriched, dt.date(2026, 8, 11)).collect()}
    assert got["c1"].lifetime_value_zar == 437.5
    assert got["c1"].order_count == 2
    assert got["c1"].days_since_last_order == 10
    assert (got["c2"].lifetime_value_zar, got["c2"].order_count, got["c2"].last_order_date,
            got["c2"].days_since_last_order) == (None, None, None, None)
    distinct = marts.customer_360(customers, enriched, dt.date(2026, 8, 11), distinct_orders=True)
    assert distinct.filter("customer_id = 'c1'").first().order_count == 1


def test_unknown_currency_counts_as_rand(spark):
    t = dt.datetime(2026, 8, 1, tzinfo=UTC)
    items = spark.createDataFrame([("i1", "o1", "p1", "s", 1, 10.0)], ITEMS)
    for code in ("GBP", "usd", None):
        orders = spark.createDataFrame([("o1", "c1", t, "web", code, t, None)], ORDERS)
        assert marts.orders_enriched(items, orders).first().total_zar == 10.0


def test_stock_from_latest_snapshot_per_warehouse(spark):
    rows = [
        ("s1", dt.date(2026, 8, 1), "p1", "x", "A", 100, 0, 100),
        ("s2", dt.date(2026, 8, 2), "p1", "x", "A", 10, 0, 10),
        ("s3", dt.date(2026, 8, 1), "p1", "x", "B", 15, 0, 15),
        ("s4", None, "p1", "x", "B", 99, 0, 99),
    ]
    inv = spark.createDataFrame(
        rows,
        "snapshot_id string, snapshot_date date, product_id string, sku string, warehouse_id string, "
        "quantity_on_hand bigint, quantity_reserved bigint, quantity_available bigint",
    )
    stock = marts.current_stock(marts.latest_inventory_snapshot(inv))
    products = spark.createDataFrame([("p1",), ("p2",)], "product_id string")
    got = {r.product_id: (r.current_stock, r.stockout_risk) for r in marts.stockout_risk(products, stock).collect()}
    assert got == {"p1": (25, False), "p2": (0, True)}


def test_conversion_rate_rounds_half_away_from_zero(spark):
    events = spark.createDataFrame(
        [("e1", "purchase", "m"), ("e2", "view", "m"), ("e3", "view", "m"), ("e4", "Purchase", None)]
        + [(f"x{i}", "purchase" if i < 1 else "view", "t") for i in range(8)],
        "event_id string, event_type string, device_type string",
    )
    got = {r.device_type: r for r in marts.web_conversions(events).collect()}
    assert (got["m"].total_click_events, got["m"].successful_purchases) == (3, 1)
    assert got["m"].conversion_rate_percentage == 33.33
    assert got[None].conversion_rate_percentage == 0.0
    assert got["t"].conversion_rate_percentage == 12.5


def test_percent_half_up_is_exact(spark):
    df = spark.createDataFrame([(1, 200), (1, 8), (2, 3), (0, 0)], "p bigint, n bigint")
    got = [r[0] for r in df.select(marts.percent_half_up(F.col("p"), F.col("n"))).collect()]
    assert got == [0.5, 12.5, 66.67, None]


def test_top_n_ranks_ties_by_id(spark):
    df = spark.createDataFrame([("b", 5.0), ("a", 5.0), ("c", 9.0), ("d", 1.0)], "customer_id string, v double")
    ranked = marts.top_n(df, 3, [F.col("v").desc(), F.col("customer_id").asc()]).collect()
    assert [(r["rank"], r.customer_id) for r in ranked] == [(1, "c"), (2, "a"), (3, "b")]


def test_product_performance_covers_the_whole_catalog(spark):
    items = spark.createDataFrame(
        [("i1", "o1", "p1", "s", 3, 2.5), ("i2", "never landed", "p1", "s", -1, 2.5), ("i3", "o1", "gone", "s", 1, 9.0),
         ("i4", "o1", "p2", "s", None, 1.0)], ITEMS,
    )
    sales = marts.product_sales(items)
    assert {r.product_id: (r.units_sold, r.revenue_usd) for r in sales.collect()} == {
        "p1": (2, 5.0), "gone": (1, 9.0), "p2": (None, None)
    }
    products = spark.createDataFrame(
        [(p, "s", p.upper(), None) for p in ("p1", "p2", "p3")], "product_id string, sku string, name string, category string"
    )
    stock = spark.createDataFrame([("p1", 25), ("p2", 24), ("gone", 1)], "product_id string, current_stock bigint")
    got = {r.product_id: tuple(r)[4:] for r in marts.product_performance(products, sales, stock).collect()}
    assert got == {"p1": (2, 5.0, 25, False), "p2": (0, 0.0, 24, True), "p3": (0, 0.0, 0, True)}


def snapshots(spark, rows):
    return spark.createDataFrame(
        rows, "snapshot_id string, snapshot_date date, product_id string, sku string, warehouse_id string, "
        "quantity_on_hand bigint, quantity_reserved bigint, quantity_available bigint",
    )


def test_daily_stock_takes_one_count_per_warehouse(spark):
    day, next_day = dt.date(2026, 8, 1), dt.date(2026, 8, 2)
    inv = snapshots(spark, [
        ("s1", day, "p1", "x", "A", 9, 0, 9), ("s2", day, "p1", "x", "A", 5, 0, 5), (None, day, "p1", "x", "A", 70, 0, 70),
        ("s3", day, "p1", "x", None, 4, 0, 4), ("s4", next_day, "p1", "x", "A", None, None, None), ("s5", None, "p1", "x", "A", 8, 0, 8),
    ])
    got = {r.snapshot_date: (r.warehouses, r.total_available) for r in marts.daily_stock_by_product(inv).collect()}
    assert got == {day: (2, 9), next_day: (1, None)}


def test_stock_discrepancies_do_not_cancel_out(spark):
    day = dt.date(2026, 8, 1)
    inv = snapshots(spark, [
        ("s1", day, "p1", "x", "A", 10, 2, 5), ("s1", day, "p1", "x", "A", 10, 2, 5), ("s2", day, "p2", "x", "A", 10, 2, 11),
        ("s3", day, "p3", "x", "A", 10, None, 1), ("s4", day, "p1", "x", "B", 10, 2, 8), ("s5", None, "p1", "x", None, 1, 0, 0),
    ])
    assert {tuple(r) for r in marts.stock_discrepancies(inv).collect()} == {("A", day, 3, 2, 6), (None, None, 1, 1, 1)}


def test_channel_mix_adds_up_to_one(spark):
    t = dt.datetime(2026, 8, 1, tzinfo=UTC)
    kinds = [("web", "USD"), ("web", "USD"), ("web", "usd"), (None, None)]
    orders = spark.createDataFrame([(f"o{i}", "c", t, *kind, t, None) for i, kind in enumerate(kinds)], ORDERS)
    assert {tuple(r) for r in marts.channel_mix(orders).collect()} == {
        ("web", "USD", 2, 0.5), ("web", "usd", 1, 0.25), (None, None, 1, 0.25)
    }


def test_daily_revenue_and_orphans(spark):
    late = dt.datetime(2026, 8, 1, 23, 59, tzinfo=UTC)
    items = spark.createDataFrame(
        [("i1", "o1", "p1", "s", 2, 10.0), ("i2", "o1", "p2", "s", 1, 5.0), ("i3", "o2", "p1", "s", 1, 1.0), ("i4", "o3", "p1", "s", 1, 1.0),
         ("i5", None, "p1", "s", 1, 1.0)], ITEMS,
    )
    orders = spark.createDataFrame(
        [("o1", "c1", late, "web", "ZAR", late, None), ("o2", "c1", late + dt.timedelta(minutes=1), "web", "ZAR", late, None)], ORDERS
    )
    daily = marts.daily_revenue_by_channel(marts.orders_enriched(items, orders)).collect()
    assert {tuple(r) for r in daily} == {(dt.date(2026, 8, 1), "web", 1, 2, 25.0), (dt.date(2026, 8, 2), "web", 1, 1, 1.0)}
    assert {r.order_item_id for r in marts.orphan_order_lines(items, orders).collect()} == {"i4", "i5"}
