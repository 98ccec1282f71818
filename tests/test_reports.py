"""Reports across feeds, on rows made up for these cases."""

from __future__ import annotations

import datetime as dt

from strata.retail import reports

DAY = [dt.datetime(2026, 8, d, 12, tzinfo=dt.timezone.utc) for d in range(1, 6)]


def enriched(spark):
    rows = [("o1", "c1", DAY[1], 10.0), ("o1", "c1", DAY[1], 5.0), ("o2", "c1", DAY[3], 1.0), ("o3", None, DAY[3], 2.0), ("o4", "c1", None, 4.0)]
    return spark.createDataFrame(rows, "order_id string, customer_id string, timestamp timestamp, total_zar double")


def test_revenue_goes_to_the_tier_at_purchase(spark):
    ms = [int(d.timestamp() * 1000) for d in DAY]
    history = spark.createDataFrame(
        [("c1", "silver", "za", ms[1], ms[2]), ("c1", "gold", "ZA", ms[2], None)],
        "customer_id string, loyalty_tier string, country string, __START_AT long, __END_AT long")
    got = {(r.loyalty_tier, r.country): (r.customers, r.orders, r.revenue_zar)
           for r in reports.revenue_by_tier_at_purchase(enriched(spark), history).collect()}
    assert got == {("silver", "za"): (1, 1, 15.0), ("gold", "ZA"): (1, 1, 1.0), (None, None): (1, 2, 6.0)}


def test_revenue_goes_to_the_first_referrer_of_the_first_purchase(spark):
    events = [
        ("s1", "o1", "purchase", DAY[1], None), ("s1", None, "page_view", DAY[0], "search"), ("s1", None, "page_view", DAY[1], "email"),
        ("s2", "o1", "purchase", DAY[2], "social"), ("s2", "o2", "Purchase", DAY[2], "social"), (None, "o3", "purchase", DAY[0], "social"),
        ("s3", "o3", "purchase", DAY[3], None), ("s1", "o4", "purchase", DAY[3], None), ("s1", "o4", "purchase", DAY[3], None),
    ]
    table = spark.createDataFrame(events, "session_id string, order_id string, event_type string, event_timestamp timestamp, referrer string")
    got = {r.referrer: (r.orders, r.revenue_zar) for r in reports.revenue_by_referrer(enriched(spark), table).collect()}
    assert got == {"search": (2, 19.0), None: (2, 3.0)}


def test_integrity_counts_add_up_and_empty_tables_are_reported(spark):
    facts = spark.createDataFrame(
        [("a", "p", "o"), ("a", "P", "o"), ("b", None, "x"), ("b", "q", "x"), (None, "q", None)], "customer_id string, product_id string, order_id string")
    twice = spark.createDataFrame([("a", "p"), ("a", "p")], "customer_id string, product_id string")
    tables = {"fact_orders": facts, "fact_clickstream": facts, "fact_inventory": facts.limit(0), "dim_customers": twice, "dim_products": twice}
    got = {(r.fact_table, r.fact_column): tuple(r)[3:] for r in reports.star_schema_integrity(tables).collect()}
    assert got == {
        ("fact_orders", "customer_id"): (5, 1, 2, 2, 1), ("fact_orders", "product_id"): (5, 1, 1, 3, 2), ("fact_inventory", "product_id"): (0,) * 5,
        ("fact_clickstream", "customer_id"): (5, 1, 2, 2, 1), ("fact_clickstream", "product_id"): (5, 1, 1, 3, 2),
        ("fact_clickstream", "order_id"): (5, 1, 4, 0, 0),
    }


def test_feed_health_shows_days_without_a_landing(spark):
    kind = "k string, v string, _source_file string, _landed_at timestamp, is_quarantined boolean"
    one = spark.createDataFrame([("a", None, "f1", DAY[0], False), ("a", None, "f2", DAY[2], False), (None, "a", "f2", DAY[2], True)], kind)
    none = one.limit(0)
    got = {(r.dataset, r.landing_day.day): tuple(r)[2:] for r in reports.feed_health_daily({"one": (one, ["k", "v"]), "none": (none, ["k", "v"])}).collect()}
    assert got == {("one", 1): (1, 1, 0, 0), ("one", 2): (0, 0, 0, 0), ("one", 3): (1, 2, 1, 1)} | {("none", d): (0, 0, 0, 0) for d in (1, 2, 3)}
