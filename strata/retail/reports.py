"""Reports across feeds: attribution of revenue, integrity of the star schema, and the health of the feeds."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators import changes, quality
from strata.operators.joins import reshuffled, with_version_at
from strata.retail.silver import DAY_MS

#: Relationships of the star schema: fact table, its column, and the table that must know the value.
RELATIONSHIPS = [
    ("fact_orders", "customer_id", "dim_customers"),
    ("fact_orders", "product_id", "dim_products"),
    ("fact_inventory", "product_id", "dim_products"),
    ("fact_clickstream", "customer_id", "dim_customers"),
    ("fact_clickstream", "product_id", "dim_products"),
    ("fact_clickstream", "order_id", "fact_orders"),
]


def revenue_by_tier_at_purchase(enriched: DataFrame, customer_history: DataFrame) -> DataFrame:
    """Customers, orders and rand revenue per loyalty tier and country as they were when the order was placed.

    Lines whose customer had no version then count under NULL.
    """
    # An order has one customer and time, so its lines are added up before the history is searched.
    orders = enriched.groupBy("order_id", "customer_id", "timestamp").agg(F.sum("total_zar").alias("total_zar"))
    at = F.floor(F.unix_micros("timestamp") / 1000)
    dated = with_version_at(orders, customer_history, "customer_id", at, changes.START, ["loyalty_tier", "country"], DAY_MS)
    return dated.groupBy("loyalty_tier", "country").agg(
        F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("orders"), F.sum("total_zar").alias("revenue_zar"))


def revenue_by_referrer(enriched: DataFrame, events: DataFrame) -> DataFrame:
    """Orders and rand revenue per referrer of the web session in which the order was placed.

    An order belongs to the session of its earliest purchase event, a session to its earliest referrer. Orders without either count under NULL.
    """
    timed = events.filter("session_id IS NOT NULL AND event_timestamp IS NOT NULL")
    placed = timed.filter("event_type = 'purchase' AND order_id IS NOT NULL").groupBy("order_id").agg(
        F.min(F.struct("event_timestamp", "session_id")).alias("first")).select("order_id", "first.session_id")
    brought = timed.filter("referrer IS NOT NULL").groupBy("session_id").agg(
        F.min(F.struct("event_timestamp", "referrer")).alias("first")).select("session_id", "first.referrer")
    orders = enriched.groupBy("order_id").agg(F.sum("total_zar").alias("total_zar"))
    return orders.join(placed, "order_id", "left").join(reshuffled(brought, "session_id"), "session_id", "left").groupBy("referrer").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_zar").alias("revenue_zar"))


def star_schema_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per relationship of the star schema, the fact rows without a value, with a known and with an unknown one.

    Fact rows are counted per value first, so a value in very many rows is looked up once.
    """
    n = F.col("n")
    checks = []
    for fact, column, target in RELATIONSHIPS:
        known = tables[target].select(F.col(column).alias("value")).dropna().distinct().withColumn("known", F.lit(True))
        values = tables[fact].groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n")).join(known, "value", "left")
        kind = F.when(F.col("value").isNull(), "null").when(F.col("known"), "matched").otherwise("orphan")

        def rows(name: str) -> F.Column:
            return F.coalesce(F.sum(F.when(F.col("kind") == name, n)), F.lit(0))

        checks.append(values.select("n", kind.alias("kind")).agg(
            F.coalesce(F.sum(n), F.lit(0)).alias("fact_rows"), rows("null").alias("null_rows"), rows("matched").alias("matched_rows"),
            rows("orphan").alias("orphan_rows"), F.count_if(F.col("kind") == "orphan").alias("orphan_keys"),
        ).select(F.lit(fact).alias("fact_table"), F.lit(column).alias("fact_column"), F.lit(target).alias("target_table"), "*"))
    return reduce(DataFrame.unionByName, checks)


def feed_health_daily(flagged: Mapping[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Per feed and UTC landing day: files, rows, quarantined rows, and repeats of rows that landed before.

    ``flagged`` maps a dataset to its flagged rows and their business columns. Every feed gets every day
    from the first to the last landing of any feed.
    """
    day = F.to_date(F.to_utc_timestamp("_landed_at", F.current_timezone()))
    daily = []
    for dataset, (rows, columns) in flagged.items():
        counts = rows.groupBy(day.alias("landing_day")).agg(
            F.count_distinct("_source_file").alias("files"), F.count(F.lit(1)).alias("input_rows"),
            F.count_if(quality.FLAG).alias("quarantined_rows"), F.lit(0).cast("long").alias("first_rows"))
        # Long rows are told apart by a digest, which is all that has to be shuffled.
        same = F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
        firsts = rows.groupBy(same.alias("row")).agg(F.min("_landed_at").alias("_landed_at")).groupBy(day.alias("landing_day")).agg(
            F.count(F.lit(1)).alias("first_rows"))
        daily += [d.withColumn("dataset", F.lit(dataset)) for d in (counts, firsts)]
    span = reduce(DataFrame.unionByName, [rows.select("_landed_at") for rows, _ in flagged.values()]).agg(
        F.min("_landed_at").alias("first"), F.max("_landed_at").alias("last"))
    days = F.sequence(*[F.to_date(F.to_utc_timestamp(c, F.current_timezone())) for c in ("first", "last")])
    calendar = span.filter("first IS NOT NULL").select(F.explode(days).alias("landing_day")).select(
        "landing_day", F.explode(F.lit(list(flagged))).alias("dataset"))
    found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [*daily, calendar])
    total = {c: F.coalesce(F.sum(c), F.lit(0)) for c in ("files", "input_rows", "quarantined_rows", "first_rows")}
    return found.groupBy("dataset", "landing_day").agg(
        *[total[c].alias(c) for c in ("files", "input_rows", "quarantined_rows")],
        (total["input_rows"] - total["first_rows"]).alias("repeated_rows"))
