"""Events released from quarantine take the place they would have had from the start."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.plans import ingestion, queries
from strata.plans.layout import Layout
from strata.plans.replay import repaired, replay_quarantined_tiers
from strata.plans.transformation import refresh, stored_silver
from strata.retail.feeds import FEEDS, export_source
from strata.retail.queries import REPORT_DATE
from tests.compare import norm


def as_rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_history_equals_that_of_a_clean_feed(spark, data_dir, scratch):
    landing, layout = f"{data_dir}/odd", Layout(f"{scratch}/lake", buckets=4)
    source = {"customers_cdc": export_source(landing, FEEDS["customers_cdc"])}
    ingestion.run(spark, source, layout)
    refresh(spark, layout, {"silver_customers"}, REPORT_DATE)
    n, held = ingestion.valid_table(spark, layout, "customers_cdc").count(), ingestion.quarantined_table(spark, layout, "customers_cdc").count()

    released = replay_quarantined_tiers(spark, layout)
    assert released > 0
    assert ingestion.valid_table(spark, layout, "customers_cdc").count() == n + released
    left = ingestion.quarantined_table(spark, layout, "customers_cdc")
    assert left.count() == held - released
    assert left.filter("after.email IS NOT NULL AND after.customer_id IS NOT NULL AND lower(trim(after.loyalty_tier)) = 'gold'").isEmpty()

    events = spark.read.parquet(f"{landing}/customer_changes.parquet")
    repaired(events).write.parquet(f"{scratch}/clean/customer_changes.parquet")
    clean = as_rows(queries.silver_customers(spark, f"{scratch}/clean"))
    assert as_rows(stored_silver(spark, layout, ["silver_customers"])["silver_customers"]) == clean

    assert replay_quarantined_tiers(spark, layout) == 0
    ingestion.run(spark, source, layout)
    refresh(spark, layout, {"silver_customers"}, REPORT_DATE)
    assert as_rows(stored_silver(spark, layout, ["silver_customers"])["silver_customers"]) == clean


def test_deletes_are_left_alone(spark):
    row = "op string, after struct<loyalty_tier: string, email: string>"
    events = spark.createDataFrame([("d", None), ("u", (" Gold ", None)), ("u", (None, "e"))], row)
    assert [r.after and tuple(r.after) for r in repaired(events).collect()] == [None, ("gold", None), (None, "e")]
    assert repaired(events).filter(F.col("after").isNull()).count() == 1
