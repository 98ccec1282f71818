"""Repairs customer events that are in quarantine only for a badly written loyalty tier.

Tiers such as ``' silver'`` or ``'BRONZE'`` are rewritten and the feed's rules judged again.  Events that
now pass are released: they are kept, repaired, in a table of their own, which the published valid table includes and the published
quarantined table leaves out.  They are then merged into the customer history by their own
time and landing, as if they had arrived in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import quality
from strata.plans import ingestion, transformation
from strata.plans.layout import Layout
from strata.retail import silver
from strata.retail.feeds import FEEDS
from strata.sources.tables import materialize

FEED = "customers_cdc"
#: Micro-batches count from 0, so this never meets one in the rejects table.
REPAIR_BATCH = -1


def repaired(events: DataFrame) -> DataFrame:
    """``events`` with loyalty tiers in lower case and without blanks around them."""
    tier = F.lower(F.trim("after.loyalty_tier"))
    return events.withColumn("after", F.when(F.col("after").isNotNull(), F.col("after").withField("loyalty_tier", tier)))


def replay_quarantined_tiers(spark: SparkSession, layout: Layout) -> int:
    """Releases what can be repaired and brings the stored customer history up to date; the number of events released now.

    Other events stay in quarantine as they are. The history takes in all events ever released, so a run that was
    killed half-way is made good by the next one. Run it while no other job writes the customer tables.
    """
    feed = FEEDS[FEED]
    waiting = ingestion.quarantined_table(spark, layout, FEED)
    judged = quality.flag(repaired(waiting.withColumn(ingestion.ORIGINAL, ingestion.row_digest(waiting))), feed.rules)
    free = judged.filter(~F.col(quality.FLAG))
    before = ingestion.released_table(spark, layout, FEED)
    known = before.count()
    released = materialize(before.unionByName(free), layout.released(feed))
    changes = silver.customers_change_feed(released.drop(ingestion.ORIGINAL))
    transformation.merge_handler(spark, layout, "silver_customers")(changes, REPAIR_BATCH)
    return released.count() - known
