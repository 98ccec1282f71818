"""Folder layout of the stored retail tables under one root."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from strata.operators.quality import FLAG
from strata.retail.feeds import Feed
from strata.sources.tables import exists

LINEAGE_FIELDS = [
    T.StructField("_source_file", T.StringType()),
    T.StructField("_landed_at", T.TimestampType()),
    T.StructField("_ingested_at", T.TimestampType()),
]


def raw_schema(feed: Feed) -> T.StructType:
    return T.StructType(list(feed.schema.fields) + LINEAGE_FIELDS)


def flagged_schema(feed: Feed) -> T.StructType:
    return T.StructType(list(raw_schema(feed).fields) + [T.StructField(FLAG, T.BooleanType())])


#: The hash that deals keys into merge buckets.
BUCKET_HASH = "murmur3"


@dataclass(frozen=True)
class Layout:
    """Paths of tables and checkpoints of one deployment, all under ``root``.

    ``buckets`` is the number of key-hash buckets of every merged silver
    table and its change log: the unit a micro-batch recomputes.  It is fixed
    for the life of a deployment (changing it would strand logged rows in the
    wrong bucket); size it like the shuffle partitions of the largest merged
    table.
    """

    root: str
    buckets: int = 64

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def log(self, name: str) -> str:
        return f"{self.root}/changelog/{name}"

    def flagged(self, feed: Feed) -> str:
        return self.table(f"{feed.dataset}_flagged")

    def released(self, feed: Feed) -> str:
        """Repaired events that left the feed's quarantine."""
        return self.table(f"{feed.dataset}_released")

    def pin_buckets(self, spark: SparkSession) -> None:
        """Records the bucket count and hash on first use and refuses different ones later."""
        path = f"{self.root}/settings/buckets"
        settings = "buckets INT, hash STRING"
        stored = spark.read.schema(settings).json(path).first() if exists(spark, path) else None
        if stored is None:
            spark.createDataFrame([(self.buckets, BUCKET_HASH)], settings).coalesce(1).write.mode(
                "overwrite"
            ).json(path)
        elif stored.buckets != self.buckets:
            raise ValueError(
                f"{self.root} was built with {stored.buckets} merge buckets, not {self.buckets}"
            )
        elif stored.hash != BUCKET_HASH:
            raise ValueError(f"the merge buckets of {self.root} were dealt out by another hash; build it anew from its landing files")
