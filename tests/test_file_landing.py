"""The six feeds landed as real CSV and JSON-lines files go through the ingestion job unchanged."""

from __future__ import annotations

from collections import Counter

from strata.plans import ingestion
from strata.plans.layout import Layout
from strata.retail.feeds import FEEDS, folder_source
from strata.retail.queries import expectation_metrics
from tests.compare import norm


def land_as_files(spark, export_dir: str, root: str) -> None:
    for feed in FEEDS.values():
        rows = spark.read.parquet(f"{export_dir}/{feed.landing}.parquet").select(*feed.schema.names)
        out = f"{root}/{feed.landing}"
        if feed.format == "csv":
            (
                rows.repartition(3).write.option("header", True).option("escape", '"')
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                .csv(out)
            )
        else:
            rows.repartition(3).write.json(out)


def values(df, names):
    return Counter(tuple(norm(v) for v in r) for r in df.select(*names).collect())


def test_csv_and_json_landing_round_trip(spark, data_dir, scratch):
    export = f"{data_dir}/sf0.01"
    land_as_files(spark, export, f"{scratch}/landing")
    layout = Layout(f"{scratch}/lake", buckets=4)
    ingestion.run(spark, {n: folder_source(f"{scratch}/landing", f) for n, f in FEEDS.items()}, layout)
    for name, feed in FEEDS.items():
        landed = spark.read.parquet(f"{export}/{feed.landing}.parquet")
        ingested = ingestion.raw_table(spark, layout, name)
        assert values(ingested, feed.schema.names) == values(landed, feed.schema.names), name
        assert ingested.filter("_source_file NOT LIKE '" + feed.landing + "/part-%'").count() == 0
    by_rule = {(r.dataset, r.rule): tuple(r)[2:] for r in ingestion.expectations(spark, layout, list(FEEDS)).collect()}
    expected = {(r.dataset, r.rule): tuple(r)[2:] for r in expectation_metrics(spark, export).collect()}
    assert by_rule == expected
