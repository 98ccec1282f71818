"""Command line for the scheduled jobs.

    python -m strata.plans audit     --landing s3a://landing --root s3a://lake/retail
    python -m strata.plans ingest    --landing s3a://landing --root s3a://lake/retail
    python -m strata.plans transform --root s3a://lake/retail [--as-of 2026-11-01]
    python -m strata.plans refresh   --landing s3a://landing --root s3a://lake/retail

``--landing`` holds one folder of CSV or JSON-lines files per feed
(``products``, ``order_headers``, ``order_lines``, ``stock_snapshots``,
``web_events``, ``customer_changes``); ``--export`` instead reads consolidated
Parquet exports carrying ``file_name`` and ``landed_at``.  ``--buckets`` is the
deployment's fixed merge bucket count.  The session must name a shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from strata.plans import ingestion, transformation
from strata.plans.layout import Layout
from strata.retail.feeds import AUDIT_ORDER, FEEDS, export_source, folder_source
from strata.sources.landing import landing_audit
from strata.sources.tables import materialize


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="strata.plans")
    parser.add_argument("job", choices=["audit", "ingest", "transform", "refresh"])
    parser.add_argument("--root", required=True, help="folder of the stored tables and checkpoints")
    parser.add_argument("--landing", help="landing root with one folder of files per feed")
    parser.add_argument("--export", help="folder of consolidated Parquet landing exports")
    parser.add_argument(
        "--as-of", type=dt.date.fromisoformat, default=dt.datetime.now(dt.timezone.utc).date(),
        help="reporting date of the marts (default: today in UTC)",
    )
    parser.add_argument("--buckets", type=int, default=64, help="fixed merge bucket count of the deployment")
    parser.add_argument("--shuffle-partitions", type=int, help="initial shuffle partitions (adaptive execution coalesces)")
    parser.add_argument(
        "--max-files-per-trigger", type=int,
        help="cap on landing files per ingestion micro-batch, to take a large backlog in bounded steps",
    )
    args = parser.parse_args(argv)

    builder = (
        SparkSession.builder.appName(f"strata-{args.job}")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
    )
    if args.shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(args.shuffle_partitions))
    spark = builder.getOrCreate()
    layout = Layout(args.root, buckets=args.buckets)
    if args.job in ("audit", "ingest", "refresh"):
        if bool(args.landing) == bool(args.export):
            parser.error("give exactly one of --landing and --export")
        cap = args.max_files_per_trigger
        if args.landing:
            sources = {n: folder_source(args.landing, f, max_files_per_trigger=cap) for n, f in FEEDS.items()}
        else:
            sources = {n: export_source(args.export, f, max_files_per_trigger=cap) for n, f in FEEDS.items()}
    if args.job == "audit":
        audited = {n: (sources[n], FEEDS[n].schema, FEEDS[n].format) for n in AUDIT_ORDER}
        materialize(landing_audit(spark, audited), layout.table("landing_audit"))
    if args.job in ("ingest", "refresh"):
        ingestion.run(spark, sources, layout)
    if args.job in ("transform", "refresh"):
        transformation.run(spark, layout, args.as_of)


if __name__ == "__main__":
    main()
