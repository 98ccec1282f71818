"""The stored jobs: incremental metrics equal one pass over everything, and reruns add nothing."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import ingestion, transformation
from strata.plans.layout import Layout
from strata.retail.feeds import FEEDS, export_source
from strata.retail.queries import expectation_metrics, scd_rejects, silver_expectations
from strata.sources.tables import read_table
from tests.compare import norm

AS_OF = dt.date(2026, 11, 1)


def rows(df):
    return sorted(tuple(norm(v) for v in r) for r in df.select(*sorted(df.columns)).collect())


def test_metrics_are_counted_once_across_runs(spark, data_dir, scratch):
    landing = f"{data_dir}/sf0.01"
    layout = Layout(f"{scratch}/lake", buckets=4)
    sources = {n: export_source(landing, FEEDS[n]) for n in FEEDS}
    for _ in range(2):
        ingestion.run(spark, sources, layout)
        transformation.run(spark, layout, AS_OF)
    assert rows(ingestion.expectations(spark, layout, list(FEEDS))) == rows(expectation_metrics(spark, landing))
    stored = read_table(spark, layout.table("silver_expectations"))
    assert rows(stored) == rows(silver_expectations(spark, landing))
    stored_rejects = transformation.rejects_table(spark, layout)
    assert rows(stored_rejects) == rows(scd_rejects(spark, landing))
    contract = {(r.table_name, r.check): r.violations for r in read_table(spark, layout.table("table_contract")).collect()}
    assert set(contract.values()) == {0}


def test_bucket_count_is_fixed_per_deployment(spark, scratch):
    import pytest

    Layout(f"{scratch}/lake", buckets=4).pin_buckets(spark)
    Layout(f"{scratch}/lake", buckets=4).pin_buckets(spark)
    with pytest.raises(ValueError):
        Layout(f"{scratch}/lake", buckets=8).pin_buckets(spark)


def test_buckets_dealt_out_by_another_hash_are_refused(spark, scratch):
    spark.createDataFrame([(4,)], "buckets INT").write.json(f"{scratch}/lake/settings/buckets")
    with pytest.raises(ValueError, match="another hash"):
        Layout(f"{scratch}/lake", buckets=4).pin_buckets(spark)


def test_command_line_refresh(spark, data_dir, scratch):
    from strata.plans.__main__ import main

    root = f"{scratch}/lake"
    main(["refresh", "--export", f"{data_dir}/sf0.001", "--root", root, "--as-of", "2026-11-01", "--buckets", "4"])
    gold = read_table(spark, Layout(root).table("gold_web_conversions"))
    assert gold.count() > 0


def test_command_line_audit(spark, data_dir, scratch):
    from strata.plans.__main__ import main

    root = f"{scratch}/lake"
    main(["audit", "--export", f"{data_dir}/sf0.001", "--root", root])
    got = {r.source: r.row_count for r in read_table(spark, Layout(root).table("landing_audit")).collect()}
    assert got["clickstream"] == spark.read.parquet(f"{data_dir}/sf0.001/web_events.parquet").count()
    assert len(got) == 6
