"""Physical plans of the batch queries: JVM-only expressions, pushed filters, no single-task stages."""

from __future__ import annotations

import contextlib
import io
import inspect

import pytest

from strata.retail import queries

NAMES = [
    n for n, f in inspect.getmembers(queries, inspect.isfunction)
    if f.__module__ == queries.__name__ and not n.startswith("_")
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_python_and_no_single_partition(spark, data_dir, name):
    text = plan(getattr(queries, name)(spark, f"{data_dir}/sf0.001"))
    assert not any(node in text for node in PYTHON_NODES)
    if not name.startswith("top_"):
        # Only global aggregates gather into one task, and then only one partial row per partition.
        lines = text.splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                assert "partial_" in lines[i + 1], lines[i + 1]


def test_gate_filters_reach_the_scan(spark, data_dir):
    from strata.retail.flow import BatchFlow
    import datetime as dt

    text = plan(BatchFlow(spark, f"{data_dir}/sf0.001", dt.date(2026, 11, 1)).valid("orders").select("order_id"))
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(customer_id)]" in text
    assert "ReadSchema: struct<order_id:string,customer_id:string>" in text


def test_top_k_keeps_only_k_rows_per_partition(spark, data_dir):
    text = plan(queries.top_products_by_revenue(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in text


def test_history_windows_are_split_by_sequence_range(spark, data_dir):
    import re

    text = plan(queries.silver_customers(spark, f"{data_dir}/sf0.001"))
    specs = re.findall(r"windowspecdefinition\(([^)]*)\)", text)
    running = [s for s in specs if "ts_ms" in s and "unboundedpreceding" in s]
    # The running fill over versions is computed per (customer, one-day range).
    assert running and all("_chunk" in s.split("ts_ms")[0] for s in running)


def test_merger_writes_about_one_file_per_bucket(spark, data_dir, scratch):
    import glob

    from strata.retail import silver
    from strata.retail.flow import BatchFlow
    from strata.streaming.merge import KeyedMerge
    import datetime as dt

    feed = BatchFlow(spark, f"{data_dir}/sf0.01", dt.date(2026, 11, 1)).orders_feed.repartition(8)
    merge = KeyedMerge(target=f"{scratch}/t", log=f"{scratch}/log", keys=["order_id"], compact=lambda rows: rows,
                       merge=silver.silver_orders, buckets=4)
    merge(feed, 0)
    assert len(glob.glob(f"{scratch}/log/_data/*/*/*.parquet")) <= 8
    assert len(glob.glob(f"{scratch}/t/_data/*/*/*.parquet")) <= 8
