"""Comparing a Spark result with a DuckDB result as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

FEED_TABLES = ["products", "order_headers", "order_lines", "stock_snapshots", "web_events", "customer_changes"]
UNFIXED = {"_ingested_at"}


def duck(landing_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{landing_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df, drop=UNFIXED):
    cols = [c for c in df.columns if c not in drop]
    return cols, Counter(tuple(norm(x) for x in r) for r in df.select(*cols).collect())


def rows_of_duck(con, sql: str, drop=UNFIXED):
    rel = con.sql(sql)
    cols = [c for c in rel.columns if c not in drop]
    out = con.sql(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql}) q").fetchall()
    return cols, Counter(tuple(norm(x) for x in r) for r in out)


def assert_same(df, con, sql: str) -> None:
    s_cols, s_rows = rows_of_spark(df)
    d_cols, d_rows = rows_of_duck(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    if s_rows != d_rows:
        only_s = list((s_rows - d_rows).items())[:5]
        only_d = list((d_rows - s_rows).items())[:5]
        raise AssertionError(
            f"{sum(s_rows.values())} vs {sum(d_rows.values())} rows; "
            f"only in Spark: {only_s}; only in DuckDB: {only_d}"
        )
