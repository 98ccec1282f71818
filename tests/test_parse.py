"""Text to timestamp and date: accepted shapes, rejected text, independence from the session zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions.parse import parse_date, parse_timestamp, utc_date

CASES = [
    ("2026-08-01T10:00:00", dt.datetime(2026, 8, 1, 10)),
    ("2026-08-01 10:00:00Z", dt.datetime(2026, 8, 1, 10)),
    ("2026-08-01T10:00:00+02:00", dt.datetime(2026, 8, 1, 8)),
    ("2026-08-01T10:00:00-0530", dt.datetime(2026, 8, 1, 15, 30)),
    ("2026-08-01", dt.datetime(2026, 8, 1)),
    ("2026-08-01T10:00", dt.datetime(2026, 8, 1, 10)),
    ("  2026-09-14T01:05:51.0375555 ", dt.datetime(2026, 9, 14, 1, 5, 51, 37555)),
    ("2024-02-29T23:59:59.999999Z", dt.datetime(2024, 2, 29, 23, 59, 59, 999999)),
    ("2026-13-40T25:61:00", None),
    ("2026-02-30T10:00:00", None),
    ("2026-08-01T10:00:60", None),
    ("2026-08-01T24:00:00", None),
    ("31/08/2026 10:00", None),
    ("N/A", None),
    ("", None),
    ("junk", None),
    ("2026|08|01|10|00|00||Z|ok", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_parse_timestamp(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in CASES], "s string")
        got = df.select(F.unix_micros(parse_timestamp(F.col("s")))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    want = [
        None if w is None else int((w.replace(tzinfo=dt.timezone.utc)).timestamp() * 1_000_000)
        for _, w in CASES
    ]
    assert [r[0] for r in got] == want


def test_parse_date(spark):
    cases = [("2026-08-14", dt.date(2026, 8, 14)), (" 2026-08-14T10:00:00 ", dt.date(2026, 8, 14)),
             ("2026/08/14", None), ("n/a", None), ("2026-02-30", None), (None, None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "s string")
    assert [r[0] for r in df.select(parse_date(F.col("s"))).collect()] == [w for _, w in cases]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 8, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    assert df.select(utc_date(F.col("t"))).first()[0] == dt.date(2026, 8, 1)
