"""SCD1 / SCD2 operators: golden cases, a brute-force walk, and chunking invariance."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators import changes

SCHEMA = "k string, seq bigint, name string, tier string, country string, _landed_at timestamp, _source_file string"
T0 = dt.datetime(2026, 8, 1)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def ordered(rows):
    return sorted(rows, key=lambda r: tuple(_low(v) for v in r))


def history(spark, rows, **kw):
    df = changes.scd2_history(
        frame(spark, rows), ["k"], "seq", ["k", "name", "tier", "country", "seq"], **kw
    )
    return ordered(tuple(r) for r in df.collect())


def test_late_change_splits_interval_and_refills(spark):
    # Made-up changes of one key: drop 1 (10, Ann, bronze, ZA), drop 2 (30, -, gold, -),
    # drop 3 late (20, -, -, DE).
    rows = [
        ("a", 10, "Ann", "bronze", "ZA", T0, "f1"),
        ("a", 30, None, "gold", None, T0 + dt.timedelta(days=1), "f2"),
    ]
    assert history(spark, rows, ignore_null_updates=True) == ordered([
        ("a", "Ann", "bronze", "ZA", 10, 10, 30),
        ("a", "Ann", "gold", "ZA", 30, 30, None),
    ])
    rows.append(("a", 20, None, None, "DE", T0 + dt.timedelta(days=2), "f3"))
    expected = [
        ("a", "Ann", "bronze", "ZA", 10, 10, 20),
        ("a", "Ann", "bronze", "DE", 20, 20, 30),
        ("a", "Ann", "gold", "DE", 30, 30, None),
    ]
    assert history(spark, rows, ignore_null_updates=True) == ordered(expected)
    assert history(spark, rows, ignore_null_updates=True, chunk_width=15) == ordered(expected)
    # SCD1 over the same changes ends at the sequence-30 row, NULLs included.
    current = changes.latest_per_key(frame(spark, rows), ["k"], ["seq"], ["k", "name", "tier", "country"])
    assert [tuple(r) for r in current.collect()] == [("a", None, "gold", None)]


def test_without_filling_nulls_stay(spark):
    rows = [("a", 10, "Ann", "bronze", "ZA", T0, "f1"), ("a", 30, None, "gold", None, T0, "f2")]
    assert history(spark, rows, ignore_null_updates=False) == ordered([
        ("a", "Ann", "bronze", "ZA", 10, 10, 30),
        ("a", None, "gold", None, 30, 30, None),
    ])


def test_unorderable_rows_are_left_out(spark):
    rows = [("a", None, "Ann", None, None, T0, "f1"), (None, 5, "Bo", None, None, T0, "f1")]
    assert history(spark, rows, ignore_null_updates=True) == []
    assert changes.unorderable(frame(spark, rows), ["k"], ["seq"]).count() == 2


def _low(v):
    return (v is not None, v)


def brute_force(rows, fill):
    """Walk each key's rows in order; one version per sequence; end = next sequence."""
    out = []
    for key in {r[0] for r in rows if r[0] is not None}:
        mine = [r for r in rows if r[0] == key and r[1] is not None]
        mine.sort(key=lambda r: (r[1], r[5], r[6], _low(r[2]), _low(r[3]), _low(r[4])))
        prev, last_of_seq = (None, None, None), {}
        for r in mine:
            vals = tuple(v if v is not None or not fill else p for v, p in zip(r[2:5], prev))
            prev = vals
            last_of_seq[r[1]] = vals
        seqs = sorted(last_of_seq)
        for i, s in enumerate(seqs):
            end = seqs[i + 1] if i + 1 < len(seqs) else None
            out.append((key, *last_of_seq[s], s, s, end))
    return ordered(out)


# Made-up change rows: two keys and NULLs everywhere, several per sequence and file.
change_rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.one_of(st.none(), st.integers(0, 40)),
        st.sampled_from(["Ann", "Bo", None]),
        st.sampled_from(["gold", "silver", None]),
        st.sampled_from(["ZA", "DE", None]),
        st.integers(0, 3).map(lambda d: T0 + dt.timedelta(days=d)),
        st.sampled_from(["f1", "f2"]),
    ),
    max_size=14,
)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=change_rows, width=st.sampled_from([1, 3, 7, 100]), fill=st.booleans())
def test_history_matches_brute_force_for_any_chunking(spark, rows, width, fill):
    expected = brute_force(rows, fill)
    assert history(spark, rows, ignore_null_updates=fill) == expected
    assert history(spark, rows, ignore_null_updates=fill, chunk_width=width) == expected


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=change_rows, fill=st.booleans())
def test_current_version_equals_open_versions_of_history(spark, rows, fill):
    cols = ["k", "name", "tier", "country", "seq"]
    df = frame(spark, rows)
    direct = changes.current_version(df, ["k"], "seq", cols, ignore_null_updates=fill)
    via_history = changes.current(changes.scd2_history(df, ["k"], "seq", cols, ignore_null_updates=fill))
    assert ordered(tuple(r) for r in direct.collect()) == ordered(tuple(r) for r in via_history.collect())


def test_as_of_takes_the_version_valid_at_the_instant(spark):
    from pyspark.sql import functions as F

    rows = [
        ("a", 10, "Ann", "bronze", "ZA", T0, "f1"),
        ("a", 20, None, "gold", None, T0, "f1"),
        ("b", 30, "Bo", "silver", "DE", T0, "f1"),
    ]
    hist = changes.scd2_history(frame(spark, rows), ["k"], "seq", ["k", "name", "tier", "country", "seq"],
                                ignore_null_updates=True)

    def at(t):
        return sorted((r.k, r.tier) for r in changes.as_of(hist, F.lit(t)).collect())

    assert at(9) == []
    assert at(10) == [("a", "bronze")]
    assert at(19) == [("a", "bronze")]
    assert at(20) == [("a", "gold")]
    assert at(30) == [("a", "gold"), ("b", "silver")]


def test_latest_row_per_key_wins_whole(spark):
    later = T0 + dt.timedelta(hours=1)
    rows = [
        ("a", 20, None, "gold", "ZA", T0, "f1"),
        ("a", 10, "Ann", "bronze", "DE", later, "f9"),  # lands late with a lower sequence
        ("b", 5, "first", None, None, T0, "f1"),
        ("b", 5, "same file time, later file", None, None, T0, "f2"),
        ("c", 5, "later landing", None, None, later, "f1"),
        ("c", 5, "earlier landing", None, None, T0, "f2"),
        (None, 1, "no key", None, None, T0, "f1"),
        ("d", None, "no sequence", None, None, T0, "f1"),
    ]
    columns = ["k", "seq", "name", "tier", "country"]
    found = changes.latest_per_key(frame(spark, rows + rows[:3]), ["k"], ["seq"], columns)
    assert {tuple(r) for r in found.collect()} == {
        ("a", 20, None, "gold", "ZA"), ("b", 5, "same file time, later file", None, None), ("c", 5, "later landing", None, None)
    }
