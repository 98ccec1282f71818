"""Positions and running hashes against a plain loop, with groups that span many partitions."""

from __future__ import annotations

from strata.llm.running import BASE, number_rows


def test_places_and_hashes_match_a_plain_loop(spark):
    data = [(None if i % 11 == 0 else ("hot" if i % 3 else f"g{i % 7}"), i, i * 7919 - 500) for i in range(400)]
    rows = spark.createDataFrame(data, "g string, i long, h long").repartition(7)
    got = {r.i: (r.place, r.h, r.h_before, r.h_first) for r in number_rows(rows, "g", ["i"], hashes=["h"]).collect()}
    want, seen = {}, {}
    for g, i, h in data:
        place, total, first = seen.get(g, (0, 0, h))
        after = (total + h * pow(BASE, place, 1 << 64)) % (1 << 64)
        want[i] = (place, *[x - (1 << 64) if x >> 63 else x for x in (after, total)], first)
        seen[g] = place + 1, after, first
    assert got == want


def test_empty_table(spark):
    assert number_rows(spark.createDataFrame([], "g string, i long"), "g", ["i"]).collect() == []
