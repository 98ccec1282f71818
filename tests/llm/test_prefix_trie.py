"""The conversation trie against a plain dictionary of beginnings; all turns are made up."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from strata.llm.prefix_trie import prefix_trie, subtree_sums


def test_subtree_sums_match_a_plain_pass():
    draw = random.Random(1)
    for reach in (1, 2, 50):
        parents = [draw.randint(max(-1, i - reach), i - 1) for i in range(300)]
        values = [draw.randint(0, 9) for _ in parents]
        want = list(values)
        for v in reversed(range(len(parents))):
            if parents[v] >= 0:
                want[parents[v]] += want[v]
        assert subtree_sums(parents, values, [1] * 300)[0] == want


def conversations() -> dict[int, list[tuple[str, str]]]:
    """Few different turns, so that beginnings meet; copies, one very long conversation, and some without turns."""
    draw = random.Random(2)
    made = {c: [(draw.choice(["user", "assistant"]), draw.choice(["hi", "é", ""])) for _ in range(draw.randint(0, 5))] for c in range(10, 90)}
    made[5] = [("user", "on")] * 150
    made[4] = made[5][:100] + [("user", "off")] * 30
    return made | {c: made[5][:2] for c in range(200, 260)}


def plain(made: dict[int, list[tuple[str, str]]]) -> dict[tuple, tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for c in sorted(made):
        for d in range(len(made[c]) + 1):
            members[tuple(made[c][:d])].append(c)
            if d:
                children[tuple(made[c][:d - 1])].add(tuple(made[c][:d]))
    sums, found = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = [sums[child] for child in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        sums[node] = sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below)
        ends = ",".join(str(c) for c in members[node] if len(made[c]) == len(node))
        found[members[node][0], len(node)] = (
            members[node[:-1]][0] if node else None, len(members[node]), len(children[node]), *sums[node], sha256(ends.encode()).hexdigest())
    return found


@pytest.mark.parametrize("most_nodes", [100_000, 30])
def test_trie_matches_plain_beginnings(spark, most_nodes):
    made = conversations()
    turns = [(c, t, role or None, text or None, "x", 1) for c, said in made.items() for t, (role, text) in enumerate(said)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, a string, piece int").repartition(6)
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    found = prefix_trie(rows, ids, most_nodes).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in found} == plain(made)
    assert len(found) == len(plain(made))


def test_null_turns_come_first_and_lost_rows_are_left_out(spark):
    kind = "conv_id long, turn long, role string, text string"
    rows = spark.createDataFrame([(1, 0, "b", "b"), (1, None, "a", "a"), (2, 0, "a", "a"), (None, 0, "c", "c")], kind)
    found = {(r.conv_id, r.depth): r.n_convs for r in prefix_trie(rows).collect()}
    assert found == {(1, 0): 2, (1, 1): 2, (1, 2): 1}
    assert prefix_trie(rows.limit(0)).collect() == []
