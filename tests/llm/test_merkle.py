"""The dataset manifest against a plain recursion over made-up rows."""

from __future__ import annotations

from hashlib import sha256

import pytest

from strata.llm import merkle

KIND = "doc_id long, text string, lang string, source string, n_chars long, part string, leaf int, place int"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def climb(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i:i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


def beside(levels: list[list[str]], at: int) -> str:
    found = ""
    for level in levels[:-1]:
        found += "".join(node for k, node in enumerate(level) if k // 3 == at // 3 and k != at)
        at //= 3
    return found


@pytest.fixture(scope="module")
def rows():
    """Sources of 1 to 60 rows, one of them NULL; odd texts; columns with clashing names."""
    sizes = {None: 4, "": 1, "web": 60, "é": 10, "z": 3}
    made = [(s, k) for s, n in sizes.items() for k in range(n)]
    texts = ["a\nb", None, "", "é" * 9, "x" * 100_000]
    return [(i, texts[i % 5], None if i % 4 else "en", s, None if i % 3 else i, "p", 1, 2) for i, (s, _) in enumerate(made)]


@pytest.mark.parametrize("block_levels", [1, 2, 8])
def test_manifest_matches_a_plain_tree(spark, rows, block_levels):
    copy = {"text": "received"}
    docs = spark.createDataFrame(rows, KIND).repartition(4).selectExpr("*", "IF(doc_id % 2 = 0, translate(text, '\n', ''), text) AS received")
    got = {r.doc_id: r for r in merkle.manifest(docs, copy, with_proofs=True, block_levels=block_levels).collect()}

    def leaf(row: tuple) -> str:
        values = [row[0], row[3], row[2], row[4], row[1]]
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: [r for r in rows if r[3] == s] for s in sources}
    trees = {s: climb([leaf(r) for r in members[s]]) for s in sources}
    upper = climb([trees[s][-1][0] for s in sources])
    assert len(got) == len(rows)
    for k, s in enumerate(sources):
        for i, row in enumerate(members[s]):
            r = got[row[0]]
            assert (r.leaf, r.subroot, r.root) == (leaf(row), trees[s][-1][0], upper[-1][0])
            assert r.proof_sha256 == digest(beside(trees[s], i) + beside(upper, k))
            assert r.proof_sha256 == digest("".join(step.before + step.after for step in r.proof))
            changed = row[0] % 2 == 0 and "\n" in (row[1] or "")
            assert r.verified != changed and (r.folded_root == r.root) == r.verified


def test_repeated_rows_and_empty_tables(spark):
    twice = spark.createDataFrame([(None, "t", None, None, None, "", 0, 0)] * 2, KIND)
    found = merkle.manifest(twice).collect()
    assert len(found) == 2 and all(r.verified for r in found)
    assert merkle.manifest(twice.limit(0)).collect() == []


def test_a_single_row_is_its_own_root(spark):
    row = merkle.manifest(spark.createDataFrame([(1, "t", "en", "s", 1, "", 0, 0)], KIND)).first()
    assert row.leaf == row.subroot == row.root and row.proof_sha256 == digest("")
