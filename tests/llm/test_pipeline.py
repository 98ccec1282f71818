"""Each stage of the corpus pipeline on rows made up for it, with NULLs, repeats and clashing column names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as stages

KIND = "doc_id long, text string, lang string, source string, n_chars long, _id long, _text string, row string, digest string"


@pytest.fixture(scope="module")
def words():
    draw = random.Random(6)
    return ["".join(draw.choice("abcdeghil") for _ in range(6)) for _ in range(400)]


def table(spark, texts: dict):
    return spark.createDataFrame([(i, t, None, None, None, 7, "mine", "r", "d") for i, t in texts.items()], KIND)


def ids(df) -> set:
    return {r.doc_id for r in df.collect()}


def test_poor_texts_go(spark, words, scratch):
    good = {i: " ".join(words[i:i + 60]) for i in range(150)}
    poor = {i: "$$ ## 00 " * 20 + str(i) for i in range(200, 350)}
    labels = [(i, 1) for i in range(100)] + [(i, 0) for i in range(200, 300)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    docs = table(spark, good | poor | {400: None, 401: ""})
    kept = stages.drop_poor(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert set(good) <= ids(kept) and not set(poor) & ids(kept)


def test_one_copy_stays(spark, scratch):
    docs = table(spark, {1: "same", 2: "same", 3: "other", 4: None, 5: "", 6: "Same"})
    kept = stages.drop_copies(spark, docs, scratch)
    assert kept.columns == docs.columns and ids(kept) == {2, 3, 5, 6}
    assert stages.drop_copies(spark, docs.limit(0), scratch).count() == 0


def test_one_of_each_similar_group_stays(spark, words, scratch):
    text = words[:200]
    docs = table(spark, {1: " ".join(text), 2: " ".join([*text[:-1], "changed"]), 3: " ".join(words[200:]), 4: None, 5: "", 6: " ".join(text[:90])})
    kept = stages.drop_similar(spark, docs, scratch)
    assert kept.columns == docs.columns and ids(kept) == {1, 3, 4, 5, 6}


def test_leaked_passages_go(spark, words, scratch):
    spark.createDataFrame([(1, " ".join(words[:20]))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = table(spark, {1: " ".join(words[10:60]).upper(), 2: " ".join(words[5:60]), 3: " ".join(words[30:90]), 4: None})
    kept = stages.drop_leaked(spark, docs, scratch)
    assert kept.columns == docs.columns and ids(kept) == {1, 3, 4}


def test_texts_come_back_from_their_pieces(spark, scratch):
    docs = table(spark, {1: "two  blanks \n and é 中", 2: None, 3: ""})
    found = {r.doc_id: r for r in stages.encode(spark, docs, scratch).collect()}
    assert all(r.restored and r._text == "mine" for r in found.values())
    assert found[1].n_pieces == len(found[1].piece_ids) > 0 == found[2].n_pieces
