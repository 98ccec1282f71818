"""The toxicity network on made-up words: held-out accuracy, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from strata.llm import toxicity

KIND = "doc_id long, text string, lang string, row string, score double"


def made_up(n: int) -> tuple[list[tuple], list[tuple]]:
    """Two invented languages. A toxic text has one of its language's bad words, or two harmless words side by side."""
    draw = random.Random(4)
    docs, labels = [], []
    for i in range(n):
        lang = i % 2
        words = [f"{'ab'[lang]}{draw.randint(0, 300)}" for _ in range(draw.randint(5, 80))]
        toxic = draw.random() < 0.3
        if toxic:
            words[draw.randrange(len(words))] = f"{'Bad' if lang else 'Vil'}{draw.randint(0, 4)}!"
        docs.append((i, " ".join(words), ["aa", "bb"][lang], "r", 9.0))
        labels.append((i, int(toxic)))
    return docs, labels


def test_held_out_texts_are_told_apart(spark):
    docs, labels = made_up(1500)
    odd = [(-1, None, None, "r", 0.0), (-2, "", None, "r", 0.0), (-3, "a1 " * 300_000 + "vil1", None, "r", 0.0), (None, "x", None, None, None)]
    known = spark.createDataFrame([*labels[:1000], (-1, None), (None, 1)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(spark.createDataFrame(docs + odd, KIND).repartition(3), known).select("row.doc_id", "score", "predicted").collect()
    assert len(found) == len(docs) + len(odd)
    got = {r.doc_id: r.predicted for r in found}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    assert np.mean([got[i] == y for i, y in labels[1000:]]) > 0.95
    assert (got[-1], got[-2], got[-3]) == (0, 0, 1)


def test_long_texts_are_cut_without_a_trace(monkeypatch):
    docs, labels = made_up(200)
    net = toxicity.fit(pa.array([d[1] for d in docs]), np.array([d[0] % 2 for d in docs]), np.array([float(y) for _, y in labels]))
    (_, words, bounds), = toxicity.word_blocks(pa.array([d[1] for d in docs]))
    whole, at = net.answers(net.numbers[words], bounds, places=True)
    monkeypatch.setattr(toxicity, "CHUNK", 7)
    parts, where = net.answers(net.numbers[words], bounds, places=True)
    assert np.allclose(whole, parts, atol=1e-5) and (where >= bounds[:-1, None]).all() and at.shape == where.shape


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame(made_up(4)[0], KIND)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in toxicity.score_toxicity(docs, none).collect()} == {0.0}
    assert toxicity.score_toxicity(docs.limit(0), none).collect() == []


def test_every_labelled_text_teaches(spark):
    """Invented insults that are each in nine of 12,000 labelled texts."""
    draw = random.Random(5)
    docs, labels = [], []
    for i in range(13_000):
        words = [f"w{draw.randint(0, 200)}" for _ in range(draw.randint(4, 9))]
        if toxic := i % 11 == 0:
            words[draw.randrange(len(words))] = f"vil{i // 11 % 120}"
        docs.append((i, " ".join(words), "aa", "r", 0.0))
        labels.append((i, int(toxic)))
    found = toxicity.score_toxicity(spark.createDataFrame(docs, KIND), spark.createDataFrame(labels[:12_000], "doc_id long, toxic int"))
    told = {r.doc_id: r.predicted for r in found.filter("row.doc_id >= 12000").select("row.doc_id", "predicted").collect()}
    assert np.mean([told[i] for i, toxic in labels[12_000:] if toxic]) > 0.95
    assert np.mean([told[i] for i, toxic in labels[12_000:] if not toxic]) < 0.02


def test_labels_are_never_broadcast(spark, capsys):
    docs, labels = made_up(20)
    texts = spark.createDataFrame(docs, KIND).selectExpr("doc_id AS _id", "text", "lang")
    found = toxicity._labelled_words(texts, spark.createDataFrame(labels, "_id long, label int"))
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert found.count() == 20
