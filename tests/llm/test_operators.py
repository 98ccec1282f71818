"""Corpus operators against plain versions, on small made-up rows with NULLs, repeats and clashing column names."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from strata.llm import (
    decontamination, exact_dedup, language_id, passages, piece_codec, quality, sharding, shingle_join,
    token_count, token_files,
)
from strata.llm.fm_index import FmIndex
from strata.llm.graph import components

KIND = "doc_id long, text string, lang string, source string, n_chars long, score double, row string, shard int"


def made_up_texts() -> list[str | None]:
    """Invented words: copies, near copies, shared passages, odd white space, empty and long texts."""
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdeé.,") for _ in range(draw.randint(1, 7))) for _ in range(400)]
    base = [[draw.choice(words) for _ in range(draw.randint(1, 260))] for _ in range(25)]
    texts = [" ".join(b) for b in base]
    for b in base[:12]:
        near = list(b)
        near[draw.randrange(len(near))] = "changed"
        texts += [" ".join(near), " ".join(b).upper(), " ".join(base[1][:70] + b)]
    return [*texts, texts[0], texts[0], "", None, None, " \n\t", "one", "ONE", "x " * 3000, "   a\x85b"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["aa", "bb", None][i % 3], None, None, 1.0, "r", 9) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, KIND).repartition(5)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def model_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_shards_are_balanced_and_gapless(docs, texts):
    rows = sharding.shard_by_bytes(docs, 4).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        i: (len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items()
    }
    sizes = [sum(r.size for r in rows if r.shard == k) for k in range(4)]
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in rows)
    for k in range(4):
        slots = sorted(r.slot for r in rows if r.shard == k)
        assert slots == list(range(len(slots)))


def test_small_texts_after_a_large_one_stay_in_the_last_shard(spark):
    texts = spark.range(26).selectExpr("id AS doc_id", "repeat(char(id + 65), if(id = 0, 20000000, 1)) AS text")
    rows = sharding.shard_by_bytes(texts, 8).collect()
    assert len(rows) == 26
    assert max(r.shard for r in rows) == 7


def test_exact_copies_keep_the_largest_id(docs, texts):
    for r in exact_dedup.mark_copies(docs).collect():
        same = [i for i, t in texts.items() if t == texts[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))


def test_copies_in_many_buckets_and_without_ids(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BUCKET_DIGESTS", 20)
    draw = random.Random(8)
    big = 1 << 60  # ids beyond what a float can hold
    rows = [(big + i if i % 9 else None, draw.choice(["hot", f"text {draw.randrange(150)}", f"only {i}"])) for i in range(600)]
    rows += [(big + 5, "hot"), (big + 599, "hot"), (None, "no id"), (None, "no id")]
    groups: dict[str, list] = {}
    for i, text in rows:
        groups.setdefault(hashlib.sha256(text.encode()).hexdigest(), []).append(i)
    winners = {d: max((i for i in g if i is not None), default=None) for d, g in groups.items()}
    want = sorted((d, i or 0, winners[d] or 0, len(g), i == winners[d]) for d, g in groups.items() for i in g)
    found = exact_dedup.mark_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(6)).collect()
    assert sorted((r.digest.hex(), r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in found) == want


def test_new_delivery_is_held_against_history(spark, docs):
    history = exact_dedup.group_digests(docs.select("doc_id", exact_dedup.text_digest(docs.text).alias("digest")))
    new = spark.createDataFrame([(900, "one"), (901, "new"), (902, "new"), (903, None)], "doc_id long, text string")
    assert [r.doc_id for r in exact_dedup.drop_known(new, history).collect()] == [902]


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 60, (5000, 4), dtype=np.uint64), axis=0)
    slots = exact_dedup.PerfectHash.build(keys).slots(keys)
    assert sorted(slots.tolist()) == list(range(len(keys)))


def check_passages(docs, texts) -> int:
    """Hold the result against a plain search; returns the number of words removed."""
    words = {i: t.encode().split() for i, t in texts.items()}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k:k + 50]), i)
    removed = 0
    for r in passages.drop_repeats(docs).collect():
        own, gone = words[r.doc_id], set()
        for k in range(len(own) - 49):
            if first[tuple(own[k:k + 50])] < r.doc_id:
                gone |= set(range(k, k + 50))
        removed += len(gone)
        assert (r.n_words, r.n_removed) == (len(own), len(gone))
        assert r.kept.encode() == b" ".join(w for k, w in enumerate(own) if k not in gone)
    return removed


def test_repeated_passages_go(docs, texts):
    assert check_passages(docs, texts) > 500


def test_common_phrase_in_different_texts_fills_no_index(spark, monkeypatch):
    def small_index(spans, owners, length):
        assert sum(map(len, spans)) <= 4000
        return FmIndex(spans, owners, length)

    monkeypatch.setattr(passages, "SHARD_WORDS", 2000)
    monkeypatch.setattr(passages, "FmIndex", small_index)
    draw = random.Random(5)
    phrase, notice = ([f"{kind}{k}" for k in range(n)] for kind, n in (("p", 40), ("n", 70)))
    texts = {}
    for i in range(200):  # made-up words around a phrase too short to go, and in every third text a notice that goes
        before, after = ([str(draw.randrange(10**6)) for _ in range(60)] for _ in range(2))
        texts[i] = " ".join([*before, *phrase, *after, *(notice if i % 3 == 0 else []), *before[:20]])
    texts |= {200: texts[7], 201: texts[9], 202: texts[9]}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    assert check_passages(docs, texts) > 66 * 70


def test_index_finds_the_first_owner():
    draw = np.random.default_rng(2)
    spans = [draw.integers(0, 3, draw.integers(5, 40)).astype(np.uint64) for _ in range(60)]
    owners = draw.permutation(60)
    for span, found in zip(spans, FmIndex(spans, owners, 5).first_owners(), strict=True):
        for k, owner in enumerate(found.tolist()):
            run = span[k:k + 5].tolist()
            has = [o for s, o in zip(spans, owners, strict=True) if any(s[i:i + 5].tolist() == run for i in range(len(s) - 4))]
            assert owner == min(has)


def test_similar_documents_form_groups(docs, texts):
    sets = {}
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.group_similar(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_benchmark_hits_map_to_the_original(spark):
    item = "One two, three four five six seven eight nine ten eleven twelve thirteen fourteen"
    benchmark = spark.createDataFrame([(1, item), (2, "Tiny item!"), (3, None), (None, "a")], "item_id long, text string")
    rows = [(1, f"Before -- {item.upper()}\n after"), (2, "a tiny... ITEM"), (3, "tiny é item"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.row.doc_id: r for r in decontamination.find_benchmark(docs, benchmark).collect()}
    assert [(got[i].n_words, got[i].n_hit, got[i]["items"], got[i].contaminated) for i in range(1, 6)] == [
        (16, 14, ["1"], True), (3, 2, ["2"], True), (3, 0, [], False), (0, 0, [], False), (0, 0, [], False)
    ]
    span = got[1].spans[0]
    assert rows[0][1][span.start:span.end] == item.upper()


def test_language_model_is_a_distribution_and_separates(spark):
    # Made-up languages with different letters.
    rows = [(i, " ".join(["abba", "baab"] * 5) if i % 2 else " ".join(["xyzz", "zyx"] * 5), "ab" if i % 2 else "xy") for i in range(40)]
    docs = spark.createDataFrame([*rows, (40, None, None), (41, "12 !", "ab"), (42, "abab", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_id.identify(docs, docs).collect()}
    assert all(got[i].lang_pred == rows[i][2] for i in range(40)) and got[42].lang_pred == "ab"
    assert (got[40].lang_pred, got[41].lang_pred, got[40].score) == ("und", "und", 0)
    runs, n = np.unique(np.array([[97, 98, 99, 100], [97, 98, 99, 101], [97, 97, 97, 97]]) @ [1 << 24, 1 << 16, 256, 1], return_counts=True)
    bits = language_id.fit(["ab"], np.zeros(len(runs), np.int64), runs, 5.0 * n).bits
    assert np.allclose(np.exp2(-bits.reshape(-1, 256)).sum(1), 1, atol=1e-4)
    assert {r.lang_pred for r in language_id.identify(docs, docs.limit(0)).collect()} == {"und"}


def test_quality_features_ignore_the_texts_around():
    texts = ["one", "one", "two one", "one two three", "three four three", None, "", "three", "three three"]

    def places(some: list[str | None]) -> list[list[int]]:
        return [row.tolist() for *_, found in quality.features(pa.array(some, pa.string()), pa.nulls(len(some))) for row in found]

    assert places(texts) == [row for text in texts for row in places([text])]


def test_quality_on_held_out_texts(spark):
    draw = random.Random(1)
    rows = []
    for i in range(400):  # made-up junk is shouted
        text = " ".join("".join(draw.choice("abcdefg") for _ in range(5)) for _ in range(40))
        rows.append((i, text.upper() + "!!" if i % 4 == 0 else text, 250))
    docs = spark.createDataFrame([*rows, (400, None, None), (401, "", 0)], "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(300)], "doc_id long, quality int")
    got = {r.row.doc_id: r for r in quality.score_quality(docs, labels).collect()}
    assert np.mean([got[i].predicted == int(i % 4 != 0) for i in range(300, 400)]) > 0.97
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.score for r in quality.score_quality(docs, labels.limit(0)).collect()} == {1.0}


def test_pieces_equal_the_library(docs, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=model_path("piece_bpe_32k.model"))
    for r in piece_codec.encode_pieces(docs, model_path("piece_bpe_32k.model")).collect():
        assert r.piece_ids == model.encode(texts[r.doc_id])
        assert (r.n_pieces, r.decoded) == (len(r.piece_ids), model.decode(r.piece_ids))


def plain_count(text: str, scores: dict[str, float], unknown: float) -> int:
    """Pieces of the best split of a whole text, found without cutting it into words."""
    text = "▁" + text.replace(" ", "▁") if text else ""
    longest = max(map(len, scores))
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        found = None
        for start in range(max(0, end - longest), end):
            if text[start:end] in scores:
                total = best[start][0] + scores[text[start:end]], best[start][1] + 1
                if found is None or total[0] > found[0] + 1e-9:
                    found = total
        if text[end - 1] not in scores and (found is None or best[end - 1][0] + unknown > found[0]):
            found = best[end - 1][0] + unknown, best[end - 1][1] + len(text[end - 1].encode())
        best.append(found)
    return best[-1][1]


def test_piece_counts_equal_those_of_whole_texts(spark, docs, texts):
    vocabulary = token_count.read_vocabulary(model_path("piece_bpe_32k.model"))
    scores = dict(vocabulary)
    indented = ["x       y", "    if a:\n        return  b", "   ", " a", "a  ", "▁ ▁"]  # made-up code and stray blanks
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(indented)], "doc_id long, text string")
    texts = texts | {1000 + i: t for i, t in enumerate(indented)}
    unknown = min(scores.values()) - token_count.UNKNOWN_PENALTY
    for r in token_count.count_tokens(docs.select("doc_id", "text").union(more), vocabulary).collect():
        assert r.n_tokens == plain_count(texts[r.doc_id], scores, unknown), texts[r.doc_id][:80]


def test_words_share_stems_only_where_ids_stay_the_same():
    path = model_path("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    assert encoder.folds
    words = [p + chr(c) + q for c in range(0x21, 0x250) for p in ("", "a", "'") for q in (".", "'s", "!'", "-b")]
    words += ["T\u0308.", "H\u0331,", "\u212a.", "\u03a3\u03a3.", "<|endoftext|>.", "DON'T'", "a<|startoftext|>b.", "\x85.", "\u20ac."]
    tokenizer = Tokenizer.from_file(path)
    for word, found in zip(words, encoder.encode(pa.array(words)), strict=True):
        assert found == b"".join(i.to_bytes(4, "little") for i in tokenizer.encode(word, add_special_tokens=False).ids), word


def test_new_words_are_encoded_many_at_a_time():
    path = model_path("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    tokenizer, seen = encoder.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            seen.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    letters = "aeioubdfgklmnprst\u00e9\u00df"
    words = [a + b + c + "na" for a in letters for b in letters for c in letters]
    found = encoder.encode(pa.array(words))
    assert len(seen) < len(words) / 100
    assert found == [np.array(tokenizer.encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in words]


def test_a_full_memory_changes_no_ids(texts, monkeypatch):
    monkeypatch.setattr(token_files, "MEMORY", 2000)
    monkeypatch.setattr(token_files, "TOGETHER", 500)
    path = model_path("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    batch = pa.record_batch([pa.array([*texts.values(), None, ""])], ["text"])
    portions = list(token_files._portions(batch))
    assert len(portions) > 10 and pa.Table.from_batches(portions) == pa.Table.from_batches([batch])
    found = [ids for some in portions for ids in encoder.encode(some["text"].fill_null(""))]
    tokenizer = Tokenizer.from_file(path)
    assert found == [
        np.array(tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in batch["text"].to_pylist()
    ]


def test_token_files_come_back(spark, docs, texts, scratch):
    path = model_path("word_bpe_49k.json")
    token_files.write_tokens(docs, f"{scratch}/ids", path, 1)
    tokenizer, start = Tokenizer.from_file(path), 0
    for r in token_files.read_tokens(spark, f"{scratch}/ids").orderBy("doc_id").collect():
        ids = [*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 1]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_packed_ids_of_every_length():
    ids = np.concatenate((np.arange(70_000), np.full(9, 7), [2**32 - 1])).astype(np.uint32)
    assert (token_files.unpack(*token_files.pack(ids), len(ids)) == ids).all()


def test_empty_tables(docs, spark, scratch):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    token_files.write_tokens(none, f"{scratch}/ids", model_path("word_bpe_49k.json"), 1)
    for result in (
        sharding.shard_by_bytes(none, 8), exact_dedup.mark_copies(none), passages.drop_repeats(none), shingle_join.group_similar(none),
        decontamination.find_benchmark(none, benchmark), language_id.identify(none, none), quality.score_quality(none, labels),
        piece_codec.encode_pieces(none, model_path("piece_bpe_32k.model")), token_files.read_tokens(spark, f"{scratch}/ids"),
    ):
        assert result.count() == 0
