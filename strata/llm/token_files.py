"""Token ids of a corpus in compact binary blocks, written in id order and read back.

A block ranks its ids by frequency, so the commonest get the smallest codes.  A
code takes one to four bytes.  Two bits in a separate control stream give its
length, and a control byte describes four codes, so numpy decodes
a block with table lookups instead of a loop.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: A block is closed once it has this many ids. Longer documents get a block of their own.
BLOCK_IDS = 1_000_000
#: Parts per shuffle partition into which documents are sorted.
FILES = 2
#: Texts are encoded together until they have this many bytes.
TOGETHER = 8_000_000
#: Bytes that a worker's known words may take, and what an entry takes besides its word and ids.
MEMORY, ENTRY_BYTES = 250_000_000, 170
#: A stem of ASCII and Latin letters up to U+024F that ends in a letter or digit, and punctuation after it. No character
#: of these combines with another. Left out are "<", which opens special tokens, and a last U+0130, whose small form ends in a mark.
PLAIN_WORD = re.compile(
    rb"((?:[!-;=-~]|[\xc3-\xc9][\x80-\xbf])*"
    rb"(?:[0-9A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]|\xc4[\x80-\xaf\xb1-\xbf]|[\xc5-\xc9][\x80-\xbf]))"
    rb"([!-/:;=-@\[-`{-~]*)"
)
#: The closing punctuation of a plain word.
CLOSING = bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "<")
#: A stem of nothing but letters, which the tokenizer never splits before it encodes them.
LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
#: So many stems of letters are encoded as one text.
JOINED = 500
#: The word pattern under which closing punctuation never joins the letters before it.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_LENGTHS = np.stack([np.arange(256) >> 2 * k & 3 for k in range(4)], axis=1).astype(np.uint8) + 1

BLOCK_TYPE = (
    "file int, block int, doc_ids array<bigint>, counts array<bigint>, n_ids bigint,"
    " ranked binary, control binary, data binary"
)


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Ids by rank, control bytes and data bytes."""
    if len(ids) and ids.max() < BLOCK_IDS:  # ids of a usual vocabulary are counted without sorting them
        counts, places = np.bincount(ids), ids
        ranked = np.arange(len(counts), dtype=np.uint32)
    else:
        ranked, places, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.zeros(len(counts), np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    codes = rank[places]
    lengths = np.ones(len(codes), np.uint8)
    for bits in (8, 16, 24):
        lengths += codes >= 1 << bits
    padded = np.zeros(-(-len(codes) // 4) * 4, np.uint8)
    padded[:len(codes)] = lengths - 1
    control = padded.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    data = codes.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < lengths[:, None]]
    return ranked[order].astype("<u4").tobytes(), control.astype(np.uint8).tobytes(), data.tobytes()


def unpack(ranked: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids of a packed block."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    ends = np.cumsum(lengths, dtype=np.int64)
    read = np.frombuffer(data + b"\0\0\0", np.uint8)
    starts = ends - lengths
    codes = read[starts].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(lengths > k)
        codes[longer] |= read[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(ranked, "<u4")[codes]


def split_word(word: bytes) -> tuple[bytes, bytes]:
    """A word's stem in small ASCII letters and its closing punctuation, or the word as it is where that could change its ids."""
    stem = word.rstrip(CLOSING)
    if stem.isalnum():  # ASCII letters and digits only: no need for the slower pattern
        return stem.lower(), word[len(stem):]
    found = PLAIN_WORD.fullmatch(word)
    return (found[1].lower(), found[2]) if found else (word, b"")


def _folds(tokenizer: Tokenizer) -> bool:
    """Whether the tokenizer lower-cases texts and always splits punctuation off a word's end."""
    parts = json.loads(tokenizer.to_str())
    steps = (parts["normalizer"] or {}).get("normalizers", [])
    splits = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        [s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"] and steps[1]["pattern"] == {"Regex": r"\s+"}
        and bool(splits) and splits[0]["type"] == "Split" and splits[0]["pattern"] == {"Regex": WORD_PATTERN}
    )


def _closing_ids(tokenizer: Tokenizer) -> np.ndarray | None:
    """For each id whether it ends a word, or None if the tokenizer does not mark words' ends."""
    suffix = json.loads(tokenizer.to_str())["model"].get("end_of_word_suffix")
    if not suffix:
        return None
    vocabulary = tokenizer.get_vocab()
    closing = np.zeros(1 + max(vocabulary.values()), bool)
    closing[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
    return closing


class WordEncoder:
    """Encodes whole texts word by word; right for tokenizers that never join what white space separates.

    Words that differ only in capitals and closing punctuation share their stem's ids if ``folds`` finds that
    the tokenizer lower-cases and splits punctuation off. Known words take up to about ``MEMORY`` bytes.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.folds = _folds(self.tokenizer)
        self.closing = _closing_ids(self.tokenizer) if self.folds else None
        self.known: dict[bytes, bytes] = {b"": b""}
        self.size = 0

    def _keep(self, words: list[bytes], ids: list[bytes]) -> None:
        self.known.update(zip(words, ids, strict=True))
        self.size += ENTRY_BYTES * len(words) + sum(map(len, words)) + sum(map(len, ids))

    def _encode_each(self, words: list[bytes]) -> None:
        found = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        self._keep(words, [array("I", e.ids).tobytes() for e in found])

    def _encode_joined(self, stems: list[bytes]) -> None:
        """Encode stems of letters many at a time, and cut the ids where words end."""
        groups = [stems[i:i + JOINED] for i in range(0, len(stems), JOINED)]
        found = self.tokenizer.encode_batch_fast([b" ".join(g).decode() for g in groups], add_special_tokens=False)
        for group, encoded in zip(groups, found, strict=True):
            ids = np.array(encoded.ids, "<u4")
            ends = 4 * (np.flatnonzero(self.closing[ids]) + 1)
            if len(ends) == len(group):
                raw = ids.tobytes()
                self._keep(group, [raw[a:b] for a, b in pairwise([0, *ends.tolist()])])
            else:
                self._encode_each(group)

    def learn(self, words: list[bytes]) -> None:
        """Encode new words in bulk."""
        if self.size > MEMORY:
            self.known, self.size = {b"": b""}, 0
        parts = list(map(split_word, words)) if self.folds else [(w, b"") for w in words]
        known = self.known
        new = [p for p in set(chain.from_iterable(parts)) if p not in known]
        if self.closing is not None:
            self._encode_joined([p for p in new if LETTERS.fullmatch(p)])
            new = [p for p in new if p not in known]
        self._encode_each(new)
        composed = [(w, known[stem] + known[tail]) for w, (stem, tail) in zip(words, parts, strict=True) if w not in known]
        self._keep([w for w, _ in composed], [ids for _, ids in composed])

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers. Each distinct word is looked up once."""
        split = pc.ascii_split_whitespace(texts)
        coded = pc.dictionary_encode(split.flatten())
        words = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.known.get, words))
        if None in found:
            self.learn([w for w, ids in zip(words, found, strict=True) if ids is None])
            found = [self.known[w] if ids is None else ids for w, ids in zip(words, found, strict=True)]
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts, places = np.cumsum(lengths) - lengths, coded.indices.to_numpy()
        sizes = lengths[places]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        at = np.repeat(starts[places] - ends[:-1], sizes) + np.arange(ends[-1])
        raw = np.frombuffer(b"".join(found), "<u4")[at].tobytes()
        bounds = 4 * ends[np.concatenate(([0], np.cumsum(pc.list_value_length(split).to_numpy())))]
        return [raw[a:b] for a, b in pairwise(bounds.tolist())]


_LOADED: dict[str, object] = {}


def _encoder_of(tokenizer: object) -> WordEncoder:
    """This worker's encoder of a broadcast tokenizer, built once."""
    if _LOADED.get("json") is not tokenizer.value:
        _LOADED.update(json=tokenizer.value, encoder=WordEncoder(tokenizer.value))
    return _LOADED["encoder"]


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``TOGETHER`` bytes of text, or of one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64))
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + TOGETHER, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def write_tokens(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every row's whole text, append ``end_id`` and write all ids to ``path`` in ascending id order.

    NULL counts as empty. Rows without an id come first; repeated rows are each
    written; an empty table writes an empty set of blocks. The tokenizer file is read on the driver.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()
    schema = pa.schema([
        ("file", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())),
        ("n_ids", pa.int64()), ("ranked", pa.binary()), ("control", pa.binary()), ("data", pa.binary()),
    ])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file, block = _encoder_of(shared), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        texts: list[bytes] = []
        size = 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            columns = [file, block, doc_ids, [len(t) // 4 for t in texts], len(ids), *pack(ids)]
            return pa.record_batch([pa.array([c], f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

        for batch in batches:
            for some in _portions(batch):
                for doc_id, ids in zip(some["doc_id"].to_pylist(), encoder.encode(some["text"].fill_null("")), strict=True):
                    doc_ids.append(doc_id)
                    texts.append(ids + end)
                    size += len(texts[-1]) // 4
                    if size >= BLOCK_IDS:
                        yield close()
                        doc_ids, texts, size, block = [], [], 0, block + 1
        if doc_ids:
            yield close()

    files = FILES * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    (
        rows.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(encode, BLOCK_TYPE).write.parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of written blocks in its place: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` as 32-bit numbers."""
    blocks = spark.read.schema(BLOCK_TYPE).parquet(path)
    before = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    # One small row per million ids.
    offsets = blocks.select("file", "block", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("offset"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                raw = unpack(row["ranked"], row["control"], row["data"], row["n_ids"]).astype("<u4").tobytes()
                ends = np.cumsum(row["counts"])
                starts = ends - row["counts"]
                yield pa.record_batch([
                    pa.array(row["doc_ids"], pa.int64()), starts + row["offset"], pa.array(row["counts"], pa.int64()),
                    pa.array([raw[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], pa.binary()),
                ], ["doc_id", "start", "n_tokens", "ids"])

    return blocks.join(offsets, ["file", "block"]).mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )

