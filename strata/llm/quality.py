"""Text quality by a factorisation machine.

Features are the text's hashed words, each weighing one part of the whole, and
one bin for each of a few statistics of its structure and its metadata.  Every
feature has a weight and a short vector; the score adds the weights and the
products of all pairs of vectors.  The pairs take linear time, since the sum
over all pairs is half of (square of the sum - sum of the squares).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from strata.llm.words import byte_values, hash_words, text_blocks

WORD_BITS = 14
FACTORS = 4
BINS = 16
#: At most about this many labelled documents train the model.
TRAINING_DOCS = 4000
#: A text is good from this score on.
THRESHOLD = 0.7

_ADDED = [StructField("score", DoubleType()), StructField("predicted", IntegerType())]
_WORDS = byte_values(lower=True)
_LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_CLASSES = {
    "upper": np.array([65 <= b <= 90 for b in range(256)]),
    "digit": np.array([48 <= b <= 57 for b in range(256)]),
    "line": np.arange(256) == 10,
    "symbol": ~_LETTERS & np.array([b > 32 and chr(b) not in "0123456789.,;:?'\"()-" for b in range(256)]),
}
STATISTICS = ("n_words", "word_length", *_CLASSES, "stutter", "n_chars")
SIZE = (1 << WORD_BITS) + BINS * len(STATISTICS)


def _share_bin(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """0 for none, then finer bins for small shares."""
    share = part / np.maximum(whole, 1)
    return np.where(part == 0, 0, 1 + np.minimum(np.sqrt(share) * (BINS - 1), BINS - 2)).astype(np.int64)


def _log_bin(n: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(n, 0) + 1), BINS - 1).astype(np.int64)


def _totals(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``marks`` over each text's bytes."""
    out = np.zeros(len(offsets) - 1, np.int64)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        out[full] = np.add.reduceat(marks, offsets[full], dtype=np.int64)
    return out


def features(texts: pa.Array, n_chars: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts: first text, word features, word bounds per text, and one feature per text and statistic."""
    recorded = n_chars.cast(pa.int64()).fill_null(-1).to_numpy(zero_copy_only=False)
    for first, last, data, offsets in text_blocks(texts):
        hashes, bounds = hash_words(data, offsets, _WORDS)
        n_bytes, n_words = np.diff(offsets), np.diff(bounds)
        place = np.arange(len(hashes)) - np.repeat(bounds[:-1], n_words)  # of each word in its own text
        again = np.zeros(len(hashes) + 1, np.int64)
        for back in (1, 2, 3):
            again[1 + back:] |= (hashes[back:] == hashes[:-back]) & (place[back:] >= back)
        again = np.cumsum(again)
        bins = [_log_bin(n_words), np.minimum(n_bytes // np.maximum(n_words, 1), BINS - 1)]
        bins += [_share_bin(_totals(marks[data], offsets), n_bytes) for marks in _CLASSES.values()]
        bins += [_share_bin(again[bounds[1:]] - again[bounds[:-1]], n_words)]
        chars = recorded[first:last]
        bins += [np.where(chars < 0, BINS - 1, np.minimum(_log_bin(chars), BINS - 2))]
        places = (1 << WORD_BITS) + BINS * np.arange(len(bins)) + np.stack(bins, axis=1)
        yield first, (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), bounds, places


class Machine:
    """Weights: column 0 of ``table`` is linear, the others are the feature vectors."""

    def __init__(self, bias: float, table: np.ndarray) -> None:
        self.bias, self.table = bias, table

    def scores(self, words: np.ndarray, bounds: np.ndarray, places: np.ndarray) -> np.ndarray:
        n = np.diff(bounds)
        sums, squares = self.table[places].sum(1), (self.table[places][:, :, 1:] ** 2).sum((1, 2))
        full = np.flatnonzero(n)
        if len(full):
            sums[full] += np.add.reduceat(self.table[words], bounds[full], axis=0) / n[full, None]
            norms = (self.table[:, 1:] ** 2).sum(1)
            squares[full] += np.add.reduceat(norms[words], bounds[full]) / n[full] ** 2
        return _sigmoid(self.bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(1) - squares) / 2)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(texts: pa.Array, n_chars: pa.Array, labels: np.ndarray, steps: int = 120, rate: float = 0.08) -> Machine:
    """A machine trained on all given texts at every step, with Adam's step sizes."""
    rows, columns, values, start = [], [], [], 0
    for _, words, bounds, places in features(texts, n_chars):
        n = len(places)
        of = np.repeat(np.arange(n), np.diff(bounds))
        pairs, count = np.unique(of << WORD_BITS | words, return_counts=True)
        rows += [start + (pairs >> WORD_BITS), np.repeat(start + np.arange(n), places.shape[1])]
        columns += [pairs & (1 << WORD_BITS) - 1, places.ravel()]
        values += [count / np.diff(bounds)[pairs >> WORD_BITS], np.ones(places.size)]
        start += n
    row, column = np.concatenate(rows), np.concatenate(columns)
    value = np.concatenate(values).astype(np.float32)[:, None]
    by_row, by_column = np.argsort(row, kind="stable"), np.argsort(column, kind="stable")
    row_starts = np.flatnonzero(np.diff(row[by_row], prepend=-1))
    column_starts = np.flatnonzero(np.diff(column[by_column], prepend=-1))
    used = column[by_column][column_starts]
    # Entries in text order for the scores and in feature order for the gradients.
    r_column, r_value = column[by_row], value[by_row]
    c_row, c_column, c_value = row[by_column], column[by_column], value[by_column]

    table = np.random.default_rng(0).normal(0, 0.05, (SIZE, 1 + FACTORS)).astype(np.float32)
    table[:, 0] = 0
    bias = float(np.log((labels.mean() + 0.01) / (1.01 - labels.mean())))
    first, second = np.zeros_like(table), np.zeros_like(table)
    for step in range(1, steps + 1):
        parts = table[r_column] * r_value
        sums = np.add.reduceat(parts, row_starts, axis=0)
        squares = np.add.reduceat((parts[:, 1:] ** 2).sum(1), row_starts)
        error = _sigmoid(bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(1) - squares) / 2) - labels
        slopes = sums[c_row]
        slopes[:, 0] = 1
        slopes[:, 1:] -= table[c_column][:, 1:] * c_value
        gradient = np.zeros_like(table)
        gradient[used] = np.add.reduceat(slopes * c_value * error[c_row, None].astype(np.float32), column_starts, axis=0)
        gradient = gradient / len(labels) + 1e-5 * table
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        table = table - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
        bias -= rate * float(error.mean())
    return Machine(bias, table.astype(np.float32))


def score_quality(
    docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS,
    id_col: str = "doc_id", text_col: str = "text", chars_col: str = "n_chars", label_col: str = "quality",
) -> DataFrame:
    """Each row of ``docs``, as the struct ``row``, with ``score``, the probability of label 1, and ``predicted``, 1 from ``THRESHOLD`` on.

    ``labels`` (id and 0 or 1) says which rows may train the model. At most
    about ``most`` of them do, picked by id; they pass through the driver. Rows without a label or id do not
    train. NULL and empty texts are scored by their statistics. Without any label every score is 1. Repeated
    rows are each scored; an empty table gives no rows.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("label")).dropna()
    share = most / max(1, known.count())
    drawn = known.filter(F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    sample = docs.select(
        F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("text"), F.col(chars_col).cast("long").alias("n_chars")
    ).join(F.broadcast(drawn), "_id").toArrow().sort_by([("_id", "ascending"), ("label", "ascending")])
    machine = None
    if len(sample):
        sample = sample.combine_chunks()
        machine = fit(sample["text"].chunk(0), sample["n_chars"].chunk(0), sample["label"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.ones(len(batch))
            if shared.value is not None:
                text, chars = (pc.struct_field(batch["row"], c) for c in (text_col, chars_col))
                for first, words, bounds, places in features(text, chars):
                    out[first:first + len(places)] = shared.value.scores(words, bounds, places)
            yield pa.record_batch([batch["row"], out, (out >= THRESHOLD).astype(np.int32)], ["row", "score", "predicted"])

    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(score, StructType([*rows.schema, *_ADDED]))
