"""Toxic texts by a small convolutional network.

Each word has a short vector, found by the word's hash.  Filters of several
widths run over the vectors of neighbouring words, and each filter's largest
answer in the text goes into the score, so one insult counts as much in a
long text as in a short one.

All labelled texts take part in learning.  Their hashed words are stored once; each
training step adds up the gradients of its share of the texts where they lie, and only the sums
reach the Spark driver.  Thresholds are set for each language on the labelled
texts that did not train the network; the language is told from the text.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from strata.llm.words import byte_values, hash_words, text_blocks
from strata.session import new_run_dir

#: Hashes of this many bits tell words apart.
WORD_BITS = 22
#: Words in fewer labelled texts than this, or in a smaller share of them, have nothing to say. The share bounds the network's size.
LEAST_SEEN, LEAST_SHARE = 3, 1e-4
VECTOR = 8
WIDTHS = (1, 2, 3)
#: Filters of each width.
FILTERS = 6
#: Labelled texts are dealt into this many parts. Each step of the training takes one of them.
PARTS = 10
#: The last parts set the thresholds instead.
HELD_BACK = 2
#: A language needs this many texts of either label for a threshold of its own.
LEAST_TEXTS = 10
EPOCHS = 2
#: Thresholds lie between bins of this many equal ranges of the network's output.
BINS = 1 << 14
#: A text is toxic from this score on.
THRESHOLD = 0.5
#: Words looked at together; bounds the memory that one very long text takes.
CHUNK = 1 << 17

_ADDED = [StructField("score", DoubleType()), StructField("predicted", IntegerType())]
#: Words are runs of letters, digits and all non-ASCII characters.
_WORDS = byte_values(lower=True)
_WORDS[[b for b in range(128) if not chr(b).isalnum()]] = 0
#: Stands for unknown words and for the place behind a text's last word; its vector stays 0.
_NONE = 0


def word_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of texts: first text, hashes of its words, and each text's bounds among them."""
    for first, _, data, offsets in text_blocks(texts):
        hashes, bounds = hash_words(data, offsets, _WORDS)
        yield first, (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int32), bounds


class Network:
    """Word vectors, one array of filters for each width, the weights of their answers, and thresholds.

    ``numbers`` gives for each hash the word's row in ``vectors``; all methods take rows.
    """

    def __init__(self, numbers: np.ndarray, vectors: np.ndarray) -> None:
        draw = np.random.default_rng(1)
        self.numbers, self.vectors = numbers, vectors
        self.filters = [draw.normal(0, 0.3, (w, VECTOR, FILTERS)).astype(np.float32) for w in WIDTHS]
        for part in self.filters:
            part[:, 0] = np.abs(part[:, 0])  # every filter starts by looking for suspicious words
        self.shift = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.weights = np.full(len(WIDTHS) * FILTERS, 0.3, np.float32)
        self.bias = np.zeros(1, np.float32)
        self.langs = np.zeros((len(vectors), 1), np.float32)  # per word, how well it fits each language
        self.thresholds = np.zeros(1, np.float32)

    def answers(self, words: np.ndarray, bounds: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Each filter's largest answer in each text, and the word at which it starts if ``places``."""
        n = np.diff(bounds)
        best = np.full((len(n), len(self.shift)), -np.inf, np.float32)
        best[n == 0] = 0
        where = np.zeros(best.shape, np.int64) if places else None
        ends = np.repeat(bounds[1:], n)
        for start in range(0, len(words), CHUNK):
            stop = min(start + CHUNK, len(words))
            at = np.arange(start, stop)
            found = np.zeros((stop - start, len(self.shift)), np.float32)
            for k in range(max(WIDTHS)):
                word = np.where(at + k < ends[start:stop], words[np.minimum(at + k, len(words) - 1)], _NONE)
                vectors = self.vectors[word]
                for i, width in enumerate(WIDTHS):
                    if k < width:
                        found[:, i * FILTERS:(i + 1) * FILTERS] += vectors @ self.filters[i][k]
            first = int(np.searchsorted(bounds, start, "right")) - 1
            last = int(np.searchsorted(bounds, stop, "left"))
            texts = first + np.flatnonzero(n[first:last])
            top = np.maximum.reduceat(found, np.maximum(bounds[texts] - start, 0), axis=0)
            if places:
                of = np.searchsorted(texts, np.searchsorted(bounds, at, "right") - 1)
                for f in range(found.shape[1]):
                    hits = np.flatnonzero(found[:, f] == top[of, f])
                    text, one = np.unique(of[hits], return_index=True)
                    better = top[text, f] > best[texts[text], f]
                    where[texts[text[better]], f] = at[hits[one[better]]]
            best[texts] = np.maximum(best[texts], top)
        return best, where

    def logits(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.tanh(self.answers(words, bounds)[0] + self.shift) @ self.weights + self.bias[0]

    def languages(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The number of the language that each text's words fit best."""
        total = np.zeros((len(bounds) - 1, self.langs.shape[1]))
        full = np.flatnonzero(np.diff(bounds))
        for k in range(total.shape[1] if len(full) else 0):
            total[full, k] = np.add.reduceat(self.langs[:, k][words], bounds[full], dtype=np.float64)
        return total.argmax(1)

    def scores(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """From 0 to 1; each language's threshold lies at ``THRESHOLD``."""
        above = self.logits(words, bounds) - self.thresholds[self.languages(words, bounds)]
        return 1 / (1 + np.exp(-np.clip(above.astype(np.float64), -30, 30)))


class Texts(NamedTuple):
    """Some labelled texts: all words, each text's bounds among them, label, language (-1: unknown) and part."""

    words: np.ndarray
    bounds: np.ndarray
    labels: np.ndarray
    langs: np.ndarray
    parts: np.ndarray


#: Makes numbered rows of numbers from some texts. Rows of the same number are added up over all texts.
Work = Callable[[Texts], tuple[np.ndarray, np.ndarray]]
#: Runs such work, giving rows of some width, over the texts of some parts; only sums that start with at least the last number are wanted.
Total = Callable[[Work, int, Collection[int], float], tuple[np.ndarray, np.ndarray]]
_ANY = -np.inf


def _count(trained: Collection[int], n_langs: int, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Per word: training texts with it, toxic ones among them, and how often each language has it. Row ``1 << WORD_BITS`` counts texts."""
    n = np.diff(texts.bounds)
    trains = np.isin(texts.parts, list(trained))
    rows, word = np.unique(texts.words, return_inverse=True)
    of = np.repeat(np.arange(len(n)), n)
    pairs = np.unique(of << WORD_BITS | word)
    of_pair, own = pairs >> WORD_BITS, pairs & (1 << WORD_BITS) - 1
    columns = [np.bincount(own, weights[of_pair], len(rows)) for weights in (trains, trains * texts.labels)]
    columns += [np.bincount(word[texts.langs[of] == k], minlength=len(rows)) for k in range(n_langs)]
    whole = np.zeros((1, len(columns)))
    whole[0, :2] = trains.sum(), texts.labels[trains].sum()
    return np.append(rows, 1 << WORD_BITS), np.concatenate((np.stack(columns, axis=1), whole))


def _sum_answers(net: Network, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The sum of each filter's answers, and the number of texts."""
    best = net.answers(net.numbers[texts.words], texts.bounds)[0]
    return np.zeros(1, np.int64), np.append(best.sum(0, dtype=np.float64), len(best))[None]


def _slopes(net: Network, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Summed gradients: a row for each word's vector, then all other weights and the number of texts in rows of the same width."""
    words, bounds = net.numbers[texts.words], texts.bounds
    best, where = net.answers(words, bounds, places=True)
    squashed = np.tanh(best + net.shift)
    error = (1 / (1 + np.exp(-(squashed @ net.weights + net.bias[0]))) - texts.labels).astype(np.float32)
    slope = error[:, None] * net.weights * (1 - squashed**2)
    slope_of_vectors = np.zeros_like(net.vectors)
    of_filters = []
    for i, part in enumerate(net.filters):
        own = slice(i * FILTERS, (i + 1) * FILTERS)
        of_filter = np.zeros_like(part)
        for k in range(len(part)):
            at = where[:, own] + k
            inside = at < bounds[1:, None]
            word = np.where(inside, words[np.minimum(at, len(words) - 1)], _NONE) if len(words) else np.zeros_like(at)
            of_filter[k] = np.einsum("tf,tfv->vf", slope[:, own], net.vectors[word])
            np.add.at(slope_of_vectors, word, slope[:, own, None] * part[k].T)
        of_filters.append(of_filter)
    slope_of_vectors[_NONE] = 0
    others = np.concatenate([g.ravel() for g in (error @ squashed, slope.sum(0), error.sum(keepdims=True), *of_filters)] + [[len(error)]])
    others = np.pad(others, (0, -len(others) % VECTOR)).reshape(-1, VECTOR)
    rows = np.flatnonzero(slope_of_vectors.any(1))
    return np.concatenate((rows, len(net.vectors) + np.arange(len(others)))), np.concatenate((slope_of_vectors[rows], others))


def _histogram(net: Network, reach: float, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Clean and toxic texts per told language and bin of the network's output, which lies within ``reach`` of 0."""
    words = net.numbers[texts.words]
    bins = ((net.logits(words, texts.bounds) / reach + 1) * (BINS / 2)).astype(np.int64).clip(0, BINS - 1)
    rows, at = np.unique(net.languages(words, texts.bounds) * BINS + bins, return_inverse=True)
    return rows, np.stack([np.bincount(at, 1 - texts.labels, len(rows)), np.bincount(at, texts.labels, len(rows))], axis=1)


def _cut(found: np.ndarray) -> float:
    """The edge between bins with the fewest errors, in the middle of the widest gap. ``found``: clean and toxic texts per bin."""
    clean, toxic = found.T
    errors = np.concatenate(([0], np.cumsum(toxic))) + np.concatenate((np.cumsum(clean[::-1])[::-1], [0]))
    best = np.flatnonzero(errors == errors.min())
    return float(max(np.split(best, np.flatnonzero(np.diff(best) > 1) + 1), key=len).mean())


def train(total: Total, parts: Mapping[int, int], n_langs: int, rate: float = 0.02) -> Network:
    """A network trained on the labelled texts that ``total`` reaches; ``parts`` tells how many each part has, if any."""
    trained = [p for p in parts if p < PARTS - HELD_BACK] or list(parts)
    n = sum(parts[p] for p in trained)
    rows, found = total(partial(_count, trained, n_langs), 2 + n_langs, parts, min(n, max(LEAST_SEEN, LEAST_SHARE * n)))
    everything = rows == 1 << WORD_BITS
    share = found[everything, 1].sum() / n
    rows, found = rows[~everything], found[~everything]
    numbers = np.zeros(1 << WORD_BITS, np.int32)
    numbers[rows] = 1 + np.arange(len(rows))

    # Words start with how many more toxic texts have them than chance explains, in damped standard deviations.
    vectors = np.random.default_rng(0).normal(0, 0.05, (1 + len(rows), VECTOR)).astype(np.float32)
    off = (found[:, 1] - found[:, 0] * share) / np.sqrt(found[:, 0] * share + 1)
    vectors[1:, 0] = np.sign(off) * np.log1p(np.abs(off))
    vectors[_NONE] = 0
    net = Network(numbers, vectors)
    if n_langs:
        fits = found[:, 2:] + 0.1
        net.langs = np.concatenate((np.zeros((1, n_langs)), np.log(fits / fits.sum(0)))).astype(np.float32)
    # Filters start centred and the bias at the labels' share, so that no weight has to make up for either.
    answers = total(partial(_sum_answers, net), len(net.shift) + 1, trained, _ANY)[1].sum(0)
    net.shift -= (answers[:-1] / answers[-1]).astype(np.float32)
    net.bias += np.float32(np.log((share + 0.01) / (1.01 - share)))

    weights = [net.vectors, net.weights, net.shift, net.bias, *net.filters]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    ends = np.cumsum([w.size for w in weights[1:]])
    for step in range(1, EPOCHS * len(trained) + 1):
        rows, found = total(partial(_slopes, net), VECTOR, [trained[step % len(trained)]], _ANY)
        slopes = np.zeros((len(net.vectors) + -(-(ends[-1] + 1) // VECTOR), VECTOR))
        slopes[rows] = found
        *others, last = np.split(slopes[len(net.vectors):].ravel(), ends)
        for w, m, v, g in zip(weights, first, second, [slopes[:len(net.vectors)], *others], strict=True):
            g = (g.reshape(w.shape) / last[0]).astype(np.float32)
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)

    judged = [p for p in parts if p not in trained] or trained
    reach = float(np.abs(net.weights).sum() + np.abs(net.bias[0])) + 1
    rows, found = total(partial(_histogram, net, reach), 2, judged, _ANY)
    bins = np.zeros((net.langs.shape[1] * BINS, 2))
    bins[rows] = found
    bins = bins.reshape(-1, BINS, 2)
    cuts = [_cut(own if own.sum(0).min() >= LEAST_TEXTS else bins.sum(0)) for own in bins]
    net.thresholds = ((np.array(cuts) / (BINS / 2) - 1) * reach).astype(np.float32)
    return net


def fit(texts: pa.Array, langs: np.ndarray, labels: np.ndarray) -> Network:
    """A network trained on labelled texts in memory; ``langs`` numbers their languages (-1: unknown)."""
    blocks = list(word_blocks(texts))
    bounds = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(block[2]) for block in blocks]))))
    words, dealt = np.concatenate([block[1] for block in blocks]), np.arange(len(labels)) % PARTS

    def total(work: Work, width: int, parts: Collection[int], least: float) -> tuple[np.ndarray, np.ndarray]:
        some = np.flatnonzero(np.isin(dealt, list(parts)))
        n = np.diff(bounds)[some]
        after = np.concatenate(([0], np.cumsum(n)))
        own = words[np.repeat(bounds[some] - after[:-1], n) + np.arange(after[-1])]
        rows, found = work(Texts(own, after, labels[some], langs[some], dealt[some]))
        return rows[found[:, 0] >= least], found[found[:, 0] >= least]

    return train(total, dict(enumerate(np.bincount(dealt).tolist())), int(langs.max()) + 1)


def _labelled_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The hashed words of every labelled row, with ``label``, ``lang`` and ``part``. ``docs``: ``_id``, ``text``, ``lang``.

    Labels grow with the texts, so they meet them in a shuffle at every size and never pass whole through the Spark driver.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, bounds in word_blocks(batch["text"]):
                some = batch.slice(first, len(bounds) - 1)
                raw = pa.Array.from_buffers(
                    pa.large_binary(), len(some), [None, pa.py_buffer(4 * bounds.astype(np.int64)), pa.py_buffer(words.astype("<i4"))]
                )
                yield pa.record_batch([some["_id"], some["lang"], raw.cast(pa.binary())], ["_id", "lang", "words"])

    schema = StructType([docs.schema["_id"], docs.schema["lang"]]).add("words", "binary")
    dealt = F.pmod(F.xxhash64("_id"), F.lit(PARTS)).cast("int").alias("part")
    return docs.mapInArrow(hashed, schema).join(labels.hint("shuffle_hash"), "_id").select("_id", "label", "lang", "words", dealt)


def _fit_stored(stored: DataFrame) -> Network | None:
    """A network trained on the stored rows of ``_labelled_words``; None if there are none."""
    spark = stored.sparkSession
    parts = {r.part: r["count"] for r in stored.groupBy("part").count().orderBy("part").collect()}
    if not parts:
        return None
    names = pa.array(sorted(r.lang for r in stored.select("lang").dropna().distinct().collect()), pa.string())

    def total(work: Work, width: int, parts: Collection[int], least: float) -> tuple[np.ndarray, np.ndarray]:
        shared = spark.sparkContext.broadcast(work)
        columns = [f"v{k}" for k in range(width)]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                raw = batch["words"].cast(pa.large_binary())
                bounds = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1] // 4
                words = np.frombuffer(raw.buffers()[2] or b"", "<i4")[bounds[0]:bounds[-1]]
                langs = pc.index_in(batch["lang"].cast(pa.string()), names).fill_null(-1).to_numpy(zero_copy_only=False)
                texts = Texts(words, bounds - bounds[0], batch["label"].to_numpy(), langs, batch["part"].to_numpy())
                rows, found = shared.value(texts)
                yield pa.record_batch([rows.astype(np.int64), *found.astype(np.float64).T], ["row", *columns])

        own = stored.filter(F.col("part").isin(list(parts))).select("words", "lang", "label", "part")
        sums = own.mapInArrow(run, ", ".join(["row long", *[f"{c} double" for c in columns]])).groupBy("row").agg(
            *[F.sum(c).alias(c) for c in columns]).filter(F.col("v0") >= least).toArrow()
        shared.destroy()
        return sums["row"].to_numpy(), np.stack([sums[c].to_numpy() for c in columns], axis=1)

    return train(total, parts, len(names))


def score_toxicity(
    docs: DataFrame, labels: DataFrame,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", label_col: str = "toxic",
) -> DataFrame:
    """Each row of ``docs``, as the struct ``row``, with ``score``, from 0 to 1, and ``predicted``, 1 from ``THRESHOLD`` on.

    ``labels`` (id and 0 or 1) says which rows train the network or set its thresholds: all that have a label do. Only those rows'
    languages are read. A score depends on the text alone. NULL and empty texts get the score of a text without any suspicious
    word. Without any label every score is 0. Repeated rows are each scored; an empty table gives no rows.
    """
    spark, path = docs.sparkSession, f"{new_run_dir(docs.sparkSession, 'toxicity')}/words"
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("label")).dropna()
    texts = docs.select(
        F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    # In a fixed order, so that gradients are added up alike each time.
    _labelled_words(texts, known).sortWithinPartitions("part", "_id").write.partitionBy("part").parquet(path)
    stored = spark.read.schema(StructType([*known.schema, texts.schema["lang"]]).add("words", "binary").add("part", "integer")).parquet(path)
    shared = spark.sparkContext.broadcast(_fit_stored(stored))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in batches:
            out = np.zeros(len(batch))
            if net is not None:
                for first, words, bounds in word_blocks(batch["row"].field(text_col)):
                    out[first:first + len(bounds) - 1] = net.scores(net.numbers[words], bounds)
            yield pa.record_batch([batch["row"], out, (out >= THRESHOLD).astype(np.int32)], ["row", "score", "predicted"])

    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(score, StructType([*rows.schema, *_ADDED]))
