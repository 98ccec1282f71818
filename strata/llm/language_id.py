"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to ``ORDER`` bytes long, counted
over training texts and then frozen.  A context predicts the bytes it has seen
in proportion to their counts and keeps an escape probability for all others,
which the next shorter context shares out.  The language whose tree codes a
text in the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import text_blocks, text_buffer

#: Longest context, in bytes.
ORDER = 3
#: At most about this many training documents per language.
TRAINING_DOCS = 2000
#: Full-length contexts seen less often than this in training are left out of the trees.
LEAST_COUNT = 4
#: The answer for a text without letters.
UNDETERMINED = "und"


def contexts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """For each byte of the texts the byte 1, 2 and 3 places before it in the same text; blanks before its start."""
    found = []
    for back in range(1, ORDER + 1):
        before = np.full(len(data), 32, np.uint8)
        before[back:] = data[:-back]
        for i in range(back):
            at = offsets[:-1] + i
            before[at[at < len(data)]] = 32
        found.append(before)
    return found


@dataclass
class Model:
    """Frozen trees of all languages.

    ``pairs`` maps the last two bytes to a class, ``rows`` maps class and third
    byte to the longest context in the trees, and ``bits[context * 256 + byte]``
    has the code length of a byte there in each language.
    """

    langs: list[str]
    pairs: np.ndarray
    rows: np.ndarray
    bits: np.ndarray

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits per text and language."""
        one, two, three = contexts(data, offsets)
        place = self.rows[self.pairs[two.astype(np.int32) << 8 | one] << 8 | three] << 8 | data
        total = np.zeros((len(offsets) - 1, len(self.langs)))
        full = np.flatnonzero(np.diff(offsets))
        for k in range(len(self.langs) if len(full) else 0):
            total[full, k] = np.add.reduceat(self.bits[k].take(place), offsets[full], dtype=np.float64)
        return total


def _predict(of: np.ndarray, byte: np.ndarray, n: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities of each byte in each context; ``shorter`` has those of the next shorter context."""
    seen = np.zeros(shorter.shape, np.float32)
    np.add.at(seen, (of, byte), n)
    unseen = seen == 0
    total, kinds = seen.sum(1), 256 - unseen.sum(1)
    rest = (shorter * unseen).sum(1)
    escape = np.where(rest > 0, kinds, 0)
    escape = np.where(total == 0, 1, escape / np.maximum(total + escape, 1))
    share = np.divide(escape, rest, out=np.zeros_like(rest), where=rest > 0)
    known = np.divide(1 - escape, total, out=np.zeros_like(rest), where=total > 0)
    return seen * known[:, None] + shorter * unseen * share[:, None]


def fit(langs: list[str], which: np.ndarray, runs: np.ndarray, counts: np.ndarray) -> Model:
    """Trees from how often (``counts``) each run of four bytes occurs in the language ``langs[which]``."""
    known, row_of, first = [], [], [0]
    for order in range(ORDER + 1):
        seen, at = np.unique(runs >> 8 & (1 << 8 * order) - 1, return_inverse=True)
        if order == ORDER:
            keep = np.bincount(at, counts, len(seen)) >= LEAST_COUNT
            seen, at = seen[keep], np.where(keep, np.cumsum(keep) - 1, -1)[at]
        known.append(seen)
        row_of.append(at)
        first.append(first[-1] + len(seen))
    bits = np.zeros((len(langs), first[-1] * 256), np.float32)
    for k in range(len(langs)):
        shorter = np.full((1, 256), 1 / 256, np.float32)
        for order in range(ORDER + 1):
            if order:
                shorter = shorter[np.searchsorted(known[order - 1], known[order] & (1 << 8 * (order - 1)) - 1)]
            own = (which == k) & (row_of[order] >= 0)
            shorter = _predict(row_of[order][own], runs[own] & 255, counts[own], shorter)
            bits[k, first[order] * 256:first[order + 1] * 256] = -np.log2(shorter).ravel()
    single = np.zeros(256, np.int32)
    single[known[1]] = first[1] + np.arange(len(known[1]))
    pairs = np.tile(len(known[2]) + np.arange(256, dtype=np.int32), 256)
    pairs[known[2]] = np.arange(len(known[2]))
    rows = np.repeat(np.concatenate((first[2] + np.arange(len(known[2])), single)).astype(np.int32), 256)
    rows[np.searchsorted(known[2], known[3] & 0xFFFF) << 8 | known[3] >> 16] = first[3] + np.arange(len(known[3]))
    return Model(langs, pairs, rows, bits)


def training_runs(docs: DataFrame, id_col: str, text_col: str, lang_col: str, most: int) -> DataFrame:
    """How often each run of four bytes occurs per language, over at most about ``most`` whole documents of each."""
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")
    ).filter("text IS NOT NULL AND lang IS NOT NULL")
    shares = rows.groupBy("lang").agg((F.lit(float(most)) / F.count("*")).alias("share"))  # one row per language
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / float(1 << 20)
    picked = rows.join(F.broadcast(shares), "lang").filter(draw < F.col("share")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for lang in sorted(set(langs)):
                data, offsets = text_buffer(batch["text"].filter(pa.array(langs == lang)))
                one, two, three = (x.astype(np.int64) for x in contexts(data, offsets))
                runs, n = np.unique(three << 24 | two << 16 | one << 8 | data, return_counts=True)
                yield pa.record_batch([pa.array([lang] * len(runs), pa.string()), runs, n], ["lang", "run", "n"])

    return picked.mapInArrow(count, "lang string, run bigint, n bigint").groupBy("lang", "run").agg(F.sum("n").alias("n"))


_LOADED: dict[str, object] = {}


def _model_of(runs: Broadcast) -> Model:
    """This worker's trees of the broadcast counts, built once."""
    if _LOADED.get("runs") is not runs.value:
        _LOADED.update(runs=runs.value, model=fit(*runs.value))
    return _LOADED["model"]


def identify(
    docs: DataFrame, training: DataFrame, most: int = TRAINING_DOCS,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """Each row of ``docs`` with ``lang_pred``, a language of ``training``, and ``score``, its probability from 0 to 1.

    Only the text decides. Ties go to the language first in the alphabet.
    NULL texts, texts without a letter, and all texts if there is nothing to
    learn from get "und" and 0. Repeated rows are each judged; an empty table gives no rows. Training
    counts go through the driver; their size is bounded by ``most`` documents per language.
    """
    learned = training_runs(training, id_col, text_col, lang_col, most).toArrow()
    langs = sorted(set(learned["lang"].to_pylist()))
    which = pc.index_in(learned["lang"], pa.array(langs, pa.string())).to_numpy().astype(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(
        (langs, which, learned["run"].to_numpy(), learned["n"].to_numpy())
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model_of(shared) if langs else None
        for batch in batches:
            found = [UNDETERMINED] * len(batch)
            score = np.zeros(len(batch))
            for first, last, data, offsets in text_blocks(batch["text"]) if langs else ():
                bits = model.code_lengths(data, offsets)
                best = bits.argmin(1)
                share = 1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1)
                for i, text in enumerate(batch["text"][first:last].to_pylist()):
                    if text and any(map(str.isalpha, text)):
                        found[first + i], score[first + i] = langs[best[i]], share[i]
            yield pa.record_batch([batch["doc_id"], pa.array(found, pa.string()), score], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
