"""How many pieces a unigram tokenizer makes of a text, without making them.

A unigram tokenizer splits a word into the pieces with the highest total score.
One Aho-Corasick pass lists the pieces that end at each place; for each place
only the best score so far and its number of pieces are kept.  Of equal
scores the split whose last piece is longest wins, as in the public unigram tokenizers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.memo import Memo

BLANK = "▁"
#: What a character outside the vocabulary costs below the lowest score.
UNKNOWN_PENALTY = 10.0
#: Pieces have blanks at their start only, so words are counted apart, each with all blanks before it.
WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Text pieces of a SentencePiece model file with their stored scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [
        (model.id_to_piece(i), model.get_score(i)) for i in range(model.vocab_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]


class Counter:
    """Counts pieces under a vocabulary of (piece, score); unknown characters count one piece per UTF-8 byte."""

    def __init__(self, vocabulary: list[tuple[str, float]]) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.words = Memo(self.best)

    def best(self, word: str) -> tuple[int, float]:
        """Pieces and total score of the best split of one word."""
        none = float("-inf")
        scores, counts = [0.0] + [none] * len(word), [0] * (len(word) + 1)
        done = 0
        for end, (length, score) in self._matches(word):
            if end > done:
                done = self._unknown(word, scores, counts, done, end - 1)
            total = scores[end - length] + score
            if total > scores[end]:
                scores[end], counts[end] = total, counts[end - length] + 1
        self._unknown(word, scores, counts, done, len(word))
        return counts[-1], scores[-1]

    def _matches(self, word: str) -> Iterator[tuple[int, tuple[int, float]]]:
        """Matches by end (exclusive), the longest first."""
        return ((end + 1, found) for end, found in self.automaton.iter(word))

    def _unknown(self, word: str, scores: list[float], counts: list[int], done: int, upto: int) -> int:
        """Settle the places after ``done`` up to ``upto``, whose matches have all been seen."""
        for end in range(max(done, 1), upto + 1):
            char = word[end - 1]
            if char not in self.single and scores[end - 1] + self.unknown > scores[end]:
                scores[end], counts[end] = scores[end - 1] + self.unknown, counts[end - 1] + len(char.encode())
        return upto + 1

    def count(self, text: str) -> tuple[int, float]:
        """Pieces and total score of a whole text."""
        found = [self.words[w] for w in WORD.findall(BLANK + text.replace(" ", BLANK))] if text else []
        return sum(n for n, _ in found), sum((s for _, s in found), 0.0)


_LOADED: dict[str, object] = {}


def _counter_of(vocabulary: object) -> Counter:
    """This worker's counter of a broadcast vocabulary, built once."""
    if _LOADED.get("vocabulary") is not vocabulary.value:
        _LOADED.update(vocabulary=vocabulary.value, counter=Counter(vocabulary.value))
    return _LOADED["counter"]


def count_tokens(
    docs: DataFrame, vocabulary: list[tuple[str, float]], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``n_tokens`` and total ``score`` of every row's whole text.

    NULL and empty texts have no tokens and score 0. Repeated rows are each
    counted; an empty table gives no rows. Other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter_of(shared)
        for batch in batches:
            found = [counter.count(text or "") for text in batch["text"].to_pylist()]
            yield pa.record_batch(
                [batch["doc_id"], pa.array([n for n, _ in found], pa.int64()), pa.array([s for _, s in found], pa.float64())],
                ["doc_id", "n_tokens", "score"],
            )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(count, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, score double")
