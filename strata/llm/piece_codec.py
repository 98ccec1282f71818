"""SentencePiece merge-type (BPE) encoding by backtracking, and decoding.

Merging always starts with the best pair in the whole text.  The same result
can be found from left to right: take the longest piece at each place, accept
it only next to a piece that merging would have left apart from it, and step back when no
piece fits.  Places from which no continuation fits are marked and not tried
again.  One Aho-Corasick pass finds all pieces in a stretch of text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.memo import Memo

#: Stands for a blank in the pieces.
BLANK = "▁"
#: Pieces have blanks at their start only and no line ends, so these stretches are encoded apart.
STRETCH = re.compile(f"\n|{BLANK}*[^{BLANK}\n]+|{BLANK}+")


#: Rows encoded at a time.
ROWS = 1000


@dataclass
class Vocabulary:
    """Pieces by id ('' for ids that text never yields), merge order by id, ids of the 256 byte pieces."""

    pieces: list[str]
    ranks: list[int]
    byte_ids: list[int]

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """The vocabulary of a SentencePiece BPE model with byte fallback."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in ids]
        pieces = ["" if off else model.id_to_piece(i) for i, off in zip(ids, special, strict=True)]
        order = {s: k for k, s in enumerate(sorted({model.get_score(i) for i in ids}, reverse=True))}
        ranks = [order[model.get_score(i)] for i in ids]
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(BLANK in p.lstrip(BLANK) or "\n" in p for p in pieces):
            raise ValueError("pieces that span words or lines are not supported")
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError("the model has no byte pieces")
        return cls(pieces, ranks, byte_ids)


class Codec:
    """Encodes and decodes texts; keeps what it has worked out per stretch of text."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.pieces, self.ranks, self.byte_ids = vocabulary.pieces, vocabulary.ranks, vocabulary.byte_ids
        self.ids = {p: i for i, p in enumerate(self.pieces) if p}
        self.byte_of = {i: b for b, i in enumerate(self.byte_ids)}
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if self._split(piece, i):
                self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.apart = Memo(self._apart, 2_000_000)
        self.stretches = Memo(self._stretch)

    def merge(self, text: str) -> list[str]:
        """Merge pairs of neighbours in order, the leftmost of equals first, until none is left or one pair remains of a piece."""
        parts = list(text)
        while len(parts) > 1:
            best = min(
                ((self.ranks[i], k) for k in range(len(parts) - 1) if (i := self.ids.get(parts[k] + parts[k + 1])) is not None),
                default=None,
            )
            if best is None or len(parts) == 2 and parts[0] + parts[1] == text and text in self.ids:
                break
            k = best[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _split(self, piece: str, i: int) -> bool:
        """Note the two halves that merging joins last; false for a piece that merging never makes."""
        if len(piece) == 1:
            self.halves[i] = None
            return True
        parts = self.merge(piece)
        if len(parts) == 2:
            self.halves[i] = self.ids[parts[0]], self.ids[parts[1]]
        return len(parts) == 2

    def _apart(self, pair: tuple[int, int]) -> bool:
        """Whether merging leaves the two pieces apart: undo their merges, the latest first, and look across the border."""
        left, right = pair
        limit = len(self.ranks) * 2
        while True:
            joined = self.ids.get(self.pieces[left] + self.pieces[right])
            if joined is not None and 2 * self.ranks[joined] < limit:
                return False
            a, b = self.halves[left], self.halves[right]
            if a is None and b is None:
                return True
            if b is None or a is not None and self.ranks[left] > self.ranks[right]:
                limit, left = 2 * self.ranks[left], a[1]  # of equal merges the left one comes first
            else:
                limit, right = 2 * self.ranks[right] + 1, b[0]

    def encode_stretch(self, text: str) -> list[int]:
        """The ids of a stretch without inner blanks."""
        starts: list[list[int]] = [[] for _ in text]
        for end, (length, i) in self.automaton.iter(text):
            starts[end - length + 1].append(i)
        found: list[int] = []  # pieces, or -1 for a character that no piece has
        failed, place, apart = 0, 0, self.apart
        choice = [len(s) - 1 for s in starts]
        while place < len(text):
            options = starts[place]
            if not options:
                found.append(-1)
                place += 1
                continue
            k = choice[place]
            before = found[-1] if found else -1
            while k >= 0:
                end = place + len(self.pieces[options[k]])
                if not failed >> end & 1 and (before < 0 or apart[before, options[k]]):
                    break
                k -= 1
            if k >= 0:
                choice[place] = k
                found.append(options[k])
                place = end
            else:
                failed |= 1 << place
                choice[place] = len(options) - 1
                last = found.pop()
                place -= len(self.pieces[last])
        ids, place = [], 0
        for i in found:
            if i < 0:
                ids += [self.byte_ids[b] for b in text[place].encode()]
                place += 1
            else:
                ids.append(i)
                place += len(self.pieces[i])
        return ids

    def _stretch(self, text: str) -> tuple[str, str]:
        ids = self.encode_stretch(text)
        back = self._join(ids)
        return ",".join(map(str, ids)), text if back == text else back

    def _join(self, ids: list[int]) -> str:
        raw = b"".join(
            bytes([self.byte_of[i]]) if i in self.byte_of else self.pieces[i].encode() for i in ids
        )
        return raw.decode("utf-8", "replace")

    @staticmethod
    def stretches_of(text: str) -> list[str]:
        return STRETCH.findall(BLANK + text.replace(" ", BLANK)) if text else []

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text."""
        return [int(i) for part in self.stretches_of(text) for i in self.stretches[part][0].split(",")]

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the blank that encoding puts before it."""
        return self._plain(self._join(ids))

    @staticmethod
    def _plain(joined: str) -> str:
        return joined.removeprefix(BLANK).replace(BLANK, " ")

    def round_trip(self, text: str) -> tuple[str, str]:
        """The ids of a whole text as decimal numbers with commas between, and the text decoded from them."""
        found = list(map(self.stretches.__getitem__, self.stretches_of(text)))
        return ",".join([f[0] for f in found]), self._plain("".join([f[1] for f in found]))


_LOADED: dict[str, object] = {}


def _codec_of(vocabulary: object) -> Codec:
    """This worker's codec of a broadcast vocabulary, built once."""
    if _LOADED.get("vocabulary") is not vocabulary.value:
        _LOADED.update(vocabulary=vocabulary.value, codec=Codec(vocabulary.value))
    return _LOADED["codec"]


def encode_pieces(docs: DataFrame, model_path: str, text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Every row of ``docs`` with its text encoded and decoded again.

    Adds ``piece_ids`` (array; left out unless ``with_ids``), ``n_pieces``, ``ids_sha256`` (of the decimal ids with commas between), and
    ``decoded``. NULL counts as empty, which has no ids. Columns of these names are replaced;
    repeated rows are each encoded; an empty table gives no rows. The model file is read on the driver.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.from_file(model_path))
    kinds = {"piece_ids": "array<int>", "n_pieces": "bigint", "ids_sha256": "string", "decoded": "string"}
    added = [c for c in kinds if with_ids or c != "piece_ids"]
    rows = docs.withColumns({c: F.lit(None).cast(kinds[c]) for c in added})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec_of(vocabulary)
        for whole in batches:
            for start in range(0, len(whole), ROWS):
                yield _encoded(whole.slice(start, ROWS), text_col, codec, added)

    return rows.mapInArrow(encode, rows.schema)


def _encoded(batch: pa.RecordBatch, text_col: str, codec: Codec, added: list[str]) -> pa.RecordBatch:
    found: dict[str, list] = {c: [] for c in ("piece_ids", "n_pieces", "ids_sha256", "decoded")}
    for text in batch[text_col].cast(pa.string()).to_pylist():
        ids, decoded = codec.round_trip(text or "")
        if "piece_ids" in added:
            found["piece_ids"].append(np.array(ids.split(","), np.int32) if ids else [])
        found["n_pieces"].append(ids.count(",") + 1 if ids else 0)
        found["ids_sha256"].append(hashlib.sha256(ids.encode()).hexdigest())
        found["decoded"].append(decoded)
    for c in added:
        at = batch.schema.get_field_index(c)
        field = batch.schema.field(at)
        batch = batch.set_column(at, field, pa.array(found[c], field.type))
    return batch
