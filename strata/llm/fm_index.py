"""A compressed full-text index over sequences of numbers, searched backwards for runs of a fixed length."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Counts how often a symbol occurs before a place, from packed bits: one level per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self.bits, self.words, self.counts, self.zeros = bits, [], [], []
        for level in reversed(range(bits)):
            ones = symbols >> level & 1 == 1
            packed = np.packbits(np.pad(ones, (0, -len(ones) % 64 + 64)), bitorder="little").view(np.uint64)
            self.words.append(packed)
            self.counts.append(np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed))
            self.zeros.append(int((~ones).sum()))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))
        self.first = self._walk(np.arange(1 << bits), np.zeros(1 << bits, np.int64))

    def _walk(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for k in range(self.bits):
            word = places >> 6
            below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = self.counts[k][word] + np.bitwise_count(self.words[k][word] & below)
            places = np.where(symbols >> self.bits - 1 - k & 1 == 1, self.zeros[k] + ones, places - ones)
        return places

    def count(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place."""
        return self._walk(symbols, places) - self.first[symbols]


class FmIndex:
    """Index of spans of words, to find in which owner's span a run of ``length`` words occurs first.

    The suffixes are sorted by a little more than ``length`` words, which is all that runs of that length need.
    """

    def __init__(self, spans: list[np.ndarray], owners: np.ndarray, length: int) -> None:
        if length < 4:
            raise ValueError("length must be at least 4")
        self.length = length
        sizes = np.array([len(s) for s in spans], np.int64)
        self.ends = np.cumsum(sizes + 1) - 1  # a separator, symbol 0, closes each span
        self.sizes = sizes
        words = np.ones(int(sizes.sum()) + len(spans), bool)
        words[self.ends] = False
        self.text = np.zeros(len(words), np.int64)
        self.text[words] = np.unique(np.concatenate(spans), return_inverse=True)[1] + 1

        ranks, reach = self.text, 1
        while reach <= length:
            half, half_reach = ranks, reach
            after = np.concatenate((ranks[reach:], np.zeros(min(reach, len(ranks)), np.int64)))[:len(ranks)]
            ranks = np.unique(ranks * (int(ranks.max()) + 1) + after, return_inverse=True)[1]
            reach *= 2
        order = np.argsort(ranks, kind="stable")

        def changes(run: int) -> np.ndarray:
            """Places in ``order`` whose first ``run`` words differ from those before."""
            tail = half[np.minimum(order + run - half_reach, len(half) - 1)]
            new = np.ones(len(order), bool)
            new[1:] = (half[order][1:] != half[order][:-1]) | (tail[1:] != tail[:-1])
            return new

        starts = np.flatnonzero(changes(length - 1))
        self.shorter = np.cumsum(changes(length - 1)) - 1
        self.shorter_bounds = np.append(starts, len(order))
        new = changes(length)
        owner = np.repeat(owners, sizes + 1)
        self.run = np.cumsum(new) - 1
        self.first_owner = np.minimum.reduceat(owner[order], np.flatnonzero(new))
        self.before = np.concatenate(([0], np.cumsum(np.bincount(self.text))))
        self.tree = WaveletTree(self.text[order - 1], max(1, int(self.text.max()).bit_length()))

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that start with each symbol followed by what its interval stands for."""
        n = len(symbols)
        found = self.tree.count(np.concatenate((symbols, symbols)), np.concatenate((low, high)))
        return self.before[symbols] + found[:n], self.before[symbols] + found[n:]

    def first_owners(self) -> list[np.ndarray]:
        """For each indexed span the smallest owner of each run of ``length`` words in it.

        All spans are read together from their last word to their first. Once a match is ``length`` words long, its last
        word is given up before the next one is added in front.
        """
        longest = np.argsort(-self.sizes, kind="stable")
        sizes, ends = self.sizes[longest], self.ends[longest]
        low, high = np.zeros(len(sizes), np.int64), np.full(len(sizes), len(self.text), np.int64)
        found = [np.zeros(max(0, s - self.length + 1), np.int64) for s in sizes]
        flat = np.concatenate([*found, np.zeros(0, np.int64)])
        offsets = np.concatenate(([0], np.cumsum(np.maximum(sizes - self.length + 1, 0))))
        for step in range(int(sizes[0]) if len(sizes) else 0):
            n = int(np.searchsorted(-sizes, -step, "left"))  # spans with a word left
            low, high = low[:n], high[:n]
            if step >= self.length:
                group = self.shorter[low]
                low, high = self.shorter_bounds[group], self.shorter_bounds[group + 1]
            low, high = self.extend(self.text[ends[:n] - 1 - step], low, high)
            if step >= self.length - 1:
                flat[offsets[:n] + sizes[:n] - 1 - step] = self.first_owner[self.run[low]]
        result: list[np.ndarray] = [flat[:0]] * len(sizes)
        for k, i in enumerate(longest.tolist()):
            result[i] = flat[offsets[k]:offsets[k + 1]]
        return result
