"""A full-text index of word numbers: wavelet-tree ranks over the sorted suffixes' preceding words."""

from __future__ import annotations

import numpy as np


class Ranks:
    """A bit array that counts its ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, dtype=bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


class WaveletTree:
    """Counts of any symbol before any position, one bit array for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for shift in range(bits - 1, -1, -1):
            ones = (symbols >> shift & 1).astype(bool)
            self.levels.append((shift, Ranks(ones), int(len(ones) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        first = np.zeros_like(at)
        for shift, ranks, zeros in self.levels:
            one = (symbol >> shift & 1).astype(bool)
            a, b = ranks.ones(first), ranks.ones(at)
            first, at = np.where(one, zeros + a, first - a), np.where(one, zeros + b, at - b)
        return at - first

    def get(self, at: np.ndarray) -> np.ndarray:
        symbol = np.zeros_like(at)
        for _, ranks, zeros in self.levels:
            one, before = ranks.get(at), ranks.ones(at)
            symbol = symbol * 2 + one
            at = np.where(one, zeros + before, at - before)
        return symbol


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions in the order of their suffixes, by doubling the length that is already sorted."""
    rank, step, size = symbols.astype(np.int64), 1, len(symbols)
    while True:
        after = np.zeros(size, dtype=np.int64)
        after[: max(0, size - step)] = rank[step:] + 1
        key = rank * (max(size, int(rank.max(initial=0)) + 1) + 1) + after
        order = np.argsort(key, kind="stable")
        rank = np.empty(size, dtype=np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if step >= size or rank[order[-1]] == size - 1:
            return order
        step *= 2


class FMIndex:
    """Finds phrases in a text of word numbers (0 up to ``alphabet``, excluded).

    The text must end with a 0 that occurs nowhere else, in phrases neither. Every ``sample``-th text position is
    kept; the others are found by walking back to a kept one.
    """

    def __init__(self, text: np.ndarray, alphabet: int, sample: int = 8):
        order = suffix_order(text)
        self.tree = WaveletTree(text[order - 1].astype(np.int64), max(1, int(alphabet - 1).bit_length()))
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=alphabet))])
        kept = order % sample == 0
        self.size, self.kept, self.positions = len(text), Ranks(kept), order[kept]

    def ranges(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last (excluded) row of the suffixes that begin with each phrase, a row of ``phrases``."""
        low, high = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), self.size, dtype=np.int64)
        live = np.arange(len(phrases))
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[live, column]
            low[live] = self.smaller[symbol] + self.tree.rank(symbol, low[live])
            high[live] = self.smaller[symbol] + self.tree.rank(symbol, high[live])
            live = live[low[live] < high[live]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows."""
        found, rows, open_rows, steps = np.empty(len(rows), dtype=np.int64), rows.copy(), np.arange(len(rows)), 0
        while len(open_rows):
            here = self.kept.get(rows[open_rows])
            done = open_rows[here]
            found[done] = self.positions[self.kept.ones(rows[done])] + steps
            open_rows = open_rows[~here]
            symbol = self.tree.get(rows[open_rows])
            rows[open_rows] = self.smaller[symbol] + self.tree.rank(symbol, rows[open_rows])
            steps += 1
        return found
