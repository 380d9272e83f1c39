"""An FM-index over integer symbols: wavelet-tree ranks and sampled suffix positions."""

from __future__ import annotations

import numpy as np


class Bits:
    """A bit vector that counts the ones before a position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.concatenate(([0], np.cumsum(counts)[:-1]))

    def ones(self, i: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        word, offset = i >> 6, (i & 63).astype(np.uint64)
        low = self.words[word] & ((np.uint64(1) << offset) - np.uint64(1))
        return self.before[word] + np.bitwise_count(low).astype(np.int64)

    def at(self, i: np.ndarray) -> np.ndarray:
        return ((self.words[i >> 6] >> (i & 63).astype(np.uint64)) & np.uint64(1)).astype(np.int64)


class WaveletTree:
    """Counts a symbol's occurrences before a position, one bit vector per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.levels = []
        for shift in reversed(range(max(1, int(alphabet - 1).bit_length()))):
            bits = ((symbols >> shift) & 1).astype(bool)
            self.levels.append((shift, Bits(bits), int(len(bits) - bits.sum())))
            symbols = np.concatenate((symbols[~bits], symbols[bits]))
        every = np.arange(alphabet)
        self.first = self._descend(every, np.zeros(alphabet, np.int64))

    def _descend(self, symbols: np.ndarray, i: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(i)
            i = np.where((symbols >> shift) & 1, zeros + ones, i - ones)
        return i

    def rank(self, symbols: np.ndarray, i: np.ndarray) -> np.ndarray:
        return self._descend(symbols, i) - self.first[symbols]

    def at(self, i: np.ndarray) -> np.ndarray:
        """The symbols at the positions."""
        symbols = np.zeros(len(i), np.int64)
        for shift, bits, zeros in self.levels:
            bit, ones = bits.at(i), bits.ones(i)
            symbols |= bit << shift
            i = np.where(bit, zeros + ones, i - ones)
        return symbols


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in sorted order, by prefix doubling."""
    n = len(text)
    rank, width = text.astype(np.int64), 1
    while True:
        following = np.zeros(n, np.int64)
        following[:n - width] = rank[width:] + 1 if width < n else 0
        key = rank * (max(n, int(rank.max()) + 1) + 2) + following
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        width *= 2
        if rank[order[-1]] == n - 1 or width >= n:
            return order


class FMIndex:
    """Finds sequences in ``text``, an array of symbols from 1 to ``alphabet`` - 1."""

    SAMPLE = 8

    def __init__(self, text: np.ndarray, alphabet: int):
        text = np.append(text, 0)  # the end, smaller than all other symbols
        order = suffix_array(text)
        last = text[order - 1]
        self.size = len(text)
        self.tree = WaveletTree(last.astype(np.int64), alphabet)
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=alphabet))))
        sampled = order % self.SAMPLE == 0
        self.sampled, self.samples = Bits(sampled), order[sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows [low, high) of the suffixes that start with each phrase, one phrase per line."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size, np.int64)
        alive = np.arange(len(phrases))
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[alive, column]
            base = self.smaller[symbols]
            low[alive] = base + self.tree.rank(symbols, low[alive])
            high[alive] = base + self.tree.rank(symbols, high[alive])
            alive = alive[low[alive] < high[alive]]
        found = np.zeros(len(phrases), bool)
        found[alive] = True
        return np.where(found, low, 0), np.where(found, high, 0)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: steps back to a sampled suffix, then its position."""
        positions = np.empty(len(rows), np.int64)
        waiting, steps = np.arange(len(rows)), 0
        while len(waiting):
            known = self.sampled.at(rows).astype(bool)
            positions[waiting[known]] = self.samples[self.sampled.ones(rows[known])] + steps
            waiting, rows, steps = waiting[~known], rows[~known], steps + 1
            symbols = self.tree.at(rows)
            rows = self.smaller[symbols] + self.tree.rank(symbols, rows)
        return positions
