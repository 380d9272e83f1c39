"""Words of UTF-8 texts and their 64-bit hashes, for use inside tasks."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

_KEEP = bytes(range(256))
#: Lower-cases A-Z and leaves every other byte.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Also turns ASCII characters other than letters and digits into spaces.
ALPHANUMERIC = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
    for c in range(256))

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX_2 = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
#: Distinct words a task remembers before it starts afresh, which bounds its memory.
REMEMBERED_WORDS = 400_000


def texts_of(table: pa.Table | pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts as UTF-8 bytes; null becomes the empty text."""
    return [t or b"" for t in table.column(column).cast(pa.large_binary()).to_pylist()]


class WordHashes(dict):
    """Maps a word's bytes to its hash, as 8 bytes; words are hashed when first met."""

    def __missing__(self, word: bytes) -> bytes:
        digest = self[word] = hashlib.blake2b(word, digest_size=8).digest()
        return digest

    def of(self, text: bytes, table: bytes = _KEEP) -> np.ndarray:
        """Hashes of the words of ``text``, split at ASCII white space after ``table``."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        words = (text if table is _KEEP else text.translate(table)).split()
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.uint64)


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of each ordered pair (left, right)."""
    h = (left ^ (left >> _HALF)) * _MIX + right
    h ^= h >> _HALF
    h *= _MIX_2
    return h ^ (h >> _HALF)


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct hashes and each hash's place among them.

    Equals ``np.unique`` with inverse, but sorts plain numbers: the leading bits of each
    hash with its position in the rest. Hashes that agree in their leading bits are rare,
    and a second sort, which is fast on sorted input, puts them in order.
    """
    low = np.uint64((1 << max(len(keys) - 1, 1).bit_length()) - 1)
    order = np.sort(keys & ~low | np.arange(len(keys), dtype=np.uint64))
    order = (order & low).astype(np.int64)
    order = order[np.argsort(keys[order], kind="stable")]
    ordered = keys[order]
    first = np.ones(len(keys), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=first[1:])
    places = np.empty(len(keys), np.int64)
    places[order] = np.cumsum(first) - 1
    return ordered[first], places


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive words, by doubling."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    result, done, power, span = None, 0, words, 1
    while True:
        if width & span:
            part = power[done:done + n]
            result = part if result is None else mixed(result, part)
            done += span
        if done == width:
            return result if width > 1 else result.copy()
        power = mixed(power[:-span], power[span:])
        span *= 2


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct shingles of ``width`` words; a shorter text is one shingle."""
    if 0 < len(words) < width:
        return window_hashes(words, len(words))
    return np.unique(window_hashes(words, width))
