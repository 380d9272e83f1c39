"""Byte-level BPE from a file of ranks: whole texts to token ids and back.

A text is cut into pre-tokens, each encoded by itself. Most pre-tokens are in the
vocabulary and are found by one probe of a minimal perfect hash. The others are merged
from single bytes, which are linked to their neighbours; a heap holds the possible
merges, so a pre-token of n bytes takes about n log n steps however long it is.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cuts a text into pre-tokens: contractions, words, numbers and marks with a space before, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct pieces of text a process remembers before it starts afresh, which bounds its memory.
REMEMBERED_PIECES = 1_000_000
ROWS_AT_ONCE = 500
FIRST_MODULUS = 1 << 30
_SPREAD = (1 << 89) - 1
#: Most of what stands between two spaces: a word, and marks that are a pre-token of their own.
_MARKS = ".,;:!?"
ENCODED = "doc_id bigint, ids array<int>"
DECODED = "doc_id bigint, ids array<int>, decoded binary"


def ranks_file(path: str | None = None) -> str:
    """The given file, or ``byte_bpe_multi_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """The vocabulary of a rank file: a token in base 64 and its id on each line."""
    with open(ranks_file(path), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _number(key: bytes) -> int:
    """A different number for each byte string, spread far beyond all moduli."""
    return int.from_bytes(key + b"\1", "little") * _SPREAD


class PerfectHash:
    """A minimal perfect hash of byte strings: ``n`` keys fill exactly ``n`` slots.

    Keys are dealt into small groups. The largest groups choose first: each stores the
    first modulus that takes all its keys to different free slots. Groups of one key take
    what is left and store their slot itself, as a negative number. A probe compares the
    key it finds, so strings that are not keys give None.
    """

    def __init__(self, values: dict[bytes, int]):
        size = len(values)
        self.moduli: list[int] = [FIRST_MODULUS] * (size // 2 + 1)
        self.slots: list[tuple[bytes, int | None]] = [(b"", None)] * max(size, 1)
        groups, taken = defaultdict(list), [False] * size
        for key in values:
            groups[_number(key) % len(self.moduli)].append(key)
        free = (slot for slot in range(size) if not taken[slot])
        for group, keys in sorted(groups.items(), key=lambda item: -len(item[1])):
            if len(keys) == 1:
                slots = [next(free)]
                self.moduli[group] = -1 - slots[0]
            else:
                for modulus in count(FIRST_MODULUS):
                    slots = [_number(key) % modulus % size for key in keys]
                    if len(set(slots)) == len(slots) and not any(taken[slot] for slot in slots):
                        break
                self.moduli[group] = modulus
            for slot, key in zip(slots, keys):
                self.slots[slot], taken[slot] = (key, values[key]), True

    def get(self, key: bytes) -> int | None:
        number = _number(key)
        modulus = self.moduli[number % len(self.moduli)]
        found, value = self.slots[-1 - modulus if modulus < 0 else number % modulus % len(self.slots)]
        return value if found == key else None


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of ``piece`` by merging neighbours, the lowest rank first, then the leftmost.

    Every part is known by its first byte: ``after`` holds where the next part starts and
    ``before`` where the previous one does. The heap holds possible merges, each a number
    made of the rank and the left part. ``pair`` holds the merge of each part with the
    next, negative if they make no token; other entries of the heap are out of date.
    """
    end, rank = len(piece), ranks.get
    after, before = [*range(1, end + 1)], [*range(-1, end)]
    pair = [rank(piece[i:i + 2], -1) * end + i for i in range(end - 1)] + [-1]
    heap = [merge for merge in pair if merge >= 0]
    heapify(heap)
    while heap:
        merge = heappop(heap)
        left = merge % end
        if pair[left] != merge:
            continue
        right = after[left]
        after[left] = stop = after[right]
        pair[left] = pair[right] = -1
        if stop < end:
            before[stop] = left
            pair[left] = merge = rank(piece[left:after[stop]], -1) * end + left
            if merge >= 0:
                heappush(heap, merge)
        if left:
            start = before[left]
            pair[start] = merge = rank(piece[start:stop], -1) * end + start
            if merge >= 0:
                heappush(heap, merge)
    ids, i = [], 0
    while i < end:
        stop = after[i]
        ids.append(ranks[piece[i:stop]])
        i = stop
    return ids


def newer_characters() -> str:
    """A pattern for letters and numbers that the tiktoken library does not know as such.

    Unicode gains characters every year, and two libraries seldom know the same version.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    library = tiktoken.Encoding("characters", pat_str=r"[\p{L}\p{N}]+", special_tokens={},
                                mergeable_ranks={bytes([i]): i for i in range(256)})
    known = set(library.decode(library.encode_ordinary(every)))
    spans: list[list[str]] = []
    for c in regex.findall(r"[\p{L}\p{N}]", every):
        if c not in known:
            if spans and ord(c) == ord(spans[-1][1]) + 1:
                spans[-1][1] = c
            else:
                spans.append([c, c])
    return f"[{''.join(f'{a}-{b}' for a, b in spans)}]" if spans else r"(?!)"


class PieceIds(dict):
    """The packed 32-bit ids of distinct pre-tokens, each encoded when first met."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.whole = ranks, PerfectHash(ranks)

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self.encode(piece)
        return ids

    def encode(self, piece: str) -> bytes:
        raw = piece.encode()
        known = self.whole.get(raw)
        return array("i", merged(raw, self.ranks) if known is None else [known]).tobytes()


class TextIds(dict):
    """Encodes texts, and remembers the ids of what stands between two spaces.

    A space that follows no white space starts a pre-token, so what stands between can be
    cut by itself. Runs of white space may be cut elsewhere: their ids are None, and the
    whole text is cut at once. Tasks of one Python process share what is remembered.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        super().__init__()
        self.pieces, self.pattern, self.newer = PieceIds(ranks), regex.compile(pattern), re.compile(newer_characters())

    def __missing__(self, rest: str) -> bytes | None:
        if self.is_word(rest):
            ids = self.pieces.encode(" " + rest)
        elif not rest or rest[0].isspace():
            ids = None
        elif self.is_word(word := rest.rstrip(_MARKS)):
            ids = self[word] + self.pieces[rest[len(word):]]
        else:
            ids = self.cut(" " + rest)
        self[rest] = ids
        return ids

    def is_word(self, text: str) -> bool:
        """Whether a text is letters only."""
        return text.isalpha() and (text.isascii() or not self.newer.search(text))

    def cut(self, text: str) -> bytes:
        """The ids of a text, pre-token by pre-token."""
        if text.isascii() or not self.newer.search(text):
            found = self.pattern.findall(text)
        else:
            neither = self.newer.sub("\ue000", text)  # a private character: no letter, number or space
            found = [text[m.start():m.end()] for m in self.pattern.finditer(neither)]
        return b"".join(map(self.pieces.__getitem__, found))

    def encode(self, text: str) -> bytes:
        """The packed 32-bit ids of a text."""
        for known in (self, self.pieces):
            if len(known) > REMEMBERED_PIECES:
                known.clear()
        first, *others = text.split(" ")
        ids = list(map(self.__getitem__, others))
        return self.cut(text) if None in ids else self.cut(first) + b"".join(ids)


def encode(docs: DataFrame, ranks: str | None = None, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every text, without special tokens.

    A null or empty text has no ids. Each row of ``docs`` gives one row, repeated rows too;
    other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(TextIds(read_ranks(ranks), pattern))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = shared.value.encode
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(i, ROWS_AT_ONCE)
                ids = [encoded(t or "") for t in rows.column("text").to_pylist()]
                starts = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(starts, np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), lists], ["doc_id", "ids"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(encode_batches, ENCODED)


def decode(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with ``decoded``, the bytes that the ids stand for.

    Null ids become no bytes. An id outside the vocabulary is an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast({i: token for token, i in read_ranks(ranks).items()})

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(i, ROWS_AT_ONCE)
                lists = rows.column("ids")
                ids = lists.flatten().to_numpy().tolist()
                ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy()).tolist()
                texts = [b"".join(map(token, ids[a:b])) for a, b in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.binary())],
                                                 ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode_batches, DECODED)
