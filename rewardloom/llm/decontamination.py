"""Find benchmark passages in training texts with an FM-index per shard.

A shard is one batch of documents inside a task. Words that no benchmark item uses
cannot be part of a passage, so the index holds only the stretches of benchmark words
that are at least as long as the shortest phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardloom.llm.fm_index import FMIndex
from rewardloom.llm.words import ALPHANUMERIC, REMEMBERED_WORDS, texts_of

#: Benchmark text searched for in one pass; a larger benchmark takes several passes.
PASS_BYTES = 4 << 20


class WordIds(dict):
    """Numbers of the benchmark's words from 2 on; 1 for every other word."""

    def __init__(self, numbers: dict[bytes, int]):
        super().__init__(numbers)
        self.numbers = numbers

    def __missing__(self, word: bytes) -> int:
        self[word] = 1
        return 1

    def of(self, text: bytes) -> np.ndarray:
        if len(self) > len(self.numbers) + REMEMBERED_WORDS:
            self.clear()
            self.update(self.numbers)
        words = text.translate(ALPHANUMERIC).split()
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


@dataclass
class Phrases:
    """Distinct windows of the benchmark items, by length, with the items that hold each."""

    numbers: dict[bytes, int]
    windows: dict[int, np.ndarray]
    items: dict[int, list[list[str]]]

    @classmethod
    def of(cls, rows: list[tuple[str | None, str]], width: int) -> Phrases:
        numbers: dict[bytes, int] = {}
        found: dict[int, dict[tuple[int, ...], set[str]]] = {}
        for item, text in rows:
            words = text.encode().translate(ALPHANUMERIC).split()
            ids = [numbers.setdefault(w, len(numbers) + 2) for w in words]
            length = min(width, len(ids))
            for i in range(len(ids) - length + 1 if ids else 0):
                holders = found.setdefault(length, {}).setdefault(tuple(ids[i:i + length]), set())
                if item is not None:
                    holders.add(item)
        return cls(numbers, {n: np.array(list(w), np.int64) for n, w in found.items()},
                   {n: [sorted(i) for i in w.values()] for n, w in found.items()})


def _occurrences(symbols: np.ndarray, phrases: Phrases) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(phrase length, phrase numbers, positions in ``symbols``) of every occurrence."""
    known = np.concatenate(([False], symbols > 1, [False]))
    edges = np.flatnonzero(known[1:] != known[:-1])
    starts, stops = edges[::2], edges[1::2]
    long_enough = stops - starts >= min(phrases.windows, default=1)
    starts, stops = starts[long_enough], stops[long_enough]
    if not len(starts) or not phrases.windows:
        return
    # The kept stretches, each followed by one separator.
    sizes = stops - starts + 1
    firsts = np.cumsum(sizes) - sizes
    origin = np.arange(sizes.sum()) + np.repeat(starts - firsts, sizes)
    text = symbols[np.minimum(origin, len(symbols) - 1)].astype(np.int64)
    text[firsts + sizes - 1] = 1
    index = FMIndex(text, len(phrases.numbers) + 2)
    for length, windows in phrases.windows.items():
        low, high = index.search(windows)
        counts = high - low
        which = np.repeat(np.arange(len(windows)), counts)
        rows = np.arange(counts.sum()) + np.repeat(low - (np.cumsum(counts) - counts), counts)
        yield length, which, origin[index.locate(rows)]


def _spans(covered: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], covered.astype(np.int8), [0]))))
    return [{"start": int(a), "stop": int(b)} for a, b in zip(edges[::2], edges[1::2])]


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = 13, one_in: int = 20,
                  keep_rows: bool = False) -> DataFrame:
    """Where documents repeat passages of benchmark items.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z in
    lower case. A passage is ``width`` consecutive words of an item, or the whole of a
    shorter item. One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words in a
    passage), ``items`` (sorted ids, as text), ``spans`` (merged stretches of words to
    remove, ``stop`` excluded) and ``contaminated`` (at least one word
    ``one_in`` so many is in a passage). With ``keep_rows`` the input row is added as the struct ``input``.

    Null and empty texts have no words and are clean. Items without text find nothing;
    items without an id mark words but are not listed. Repeated documents and items
    are each judged on their own and listed once.
    """
    carried = [F.struct("*").alias("input")] if keep_rows else []
    kept = ["input"] if keep_rows else []
    spans = "array<struct<start: bigint, stop: bigint>>"
    result = docs.select(*carried, F.col("doc_id"), F.col("text").cast("string").alias("text"),
                         F.lit(0).cast("long").alias("n_words"),
                         F.array().cast("array<string>").alias("items"), F.array().cast(spans).alias("spans"))
    phrases = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("string"), "text")
    size = phrases.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-size // PASS_BYTES))
    for number in range(passes):
        part = phrases.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number)
        shared = docs.sparkSession.sparkContext.broadcast(
            Phrases.of([tuple(r) for r in part.toLocalIterator()], width))
        result = result.mapInArrow(_search(shared), result.schema)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return (result.select(*kept, "doc_id", "n_words", n_hit.alias("n_hit"), "items", "spans")
            .withColumn("contaminated", (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words"))))


def _search(shared):
    """Adds the passages of one pass to what earlier passes have found."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value
        ids = WordIds(phrases.numbers)
        for batch in batches:
            if batch.num_rows:
                yield _search_shard(batch, phrases, ids)

    return search


def _search_shard(batch: pa.RecordBatch, phrases: Phrases, ids: WordIds) -> pa.RecordBatch:
    separator = np.ones(1, np.int32)
    parts = [ids.of(text) for text in texts_of(batch)]
    n_words = np.array([len(p) for p in parts])
    firsts = np.cumsum(n_words + 1) - (n_words + 1)
    symbols = np.concatenate([x for p in parts for x in (p, separator)])
    change = np.zeros(len(symbols) + 1, np.int32)
    items: dict[int, set[str]] = {}
    for length, which, positions in _occurrences(symbols, phrases):
        np.add.at(change, positions, 1)
        np.add.at(change, positions + length, -1)
        owners = np.searchsorted(firsts, positions, side="right") - 1
        for doc, window in set(zip(owners.tolist(), which.tolist())):
            items.setdefault(doc, set()).update(phrases.items[length][window])
    covered = np.cumsum(change[:-1]) > 0
    touched = np.flatnonzero(np.add.reduceat(covered, firsts))
    all_items, spans = batch.column("items").to_pylist(), batch.column("spans").to_pylist()
    for doc in touched.tolist():
        own = covered[firsts[doc]:firsts[doc] + n_words[doc]].copy()
        for span in spans[doc]:
            own[span["start"]:span["stop"]] = True
        spans[doc] = _spans(own)
        all_items[doc] = sorted({*all_items[doc], *items.get(doc, ())})
    new = {"n_words": n_words, "items": all_items, "spans": spans}
    return pa.RecordBatch.from_arrays(
        [pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name) for f in batch.schema],
        schema=batch.schema)
