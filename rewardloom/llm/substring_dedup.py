"""Remove passages that stand earlier in the corpus, found by difference-cover anchors.

Only windows at cover positions modulo a period are hashed at first. A difference cover
holds, for every shift between two texts, a pair of positions that this shift aligns, so
two equal passages always share an anchor. Around the shared anchors the passages are
then extended: every full window there is compared with the whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewardloom.llm import exchange
from rewardloom.llm.words import WordHashes, texts_of, window_hashes

#: Difference covers: by period, positions whose differences give every remainder.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
#: Anchors have at least so many words, or the whole window if that is shorter.
SHORTEST_ANCHOR = 8


def cover_for(width: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves anchors long enough within a window."""
    period = max(p for p in COVERS if p == 1 or width - p + 1 >= SHORTEST_ANCHOR)
    return period, COVERS[period]


@dataclass
class Block:
    """The words of a block's documents, one after the other in the order of the corpus."""

    documents: pa.Table
    texts: list[bytes]
    words: np.ndarray
    counts: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Block:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts, hashes = texts_of(table), WordHashes()
        words = [hashes.of(t) for t in texts]
        counts = np.array([len(w) for w in words])
        return cls(table, texts, np.concatenate(words), counts, np.cumsum(counts) - counts)

    def windows(self, width: int) -> np.ndarray:
        """Where a window of ``width`` words lies within one document."""
        inside = np.zeros(len(self.words), bool)
        left = np.repeat(self.starts + self.counts, self.counts) - np.arange(len(self.words))
        inside[left >= width] = True
        return np.flatnonzero(inside)

    def anchors(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the anchors."""
        period, cover = cover_for(width)
        length = width - period + 1
        at = self.windows(length)
        place = (at - np.repeat(self.starts, self.counts)[at]) % period
        at = at[np.isin(place, cover)]
        return at, window_hashes(self.words, length)[at] if len(at) else np.empty(0, np.uint64)

    def candidates(self, width: int, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the windows around shared anchors."""
        at, hashes = self.anchors(width)
        _, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        common = np.zeros(len(self.words) + 1, np.int64)
        common[at[(shared[which] > 0) | (counts[which] > 1)] + 1] = 1
        before = np.cumsum(common)
        windows = self.windows(width)
        windows = windows[before[windows + cover_for(width)[0]] > before[windows]]
        return windows, window_hashes(self.words, width)[windows] if len(windows) else np.empty(0, np.uint64)


def _in_several_blocks(keys: np.ndarray, blocks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return (counts[which] > 1).astype(np.uint8)


def _in_earlier_block(keys: np.ndarray, blocks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    _, first = np.unique(keys, return_index=True)  # keys come ordered by block
    later = np.ones(len(keys), np.uint8)
    later[first] = 0
    return later


def _answers(table: pa.Table, step: int) -> np.ndarray:
    rows = table.filter(pc.equal(table.column("step"), step))
    return exchange.received(rows, np.uint8)


def remove_repeats(docs: DataFrame, width: int = 20) -> DataFrame:
    """Texts without the words of repeated windows.

    Words are runs of anything but ASCII white space. Of equal windows of ``width``
    words the first stays: that of the smallest ``doc_id``, then the earliest in the
    text. All others lose their words, also where windows overlap. One row per document:
    its columns, with ``text`` replaced by the kept words joined by blanks if any went,
    in the struct ``document``; ``n_words``, ``n_removed`` and ``kept``, the kept words.

    Null texts have no words and stay null. Rows with a null ``doc_id`` come last, and
    those that share an id are ordered by their texts.
    """
    blocks = exchange.block_count(exchange.text_bytes(docs))
    others = F.struct("*").withField("text", F.lit(None).cast("string"))  # the text travels once
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), others.alias("document"))
    rows = exchange.ordered_blocks(rows, blocks)

    def send_anchors(table: pa.Table) -> pa.Table:
        _, hashes = Block.of(table).anchors(width)
        return exchange.packed(table.column("block")[0].as_py(), np.unique(hashes), blocks)

    def send_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return exchange.packed(0, np.empty(0, np.uint64), blocks)
        _, hashes = Block.of(table).candidates(width, exchange.received(answers, np.uint8))
        return exchange.packed(table.column("block")[0].as_py(), np.unique(hashes), blocks)

    schema = T.StructType([T.StructField("document", rows.schema["document"].dataType),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                           T.StructField("kept", T.StringType()), T.StructField("text", T.StringType())])

    def drop_words(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block.of(table)
        windows, hashes = block.candidates(width, _answers(answers, 1))
        keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        repeated = _answers(answers, 2)[which] > 0
        repeated |= first[which] != np.arange(len(hashes))
        change = np.zeros(len(block.words) + width + 1, np.int64)
        change[windows[repeated]] += 1
        change[windows[repeated] + width] -= 1
        removed = np.cumsum(change)[:len(block.words)] > 0
        kept, gone = [], np.zeros(len(block.texts), np.int64)
        for i, (text, start, count) in enumerate(zip(block.texts, block.starts, block.counts)):
            own = removed[start:start + count]
            gone[i] = own.sum()
            words = text.split()
            kept.append(b" ".join(words if not gone[i] else [words[k] for k in np.flatnonzero(~own)]))
        kept = pa.array(kept, pa.binary()).cast(pa.string())
        return pa.table({"document": block.documents.column("document"), "n_words": pa.array(block.counts, pa.int64()),
                         "n_removed": pa.array(gone), "kept": kept,
                         "text": pc.if_else(pa.array(gone > 0), kept, block.documents.column("text"))})

    shared = exchange.answered(rows.groupBy("block").applyInArrow(send_anchors, exchange.MESSAGE), _in_several_blocks, blocks)
    by_block = rows.groupBy("block")
    windows = by_block.cogroup(shared.groupBy("block")).applyInArrow(send_windows, exchange.MESSAGE)
    earlier = exchange.answered(windows, _in_earlier_block, blocks)
    both = shared.withColumn("step", F.lit(1)).unionByName(earlier.withColumn("step", F.lit(2)))
    found = by_block.cogroup(both.groupBy("block")).applyInArrow(drop_words, schema)
    return found.select(F.col("document").withField("text", F.col("text")).alias("document"),
                        "n_words", "n_removed", "kept")
