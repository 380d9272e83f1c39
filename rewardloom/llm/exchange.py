"""Corpus-wide facts about hashed keys, exchanged as packed arrays.

Documents are dealt into blocks. Each block sends its distinct keys once, packed by
key range; one task per range compares the keys of all blocks and answers each block
with one value per key it sent, in the same order. A key that occurs in every
document therefore costs one entry per block, and no task sees a key's occurrences.

There are as many key ranges as blocks. Above :data:`MOST_MESSAGES` blocks a message for
every pair of them would be too small, so messages pass a relay: a block sends one per
district of ranges, and a relay sorts what the blocks of one team send to one district.
No task then sends more than about the square root of the number of blocks, which stays
below :data:`MOST_MESSAGES` up to its square.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE = "block int, range int, keys binary, weights binary"
BUNDLE = "team int, district int, range int, blocks binary, sizes binary, keys binary, weights binary"
REPLY = "team int, district int, range int, blocks binary, sizes binary, answers binary"
ANSWER = "block int, range int, answers binary"
MOST_MESSAGES = 4096
SUMMARY = -1
SMALLEST_BLOCK, LARGEST_BLOCK = 8 << 20, 64 << 20


def block_count(text_bytes: int) -> int:
    """Blocks of 8 MB of text, growing to 64 MB for very large corpora; at least 8."""
    size = min(max(text_bytes // 4000, SMALLEST_BLOCK), LARGEST_BLOCK)
    return max(8, -(-text_bytes // size))


def text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def hashed_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """Adds ``block``, dealing the documents out by their id and text."""
    return docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))


def ordered_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """Adds ``block``, which rises with ``doc_id``; null ids are in the last block."""
    shares = [i / blocks for i in range(1, blocks)]
    edges = docs.agg(F.percentile_approx("doc_id", shares, max(10_000, 10 * blocks))).first()[0] or []
    edges = np.unique(np.array(edges, np.int64))
    last = len(edges)

    @F.pandas_udf("int")
    def block_of(ids: pd.Series) -> pd.Series:
        found = np.searchsorted(edges, ids.fillna(0).to_numpy(np.int64), side="left")
        return pd.Series(np.where(ids.isna(), last, found).astype(np.int32))

    return docs.withColumn("block", block_of(F.col("doc_id").cast("long")))


def district_size(blocks: int, most_messages: int = MOST_MESSAGES) -> int:
    """How many key ranges a message covers, and how many blocks share a relay."""
    return 1 if blocks <= most_messages else math.isqrt(blocks - 1) + 1


def _range_starts(keys: np.ndarray, ranges: range, blocks: int) -> np.ndarray:
    """Where each of the given key ranges starts in the sorted keys, and where the last one ends."""
    edges = np.array([(i << 64) // blocks for i in ranges if i < blocks], np.uint64)
    return np.append(np.searchsorted(keys, edges), [len(keys)] * (len(ranges) + 1 - len(edges)))


def packed(block: int, keys: np.ndarray, blocks: int, weights: np.ndarray | None = None,
           most_messages: int = MOST_MESSAGES) -> pa.Table:
    """The messages that carry a block's sorted distinct keys, one per range or district."""
    starts = _range_starts(keys, range(0, blocks, district_size(blocks, most_messages)), blocks)
    used = [i for i in range(len(starts) - 1) if starts[i] < starts[i + 1]]
    cut = lambda a, i: b"" if a is None else a[starts[i]:starts[i + 1]].tobytes()
    return pa.table({
        "block": pa.array([block] * len(used), pa.int32()),
        "range": pa.array(used, pa.int32()),
        "keys": pa.array([cut(keys, i) for i in used], pa.binary()),
        "weights": pa.array([cut(weights, i) for i in used], pa.binary()),
    })


def _arrays(table: pa.Table, column: str, dtype: type) -> list[np.ndarray]:
    return [np.frombuffer(x, dtype) for x in table.column(column).to_pylist()]


def _relayed(messages: DataFrame, blocks: int, size: int) -> DataFrame:
    """What a team of blocks sends to a district, bundled by key range."""

    def sort_by_range(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        team, district = table.column("team")[0].as_py(), table.column("range")[0].as_py()
        ranges = range(district * size, (district + 1) * size)
        keys, weights = _arrays(table, "keys", np.uint64), _arrays(table, "weights", np.uint32)
        starts = np.array([_range_starts(k, ranges, blocks) for k in keys])
        members, sizes = table.column("block").to_numpy().astype(np.int32), np.diff(starts)
        rows = []
        for i in np.flatnonzero(sizes.any(axis=0)):
            cut = lambda parts: b"".join(p[s[i]:s[i + 1]].tobytes() for p, s in zip(parts, starts))
            sent = sizes[:, i] > 0
            rows.append((team, district, ranges[i], members[sent].tobytes(), sizes[sent, i].tobytes(), cut(keys), cut(weights)))
        kinds = [pa.int32()] * 3 + [pa.binary()] * 4
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[f.split()[0] for f in BUNDLE.split(", ")])

    teams = messages.withColumn("team", F.floor(F.col("block") / size).cast("int"))
    return teams.groupBy("team", "range").applyInArrow(sort_by_range, BUNDLE)


def _delivered(replies: DataFrame) -> DataFrame:
    """The relays' replies taken apart again: each block's answers, one row per district."""

    def sort_by_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("range")
        answers: dict[int, list[bytes]] = {}
        for members, sizes, packed_answers in zip(
                _arrays(table, "blocks", np.int32), _arrays(table, "sizes", np.int64), table.column("answers").to_pylist()):
            width = len(packed_answers) // int(sizes.sum())
            ends = (np.cumsum(sizes) * width).tolist()
            for block, start, end in zip(members.tolist(), [0, *ends], ends):
                answers.setdefault(block, []).append(packed_answers[start:end])
        return pa.table({"block": pa.array(list(answers), pa.int32()),
                         "range": pa.array([table.column("district")[0].as_py()] * len(answers), pa.int32()),
                         "answers": pa.array([b"".join(a) for a in answers.values()], pa.binary())})

    summaries = replies.where(F.col("team") == SUMMARY).select(F.col("team").alias("block"), "range", "answers")
    found = replies.where(F.col("team") != SUMMARY).groupBy("team", "district").applyInArrow(sort_by_block, ANSWER)
    return found.unionAll(summaries)


def answered(messages: DataFrame, answer: Callable[..., np.ndarray | tuple[np.ndarray, bytes]], blocks: int,
             most_messages: int = MOST_MESSAGES) -> DataFrame:
    """One row of answers per message.

    ``answer(keys, blocks, weights)`` gets the concatenated entries of one key range,
    ordered by block, and returns an array with one value per entry. It may also return
    bytes that sum up the range, which are added as an answer to the block :data:`SUMMARY`.
    """

    def answers_to(keys: list[np.ndarray], senders: np.ndarray, weights: list[bytes]) -> tuple[list[bytes], list[bytes]]:
        """The answers to each part of the range's keys, and the range's summary if there is one."""
        values = answer(np.concatenate(keys), senders, np.frombuffer(b"".join(weights), np.uint32))
        values, *summary = values if isinstance(values, tuple) else (values,)
        return [c.tobytes() for c in np.split(values, np.cumsum([len(k) for k in keys])[:-1])], summary

    def answer_range(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        keys = _arrays(table, "keys", np.uint64)
        senders = np.repeat(table.column("block").to_numpy(), [len(k) for k in keys])
        answers, summary = answers_to(keys, senders, table.column("weights").to_pylist())
        return pa.table({"block": pa.array(table.column("block").to_pylist() + [SUMMARY] * len(summary), pa.int32()),
                         "range": pa.array([table.column("range")[0].as_py()] * (len(answers) + len(summary)), pa.int32()),
                         "answers": pa.array(answers + summary, pa.binary())})

    def answer_bundles(table: pa.Table) -> pa.Table:
        table = table.sort_by("team")
        senders = np.repeat(np.concatenate(_arrays(table, "blocks", np.int32)), np.concatenate(_arrays(table, "sizes", np.int64)))
        answers, summary = answers_to(_arrays(table, "keys", np.uint64), senders, table.column("weights").to_pylist())
        replies = table.select(["team", "district", "range", "blocks", "sizes"]).append_column("answers", pa.array(answers, pa.binary()))
        first = table.column("range")[0].as_py()
        total = [{"team": SUMMARY, "district": SUMMARY, "range": first, "blocks": b"", "sizes": b"", "answers": s} for s in summary]
        return pa.concat_tables([replies, pa.Table.from_pylist(total, schema=replies.schema)])

    size = district_size(blocks, most_messages)
    if size == 1:
        return messages.groupBy("range").applyInArrow(answer_range, ANSWER)
    return _delivered(_relayed(messages, blocks, size).groupBy("range").applyInArrow(answer_bundles, REPLY))


def received(answers: pa.Table, dtype: type) -> np.ndarray:
    """A block's answers, aligned with the sorted distinct keys that it sent."""
    return np.frombuffer(b"".join(answers.sort_by("range").column("answers").to_pylist()), dtype)
