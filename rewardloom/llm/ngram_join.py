"""Link documents whose sets of word n-grams are similar, by an exact prefix-filtered join.

The n-grams of each set are ordered from rare to common over the whole corpus. Two sets
of the asked similarity then share an n-gram among the first few of each, the prefixes,
so only documents that meet there are compared. Length, positional and suffix filters
rule out most of these pairs before their sets are intersected, once per pair.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewardloom.llm import exchange
from rewardloom.llm.graph import Forest, chunk_pairs, chunks, components
from rewardloom.llm.scratch import stored
from rewardloom.llm.words import LOWER, WordHashes, shingle_set, texts_of

SETS = "doc_id bigint, n_shingles bigint, set_id binary, prefix array<bigint>, shingles binary"
#: Groups of documents with common prefixes above this size are compared in chunks.
LARGEST_GROUP = 64
_SLICES = 16


def _sets(table: pa.Table, width: int) -> list[np.ndarray]:
    hashes = WordHashes()
    return [shingle_set(hashes.of(t, LOWER), width) for t in texts_of(table)]


def _document_counts(keys: np.ndarray, blocks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """In how many documents each key is; the order of the most frequent ones does not matter."""
    _, which = np.unique(keys, return_inverse=True)
    return np.minimum(np.bincount(which, weights), 0xFFFFFFFF).astype(np.uint32)[which]


def least_overlap(size: np.ndarray | int, other: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The smallest intersection with which sets of these sizes are similar enough."""
    return -(-percent * (size + other) // (100 + percent))


def shingled(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Each document's set size and fingerprint, and its set if its prefix may meet another."""
    blocks = exchange.block_count(exchange.text_bytes(docs))
    rows = exchange.hashed_blocks(docs.select("doc_id", F.col("text").cast("string").alias("text")), blocks)

    def send_counts(table: pa.Table) -> pa.Table:
        keys, counts = np.unique(np.concatenate(_sets(table, width)), return_counts=True)
        return exchange.packed(table.column("block")[0].as_py(), keys, blocks, counts.astype(np.uint32))

    def order_sets(table: pa.Table, answers: pa.Table) -> pa.Table:
        sets = _sets(table, width)
        keys = np.unique(np.concatenate(sets))
        counts = exchange.received(answers, np.uint32)
        ids, prefixes, ordered = [], [], []
        for doc, own in zip(table.column("doc_id").to_pylist(), sets):
            name = own.tobytes() if len(own) else f"document {doc}".encode()
            ids.append(hashlib.blake2b(name, digest_size=16).digest())
            found = counts[np.searchsorted(keys, own)]
            order = np.lexsort((own, found))
            prefix = order[:len(own) - -(-percent * len(own) // 100) + 1]
            meeting = own[prefix[found[prefix] > 1]]
            prefixes.append(meeting.view(np.int64).tolist())
            ordered.append(own[order].tobytes() if len(meeting) else None)
        return pa.table({"doc_id": table.column("doc_id").cast(pa.int64()),
                         "n_shingles": pa.array([len(s) for s in sets], pa.int64()), "set_id": pa.array(ids, pa.binary()),
                         "prefix": pa.array(prefixes, pa.list_(pa.int64())), "shingles": pa.array(ordered, pa.binary())})

    counts = exchange.answered(rows.groupBy("block").applyInArrow(send_counts, exchange.MESSAGE), _document_counts, blocks)
    return rows.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(order_sets, SETS)


class Sets:
    """Sets of one chunk as numbers that keep the order from rare to common."""

    def __init__(self, nodes: list[int], copies: list[int], sets: list[np.ndarray], percent: int):
        self.nodes, self.copies, self.sets = np.array(nodes), np.array(copies), sets
        self.sizes = np.array([len(s) for s in sets])
        self.prefixes = [s[:len(s) - -(-percent * len(s) // 100) + 1] for s in sets]
        lengths = np.array([len(p) for p in self.prefixes])
        self.starts = np.cumsum(lengths) - lengths
        self.heads = np.concatenate(self.prefixes)
        self.places = np.arange(len(self.heads)) - np.repeat(self.starts, lengths)
        self.slices = np.stack([np.bincount(s % _SLICES, minlength=_SLICES) for s in sets])


def compared(left: Sets, right: Sets, joined: Forest, percent: int,
             distinct: int) -> tuple[list[tuple[int, int]], np.ndarray, np.ndarray]:
    """Compare the sets of two chunks, or of one with itself.

    Returns links that join everything the similar sets join, without those between members
    joined already, and for each member of ``left`` and of ``right`` the number of documents
    on the other side that it links with. ``joined`` holds the members of ``left``, then
    those of ``right`` unless both are one chunk.
    """
    same = left is right
    offset = 0 if same else len(left.nodes)
    edges, links_left, links_right = [], np.zeros(len(left.nodes), np.int64), np.zeros(len(right.nodes), np.int64)
    place = np.full(distinct, -1)
    for i, own in enumerate(left.sets):
        size = len(own)
        need = least_overlap(size, right.sizes, percent)
        place[own] = np.arange(size)
        hits = place[right.heads]
        far = np.iinfo(np.int64).max
        first = np.minimum.reduceat(np.where((hits >= 0) & (hits < len(left.prefixes[i])), hits, far), right.starts)
        first_there = np.minimum.reduceat(np.where(hits >= 0, right.places, far), right.starts)
        possible = (first < far) & (np.minimum(size, right.sizes) >= need)  # prefix and length
        possible &= np.minimum(size - first, right.sizes - first_there) >= need  # position
        possible &= np.minimum(left.slices[i], right.slices).sum(axis=1) >= need  # the rest, slice by slice
        if same:
            possible[:i + 1] = False
        found = np.flatnonzero(possible)
        if len(found):
            shared = place[np.concatenate([right.sets[j] for j in found])] >= 0
            sizes = right.sizes[found]
            found = found[np.add.reduceat(shared, np.cumsum(sizes) - sizes, dtype=np.int64) >= need[found]]
            links_left[i] += right.copies[found].sum()
            links_right[found] += left.copies[i]
            for j in found[joined.group[offset + found] != joined.group[i]]:
                if joined.group[i] != joined.group[offset + j]:
                    joined.join(i, offset + j)
                    edges.append((left.nodes[i], right.nodes[j]))
        place[own] = -1
    return edges, links_left, links_right


def _numbered(chunks: list[list[dict]], percent: int) -> tuple[list[Sets], int]:
    """The chunks' sets in common numbers, and how many distinct shingles they have."""
    sets = [[np.frombuffer(row["shingles"], np.uint64) for row in rows] for rows in chunks]
    keys, which = np.unique(np.concatenate([s for chunk in sets for s in chunk]), return_inverse=True)
    numbers = iter(np.split(which, np.cumsum([len(s) for chunk in sets for s in chunk])[:-1]))
    return [Sets([row["node"] for row in rows], [row["copies"] for row in rows],
                 [next(numbers) for _ in rows], percent) for rows in chunks], len(keys)


def _join_within(percent: int):
    """Adds for each member of a chunk the smallest one it hangs together with there, and its links there."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, links = [], []
            for rows in batch.column("rows"):
                (own,), distinct = _numbered([rows.as_py()], percent)
                joined = Forest(np.arange(len(own.nodes)))
                _, later, earlier = compared(own, own, joined, percent, distinct)
                smallest = np.full(len(own.nodes), np.iinfo(np.int64).max)
                np.minimum.at(smallest, joined.group, own.nodes)
                parts.append(smallest[joined.group].tolist())
                links.append((later + earlier).tolist())
            yield (batch.append_column("parts", pa.array(parts, pa.list_(pa.int64())))
                   .append_column("links", pa.array(links, pa.list_(pa.int64()))))

    return join


def _join_across(percent: int):
    """Links ``a`` - ``b`` between two chunks, except where their parts are joined already.

    Rows without ``b`` hold in ``links`` how many documents of other chunks ``a`` links with.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges, nodes, links = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for row in range(batch.num_rows):
                left, right, *parts = (batch.column(c)[row].as_py() for c in ("left_rows", "right_rows", "left_parts", "right_parts"))
                (a, b), distinct = _numbered([left, right], percent)
                found, *counts = compared(a, b, Forest(np.concatenate(parts)), percent, distinct)
                edges += found
                nodes += [a.nodes, b.nodes]
                links += counts
            linked, which = np.unique(np.concatenate(nodes), return_inverse=True)
            total = np.bincount(which, np.concatenate(links), len(linked)).astype(np.int64)
            rows = edges + [(n, None) for n in linked[total > 0]]
            yield pa.record_batch([*(pa.array([x[i] for x in rows], pa.int64()) for i in (0, 1)),
                                   pa.array([0] * len(edges) + total[total > 0].tolist(), pa.int64())], names=["a", "b", "links"])

    return join


def link_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` of every document.

    A document's set holds its distinct shingles of ``width`` words, the whole of a shorter
    text, or nothing without words. Documents link when their sets' intersection is at
    least ``percent`` of the union; a component is named for its smallest ``doc_id``, and
    ``n_links`` counts the other documents that a document links with itself. Null and
    empty texts link with nothing. Rows without a ``doc_id`` have no component and no links.
    """
    sets = stored(shingled(docs, width, percent), "shingle-sets")
    # One document stands for all with the same set.
    classes = stored(sets.where("doc_id IS NOT NULL").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "n_shingles", "prefix", "shingles")).alias("first"), F.count("*").alias("copies"))
        .select("set_id", "copies", F.col("first.doc_id").alias("node"), "first.n_shingles", "first.prefix", "first.shingles"),
        "shingle-classes")

    # Similar sets differ in size by less than a band, so they meet in one of two bands.
    band = F.floor(F.log("n_shingles") / (1.0001 * math.log(100 / percent)))
    posts = (classes.where("shingles IS NOT NULL").select("node", band.alias("band"), F.explode("prefix").alias("gram"))
             .select("node", "gram", F.explode(F.array("band", F.col("band") + 1)).alias("band")))
    leaders = posts.groupBy("gram", "band").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    # A document and all its leaders hang together through the smallest of them.
    met = posts.join(leaders, ["gram", "band"]).groupBy("node").agg(F.collect_set("b").alias("leaders"))
    meeting = components(met.select(F.array_min("leaders").alias("b"),
                                    F.explode(F.array_union("leaders", F.array("node"))).alias("a")).distinct())

    members = (classes.where("shingles IS NOT NULL").select("node", "copies", "shingles").join(meeting, "node")
               .select(F.col("component").alias("meeting"), "node", "copies", "shingles"))
    packed = chunks(members, "meeting", "node", LARGEST_GROUP)
    schema = T.StructType(packed.schema.fields + [T.StructField(c, T.ArrayType(T.LongType())) for c in ("parts", "links")])
    packed = stored(packed.mapInArrow(_join_within(percent), schema), "chunks")
    within = packed.select(F.explode(F.arrays_zip(F.col("rows.node").alias("a"), F.col("parts").alias("b"), "links"))).select("col.*")
    across = chunk_pairs(packed, "meeting", "rows", "parts").mapInArrow(_join_across(percent), "a bigint, b bigint, links bigint")
    found = stored(within.union(across), "links")
    links = found.where("links > 0").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = components(found.where("a != b").select("a", "b"))
    named = classes.join(groups, "node", "left").join(links, "node", "left").select(
        "set_id", F.coalesce("component", "node").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    can_link = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    return (sets.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
                    F.when(can_link, F.col("n_links")).otherwise(0).alias("n_links")))
