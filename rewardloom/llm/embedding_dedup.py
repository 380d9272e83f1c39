"""Link near-duplicate embeddings through a pivot-permutation index.

Every vector is described by its nearest pivots, a few reference vectors, and stands in
the inverted list of each. Vectors that meet in a list and share enough pivots are
compared exactly, each pair once: in the list of its first shared pivot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewardloom.llm.graph import Forest, components, tiles
from rewardloom.llm.scratch import stored

#: Reference vectors, drawn by a hash; one bit each in a vector's description.
PIVOTS = 64
NEAREST, SHARED = 8, 2
#: Lists longer than this are compared in chunks.
LARGEST_LIST = 2048
_ROWS = 256


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    return unit(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1))


def described(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest pivots in order, and the same as a bit mask."""
    count = min(NEAREST, len(pivots))
    nearest = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :count]
    return nearest, np.bitwise_or.reduce(np.uint64(1) << nearest.astype(np.uint64), axis=1)


def _index(pivots: dict[int, np.ndarray]):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("embedding").value_lengths().to_numpy()
            for size in np.unique(sizes):  # vectors of other lengths are never compared
                rows = batch.filter(pa.array(sizes == size))
                nearest, masks = described(_matrix(rows.column("embedding")), pivots[int(size)])
                yield pa.record_batch([*rows.columns, pa.array(nearest.astype(np.int32).tolist(), pa.list_(pa.int32())),
                                       pa.array(masks.view(np.int64))], names=[*rows.schema.names, "nearest", "mask"])

    return index


def _verify(threshold: float, shared: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield _compare(batch.slice(i, 1), threshold, shared)

    def _compare(row: pa.RecordBatch, threshold: float, shared: int) -> pa.RecordBatch:
        same = row.column("same")[0].as_py()
        pivot = np.uint64(1) << np.uint64(row.column("pivot")[0].as_py())
        sides = [row.column(c)[0].values for c in (("left", "left") if same else ("left", "right"))]
        (a, b) = [_matrix(s.field("embedding")) for s in sides]
        mask_a, mask_b = (s.field("mask").to_numpy().view(np.uint64) for s in sides)
        nodes_a, nodes_b = (s.field("node").to_numpy() for s in sides)
        copies_a, copies_b = (s.field("copies").to_numpy() for s in sides)
        links_a, links_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        joined, offset, edges = Forest(np.arange(len(a) + len(b))), 0 if same else len(a), []
        for start in range(0, len(a), _ROWS):
            part = slice(start, start + _ROWS)
            common = mask_a[part, None] & mask_b
            found = (common & (~common + np.uint64(1))) == pivot  # its first shared pivot
            found &= (np.bitwise_count(common) >= shared) & (a[part] @ b.T >= threshold)
            if same:
                found &= np.arange(start, start + len(found))[:, None] < np.arange(len(b))
            links_a[part] += found @ copies_b
            links_b += copies_a[part] @ found
            for i in np.flatnonzero(found.any(axis=1)):
                for j in np.flatnonzero(found[i] & (joined.group[offset:offset + len(b)] != joined.group[start + i])):
                    if joined.group[start + i] != joined.group[offset + j]:
                        joined.join(start + i, offset + j)
                        edges.append((nodes_a[start + i], nodes_b[j], 0))
        counted = [(n, None, c) for nodes, links in ((nodes_a, links_a), (nodes_b, links_b))
                   for n, c in zip(nodes.tolist(), links.tolist()) if c]
        return pa.record_batch([pa.array([x[k] for x in edges + counted], pa.int64()) for k in range(3)],
                               names=["a", "b", "links"])

    return verify


def link_vectors(vectors: DataFrame, threshold: float = 0.93, shared: int = SHARED) -> DataFrame:
    """Direct links and components of vectors with equal labels and near directions.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns ``vec_id``, ``n_links``
    (other vectors with a cosine of ``threshold`` or more that the index finds),
    ``component_id`` (the smallest connected ``vec_id``) and ``kept``, whether the vector
    is that one. Vectors without label, null or zero vectors and those with null or
    non-finite components link with nothing; equal vectors are compared once for all.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
                        & F.col("vec_id").isNotNull(), F.lit(False))
    classes = stored(rows.where(usable).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vector-classes")

    pivots = {}
    for size in [r[0] for r in classes.select(F.size("embedding")).distinct().collect()]:
        drawn = (classes.where(F.size("embedding") == size).select("embedding").distinct()
                 .orderBy(F.xxhash64("embedding")).limit(PIVOTS).collect())
        pivots[size] = unit(np.array([r[0] for r in drawn]))
    schema = T.StructType([*classes.schema.fields, T.StructField("nearest", T.ArrayType(T.IntegerType())),
                           T.StructField("mask", T.LongType())])
    indexed = classes.mapInArrow(_index(pivots), schema)
    lists = indexed.select(F.explode("nearest").alias("pivot"), "label", "node", "copies", "embedding", "mask").select(
        F.struct("label", F.size("embedding").alias("size"), "pivot").alias("list"), "node", "copies", "embedding", "mask")
    found = stored(tiles(lists, "list", "node", LARGEST_LIST).select("list.pivot", "left", "right", "same")
                   .mapInArrow(_verify(threshold, shared), "a bigint, b bigint, links bigint"), "vector-links")

    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = components(found.where("b IS NOT NULL").select("a", "b"))
    named = classes.join(links, "node", "left").join(groups, "node", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    linked = rows.where(usable).join(named, ["label", "embedding"], "left").select("vec_id", "n_links", "component_id")
    single = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(single).withColumn("kept", F.col("vec_id") == F.col("component_id"))
