"""Groups of linked items: comparing the members of large groups, and connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardloom.llm.scratch import stored


class Forest:
    """Joins items and tells whether they are joined already."""

    def __init__(self, groups: np.ndarray):
        self.group = groups.copy()

    def join(self, a: int, b: int) -> None:
        self.group[self.group == self.group[a]] = self.group[b]


def chunks(rows: DataFrame, group: str, item: str, largest: int) -> DataFrame:
    """The members of each group of two or more as an array ``rows``, in chunks.

    A group of up to ``largest`` rows is one chunk. A larger one is ``split``: dealt into
    chunks by ``item``, about twice the root of its size each, so no task ever holds a
    whole large group.
    """
    sizes = rows.groupBy(group).count().where("count > 1")
    number = F.when(F.col("count") <= largest, 1).otherwise(F.ceil(F.sqrt("count") / 2)).cast("int")
    dealt = rows.join(sizes, group).withColumn("chunk", F.pmod(F.xxhash64(item), number)).repartition(group, "chunk")
    columns = [c for c in rows.columns if c != group]
    return dealt.groupBy(group, "chunk", (number > 1).alias("split")).agg(
        F.collect_list(F.struct(*columns)).alias("rows"))


def chunk_pairs(packed: DataFrame, group: str, *columns: str) -> DataFrame:
    """Every pair of chunks of a split group, a row each: ``left_`` and ``right_`` before the columns."""
    left, right = (packed.where("split").select(group, *(F.col(c).alias(f"{side}_{c}") for c in ("chunk", *columns)))
                   for side in ("left", "right"))
    return left.join(right, group).where("left_chunk < right_chunk")


def tiles(rows: DataFrame, group: str, item: str, largest: int) -> DataFrame:
    """Pairs of chunks that together compare all members of each group.

    Returns ``group`` and the arrays ``left`` and ``right``; a chunk is also paired with
    itself, where ``same`` is true.
    """
    packed = stored(chunks(rows, group, item, largest), "chunks")
    alone = packed.select(group, F.col("rows").alias("left"), F.slice("rows", 1, 0).alias("right"), F.lit(True).alias("same"))
    return alone.unionByName(chunk_pairs(packed, group, "rows").select(
        group, F.col("left_rows").alias("left"), F.col("right_rows").alias("right"), F.lit(False).alias("same")))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for the ends of ``a`` - ``b``.

    Every node takes the smallest label around it and then that label's own label, until
    nothing changes, so long chains shrink quickly. Labels stay in the cluster.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct(), "edges")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("b"))
                    .select(F.col("a").alias("node"), F.least("a", "b").alias("component")), "labels")
    while True:
        around = (both.join(labels.withColumnRenamed("node", "b"), "b")
                  .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lower = labels.join(around, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        own = labels.select(F.col("node").alias("label"), F.col("component").alias("further"))
        step = stored(lower.join(own, "label").select(
            "node", F.least("label", "further").alias("component"), "old"), "labels")
        labels = step.select("node", "component")
        if step.where("component != old").isEmpty():
            return labels
