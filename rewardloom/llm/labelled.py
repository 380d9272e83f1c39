"""Bounded samples of labelled documents, on which classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents a classifier is fitted on at most; all documents are scored.
SAMPLE_ROWS = 12_000


def fold(folds: int) -> Column:
    """A document's fold, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``label`` and ``text`` of at most ``rows`` labelled documents, drawn by a hash of the id.

    ``labels`` has ``doc_id`` and ``label``; rows without a label are left out. Its
    sample is small by that bound, so the documents are filtered where they are read.
    """
    drawn = (labels.where("doc_id IS NOT NULL AND label IS NOT NULL")
             .select("doc_id", F.col("label").cast("int").alias("label")).dropDuplicates(["doc_id"])
             .orderBy(F.xxhash64("doc_id")).limit(rows))
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(drawn), "doc_id")
