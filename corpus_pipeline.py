"""Prepare a text corpus for training: filter, deduplicate, decontaminate and pack it.

Each stage takes the session, the documents that the stage before it kept, and the folder
of the tables ``labels`` and ``benchmark``. All but the last return the columns of
``documents``; the last returns the pieces of the packed training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardloom.llm.decontamination import find_passages
from rewardloom.llm.ngram_join import link_similar
from rewardloom.llm.packing import pack
from rewardloom.llm.queries import TOXIC_SCORE, table, toxicity_model
from rewardloom.llm.scratch import stored
from rewardloom.llm.substring_dedup import remove_repeats
from rewardloom.llm.toxicity import toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject.

    Raises ``ValueError`` if there are documents but the labels teach no classifier: its
    scores would then say nothing about the texts.
    """
    weights = toxicity_model(docs, table(spark, sf_dir, "labels"))
    if not weights.any() and not docs.isEmpty():
        raise ValueError(f"{sf_dir}/labels.parquet marks no document of this corpus as free of toxicity, "
                         "so no toxicity classifier can be trained to filter it")
    return docs.where(toxicity(docs, weights) < TOXIC_SCORE)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Rows without an id stay, and rows that share an id stay or go together.
    """
    found = link_similar(docs)
    return docs.join(found.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that stand earlier in the corpus."""
    found = remove_repeats(docs)
    if "n_chars" in docs.columns:
        length = F.length("document.text").cast(docs.schema["n_chars"].dataType)
        changed = F.when(F.col("n_removed") > 0, length).otherwise(F.col("document.n_chars"))
        found = found.withColumn("document", F.col("document").withField("n_chars", changed))
    return found.select("document.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not contaminated with benchmark passages."""
    found = find_passages(docs, table(spark, sf_dir, "benchmark"), keep_rows=True)
    return found.where(~F.col("contaminated")).select("input.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces in training sequences."""
    return pack(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("benchmark passages", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored for the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
