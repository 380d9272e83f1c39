"""The corpus operators applied to whole tables of a folder, as compact digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardloom.llm import (byte_pairs, decontamination, embedding_dedup, fill_in_middle, importance, interpolated_lm, language_id,
                            ngram_join, packing, quality, substring_dedup, token_files, toxicity)
from rewardloom.llm.labelled import fold
from rewardloom.session import fresh_folder


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that repeat benchmark passages of 13 words, and whether they count as contaminated."""
    found = decontamination.find_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), "contaminated")


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place and checksum, read back from the token files written for it."""
    folder = fresh_folder(spark, "token-files")
    index = token_files.write_token_files(table(spark, root, "documents"), folder)
    return token_files.read_token_files(index, folder)


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of all documents in training sequences of 1024 tokens."""
    return packing.pack(table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality, by a model that sees the labels of two folds of three."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    labels = labels.where(fold(3) != 1).select("doc_id", F.col("quality").alias("label"))
    scored = quality.score(docs, quality.train(docs, labels))
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, by a model that sees three folds of four.

    Every text with a letter gets one of the learned languages, however far it is from them.
    """
    docs = table(spark, root, "documents")
    found = language_id.identify(docs, language_id.train(docs.where(fold(4) != 2)), least_similarity=0.0)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


#: Texts with this toxicity or more are rejected.
TOXIC_SCORE = 0.3


def toxicity_model(docs: DataFrame, labels: DataFrame):
    """The toxicity model, which sees the labels of three folds of four."""
    return toxicity.train(docs, labels.where(fold(4) != 2).select("doc_id", F.col("toxic").alias("label")))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, and whether it is rejected."""
    docs = table(spark, root, "documents")
    weights = toxicity_model(docs, table(spark, root, "labels"))
    return docs.select("doc_id", (fold(4) == 2).alias("held_out"), toxicity.toxicity(docs, weights).alias("score")
                       ).withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every text without windows of 20 words that stand earlier in the corpus."""
    found = substring_dedup.remove_repeats(table(spark, root, "documents").select("doc_id", "text"))
    return found.select("document.doc_id", "n_words", "n_removed",
                        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def text_log_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Every text's log probability, by a model of six folds of seven."""
    scored = interpolated_lm.score_texts(table(spark, root, "documents"), fold(7) != 2)
    return scored.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 4-word shingles."""
    found = ngram_join.link_similar(table(spark, root, "documents"), width=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.93 or more."""
    return embedding_dedup.link_vectors(table(spark, root, "embeddings"))


def middles_to_fill_in(spark: SparkSession, root: str) -> DataFrame:
    """Digests of all documents rearranged for filling in the middle, and of the texts restored from that."""
    return fill_in_middle.digests(fill_in_middle.output_chunks(table(spark, root, "documents")))


def importance_sample(spark: SparkSession, root: str) -> DataFrame:
    """All documents with their score; the tenth that is most like the benchmark texts is ranked."""
    drawn = importance.resample(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def byte_pair_ids(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = byte_pairs.decode(byte_pairs.encode(table(spark, root, "documents")))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
