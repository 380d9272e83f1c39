"""Draw documents so that their words are distributed like those of a target corpus.

Words and short runs of words are features, hashed into buckets. A bucket's gain is the
logarithm of its share in the target texts over its share in all documents. A document's
weight is the mean gain of its features. Gumbel noise, which depends on the id alone, turns
the highest scores into a sample without replacement in proportion to the weights.

Buckets come from CRC-32. A task sorts distinct features by length into byte matrices and
updates the checksums of all rows of a matrix column by column.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardloom.llm.scratch import stored
from rewardloom.llm.words import ALPHANUMERIC, REMEMBERED_WORDS, texts_of
from rewardloom.operators.stats import ordinal_rank

BUCKETS = 10_000
ROWS_AT_ONCE = 500
#: Longer features are rare: a matrix of them would have more columns than rows.
LONGEST_IN_MATRIX = 256
WEIGHTED = "doc_id bigint, n_words bigint, n_features bigint, weight bigint, score bigint"


def crc_table() -> np.ndarray:
    """What each value of the lowest byte does to a CRC-32."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC_TABLE = crc_table()


def crc32_of_rows(rows: np.ndarray) -> np.ndarray:
    """CRC-32 of each row of a matrix of bytes."""
    crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
    for column in np.ascontiguousarray(rows.T):
        crc = CRC_TABLE[(crc ^ column) & 0xFF] ^ (crc >> 8)
    return ~crc


class FeatureBuckets(dict):
    """The buckets of the features met so far."""

    def __init__(self, width: int, buckets: int):
        super().__init__()
        self.width, self.buckets = width, buckets

    def features(self, text: bytes) -> tuple[int, list[bytes]]:
        """The number of words, and all runs of one to ``width`` words."""
        words = text.translate(ALPHANUMERIC).split()
        runs = list(words)
        for n in range(2, self.width + 1):
            runs += map(b" ".join, zip(*(words[i:] for i in range(n))))
        return len(words), runs

    def learn(self, features: set[bytes]) -> None:
        """Finds the buckets of new features, all of one length at once."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        by_length = defaultdict(list)
        for feature in features.difference(self):
            by_length[len(feature)].append(feature)
        for length, same in by_length.items():
            if length > LONGEST_IN_MATRIX:
                self.update((feature, crc32(feature) % self.buckets) for feature in same)
            else:
                matrix = np.frombuffer(b"".join(same), np.uint8).reshape(-1, length)
                self.update(zip(same, (crc32_of_rows(matrix) % self.buckets).tolist()))

    def of_texts(self, texts: list[bytes]) -> Iterator[tuple[int, np.ndarray]]:
        """Per text, the number of words and the bucket of each feature, repeats included."""
        found = [self.features(text) for text in texts]
        self.learn(set().union(*(runs for _, runs in found)))
        for words, runs in found:
            yield words, np.fromiter(map(self.__getitem__, runs), np.int64, len(runs))


def bucket_counts(docs: DataFrame, width: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """``bucket`` and its number of features ``n`` in all texts; empty buckets are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = FeatureBuckets(width, buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                for _, found in known.of_texts(texts_of(batch.slice(start, ROWS_AT_ONCE))):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket bigint, n bigint")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def gains(docs: DataFrame, target: DataFrame, width: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """Every bucket's gain in thousandths, rounded down; one is added to each count."""
    source_n, target_n = (np.zeros(buckets) for _ in range(2))
    for counts, corpus in ((source_n, docs), (target_n, target)):
        for bucket, n in bucket_counts(corpus, width, buckets).collect():  # one row per bucket at most
            counts[bucket] = n
    ratios = (target_n + 1) * (source_n.sum() + buckets) / ((source_n + 1) * (target_n.sum() + buckets))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths, rounded down; a null id counts as empty text."""
    drawn = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def weigh(docs: DataFrame, gain: np.ndarray, width: int = 1, seed: int = 2024) -> DataFrame:
    """Every document's words, features, weight and score. Texts without words weigh 0."""

    def weigh_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = FeatureBuckets(width, len(gain))
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                weighed = []
                for doc_id, (words, found) in zip(rows.column("doc_id").to_pylist(), known.of_texts(texts_of(rows))):
                    weight = int(gain[found].sum()) // len(found) if len(found) else 0
                    weighed.append((doc_id, words, len(found), weight, weight + noise(doc_id, seed)))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*weighed)],
                                                 [f.split()[0] for f in WEIGHTED.split(", ")])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(weigh_batches, WEIGHTED)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
             width: int = 1, buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """All documents with their score, and a ``rank`` from 1 for those that are drawn.

    Of the documents with at least ``least_words`` words, ``percent`` per cent are drawn,
    rounded down: the highest scores, and of equal ones those with the smaller ``doc_id``
    (null last). Repeated rows count each. Null texts are empty. An empty table gives no
    rows; an empty target leaves all words of the documents alike but for their frequency.
    """
    weighed = weigh(docs, gains(docs, target, width, buckets), width, seed)
    scored = stored(weighed.withColumn("eligible", F.col("n_words") >= least_words), "importance-scores")
    drawn = percent * scored.where("eligible").count() // 100
    order = [F.desc("eligible"), F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("n_features")]
    ranked = ordinal_rank(scored, order, "rank").drop("eligible")
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
