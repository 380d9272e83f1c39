"""Language identification by the nearest of several centroids per language.

A text becomes the TF-IDF vector of its byte trigrams, with A-Z in lower case and
everything but letters blanked. Each language's labelled texts are clustered on the
sphere, and a text takes the language of the centroid with the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardloom.llm.scratch import stored
from rewardloom.llm.words import texts_of

FEATURES = 1 << 12
UNKNOWN = "und"
#: Tasks' counts are added up to this many sums in the cluster, and those where the model is built.
_SUMS = 64
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


class Model(NamedTuple):
    """IDF weights, and for each centroid its language and the least similarity usual there."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    usual: list[float]


def counts(text: bytes) -> np.ndarray:
    """How often each hashed trigram occurs; blanks are squeezed."""
    letters = np.frombuffer(b" " + b" ".join(text.translate(_LETTERS).split()) + b" ", np.uint8).astype(np.int32)
    grams = (letters[:-2] * 5347 + letters[1:-1] * 263 + letters[2:]) & (FEATURES - 1)
    return np.bincount(grams, minlength=FEATURES).astype(np.float32)


def vectors(rows: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors; a text without letters is the zero vector."""
    weighted = np.log1p(rows.astype(np.float32)) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def clustered(points: np.ndarray, clusters: int, rounds: int = 8) -> np.ndarray:
    """Unit centroids of the points by k-means with cosine similarity."""
    centroids = points[np.random.default_rng(0).permutation(len(points))[:clusters]]
    for _ in range(rounds):
        nearest = (points @ centroids.T).argmax(axis=1)
        sums = np.stack([points[nearest == k].sum(axis=0) if (nearest == k).any() else centroids[k]
                         for k in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many texts each hashed trigram occurs; every task adds up its own."""

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for text in texts_of(batch):
                total += counts(text) > 0
        yield pa.record_batch({"seen": pa.array([total.tobytes()], pa.binary())})

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(r, np.int64) for r in parts.column("seen").to_pylist())
        return pa.table({"seen": pa.array([total.tobytes()], pa.binary())})

    parts = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(seen, "seen binary")
    sums = parts.groupBy(F.spark_partition_id() % _SUMS).applyInArrow(add, "seen binary").collect()
    return sum((np.frombuffer(r[0], np.int64) for r in sums), np.zeros(FEATURES, np.int64))


def least_usual(points: np.ndarray, centroids: np.ndarray) -> float:
    """The cosine to the nearest centroid that all but 1 % of the clustered points reach.

    A point's own share in its centroid does not count, so a few points do not seem
    nearer than other texts of their language would be.
    """
    points = points[points.any(axis=1)]
    if not len(points):
        return 0.0
    cosines = points @ centroids.T
    nearest = cosines.argmax(axis=1)
    for k in np.unique(nearest):
        own = points[nearest == k]
        others = own.sum(axis=0) - own
        cosines[nearest == k, k] = (own * others).sum(axis=1) / np.maximum(np.linalg.norm(others, axis=1), 1e-12)
    return float(np.quantile(cosines.max(axis=1), 0.01, method="lower"))


def train(docs: DataFrame, clusters: int = 3, sample_rows: int = 1000) -> Model:
    """The model of the languages in the column ``lang``.

    All documents count for the IDF weights. The clustering sees about ``sample_rows``
    documents of each language, drawn by a hash of id and text. Documents without text or
    language teach nothing; if there are no others, there are no centroids and every text
    is rejected.
    """
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r[0]: r[1] for r in known.groupBy("lang").count().collect()}  # a row per language
    if not sizes:
        return Model(np.ones(FEATURES, np.float32), np.empty((0, FEATURES), np.float32), [], [])
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_rows / n))))
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [counts(t).astype(np.uint32).tobytes() for t in texts_of(batch)]
            yield pa.record_batch({"lang": batch.column("lang"), "counts": pa.array(rows, pa.binary())})

    sample = stored(known.where(drawn).select("lang", F.col("text").cast("string").alias("text"))
                    .mapInArrow(count, "lang string, counts binary"), "language-sample")
    idf = (np.log((1 + sum(sizes.values())) / (1 + document_frequencies(known))) + 1).astype(np.float32)

    def cluster(own: pa.Table) -> pa.Table:
        points = vectors(np.stack([np.frombuffer(r, np.uint32) for r in own.column("counts").to_pylist()]), idf)
        centroids = clustered(points, clusters)
        found = [c.astype(np.float32).tobytes() for c in centroids]
        return pa.table({"lang": own.column("lang").slice(0, 1).combine_chunks().take(pa.array([0] * len(found))),
                         "centroid": pa.array(found, pa.binary()),
                         "least": pa.array([least_usual(points, centroids)] * len(found), pa.float64())})

    fitted = sample.groupBy("lang").applyInArrow(cluster, "lang string, centroid binary, least double").orderBy("lang").collect()
    return Model(idf, np.stack([np.frombuffer(r[1], np.float32) for r in fitted]), [r[0] for r in fitted], [r[2] for r in fitted])


def identify(docs: DataFrame, model: Model, least_similarity: float | None = None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the cosine to the nearest centroid, of every text.

    Null texts, texts without a letter and texts farther from every centroid than
    ``least_similarity`` are rejected as ``und``. By default that is the least similarity
    usual among the training texts of the nearest centroid's language; 0 rejects no text
    with a letter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, centroids, languages, usual = shared.value
        least = usual if least_similarity is None else [least_similarity] * len(languages)
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                rows = vectors(np.stack([counts(t) for t in texts_of(part)]), idf)
                cosines = np.column_stack([np.full(len(rows), -1.0), rows @ centroids.T])
                nearest, best = cosines[:, 1:].argmax(axis=1) if languages else None, cosines.max(axis=1)
                lettered = [has_letter(t) for t in part.column("text").to_pylist()]
                names = [languages[nearest[k]] if languages and ok and best[k] >= least[nearest[k]] else UNKNOWN
                         for k, ok in enumerate(lettered)]
                yield pa.record_batch({"doc_id": part.column("doc_id").cast(pa.int64()), "lang_pred": pa.array(names),
                                       "score": pa.array(np.where(lettered, np.clip(best, 0.0, 1.0), 0.0))})

    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(predict, "doc_id bigint, lang_pred string, score double"))
