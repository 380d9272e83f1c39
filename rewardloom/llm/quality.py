"""A quality classifier: an NB-SVM over n-grams of character shapes.

Texts of any vocabulary share their shapes: capitals, letters, digits, blanks and
marks, each run of one kind written once. Indicators of the n-grams of shapes are
scaled by the classes' log-count ratios, as naive Bayes weighs them, and a linear model
with hinge loss is fitted to them by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardloom.llm.labelled import SAMPLE_ROWS, labelled_sample
from rewardloom.llm.words import WordHashes, texts_of

FEATURES = 1 << 16
#: Capitals, small letters, digits and characters beyond ASCII are a kind each; other bytes stay.
_KINDS = bytes(65 if 65 <= c <= 90 else 97 if 97 <= c <= 122 else 48 if 48 <= c <= 57 else min(c, 128)
               for c in range(256))
_LONGEST = 4
_RUN, _SHARE = FEATURES - 64, FEATURES - 32


def features(text: bytes, words: WordHashes) -> np.ndarray:
    """Ids of the distinct shape n-grams of up to four kinds, and of how words repeat."""
    kinds = np.frombuffer(text.translate(_KINDS), np.uint8)
    if not len(kinds):
        return np.empty(0, np.int64)
    kinds = kinds[np.append(True, kinds[1:] != kinds[:-1])].astype(np.int64)
    found, grams = [kinds], kinds
    for n in range(2, _LONGEST + 1):
        grams = (grams[:-1] * 131 + kinds[n - 1:]) % (FEATURES - 64)
        found.append(grams)
    hashes = words.of(text)
    if len(hashes) > 1:
        changes = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1], [True])))
        distinct = len(np.unique(hashes)) / len(hashes)
        found.append(np.array([_RUN + int(np.diff(changes).max()).bit_length(), _SHARE + int(10 * distinct)]))
    return np.unique(np.concatenate(found))


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 0.1, epochs: int = 12) -> np.ndarray:
    """Weights of the features, with the bias at the end; labels are 0 and 1."""
    signs = np.where(labels == 1, 1.0, -1.0)
    counts = np.ones((2, FEATURES))
    for row, label in zip(rows, labels):
        counts[int(label == 1), row] += 1
    ratio = np.log((counts[1] / counts[1].sum()) / (counts[0] / counts[0].sum()))
    values = [ratio[r] for r in rows]
    norms = np.array([v @ v + 1.0 for v in values])
    weights, bias, alpha = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            row, value, sign = rows[i], values[i], signs[i]
            slope = sign * (weights[row] @ value + bias) - 1.0
            new = min(max(alpha[i] - slope / norms[i], 0.0), cost)
            if new != alpha[i]:
                step = (new - alpha[i]) * sign
                weights[row] += step * value
                bias += step
                alpha[i] = new
    return np.append(weights * ratio, bias)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Fit the classifier in one task to a bounded sample of labelled documents.

    Without labelled documents all weights are 0, and every text scores 0.5.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            rows = [features(t, words).astype(np.int32).tobytes() for t in texts_of(batch)]
            yield pa.record_batch({"label": batch.column("label"), "features": pa.array(rows, pa.binary())})

    def fit_sample(sample: pa.Table) -> pa.Table:
        rows = [np.frombuffer(r, np.int32) for r in sample.column("features").to_pylist()]
        weights = fit(rows, sample.column("label").to_numpy())
        return pa.table({"weights": pa.array([weights.tobytes()], pa.binary())})

    sample = labelled_sample(docs, labels, sample_rows).mapInArrow(extract, "label int, features binary")
    fitted = sample.groupBy().applyInArrow(fit_sample, "weights binary").first()
    return np.frombuffer(fitted[0]) if fitted else np.zeros(FEATURES + 1)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score``, 0 to 1, of every document; null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, words = shared.value, WordHashes()
        for batch in batches:
            margins = np.array([weights[features(t, words)].sum() + weights[-1] for t in texts_of(batch)], float)
            scores = 1 / (1 + np.exp(-2 * np.clip(margins, -50, 50)))
            yield pa.record_batch({"doc_id": batch.column("doc_id").cast(pa.int64()), "score": pa.array(scores)})

    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(score_batches, "doc_id bigint, score double"))
