"""A toxicity classifier that does not react to which group a text mentions.

A logistic model over the words and stems of a text is fitted to labelled documents. For each
labelled document that names a group, a counterfactual copy names another group
instead, and the fit is penalised for every change of score between the two. Neutral
mentions of a group that toxic texts often name are therefore not counted against it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardloom.llm.labelled import SAMPLE_ROWS, labelled_sample
from rewardloom.llm.words import ALPHANUMERIC, REMEMBERED_WORDS, texts_of

FEATURES = 1 << 18
#: Words that name groups of people, by kind; a counterfactual copy swaps each for the next one of its kind.
IDENTITY_TERMS = (
    ("women", "men"), ("girls", "boys"), ("gay", "lesbian", "straight", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"), ("immigrant", "refugee"),
    ("disabled", "deaf", "blind"), ("old", "young"),
)
#: A feature gets a weight if it is tied to the label by a chi-squared test at the 1 % level.
LEAST_TIE = 6.63


class WordFeatures(dict):
    """Packed feature ids of a word: itself and its stems of four and five letters."""

    def __missing__(self, word: bytes) -> bytes:
        names = (word, b"4" + word[:4], b"5" + word[:5])
        ids = self[word] = b"".join(hashlib.blake2b(n, digest_size=8).digest() for n in names)
        return ids

    def of(self, words: set[bytes]) -> np.ndarray:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        ids = np.frombuffer(b"".join(map(self.__getitem__, words)), np.uint64)
        return np.unique((ids % np.uint64(FEATURES)).astype(np.int32))


def words_of(text: bytes) -> set[bytes]:
    """The text's distinct words, in lower case."""
    return set(text.translate(ALPHANUMERIC).split())


def swaps(terms: Sequence[Sequence[str]]) -> dict[bytes, bytes]:
    """Each identity term and the next one of its kind."""
    return {a.encode(): b.encode() for kind in terms for a, b in zip(kind, [*kind[1:], kind[0]])}


class Rows:
    """Sparse rows of indicators, each with the bias as its last feature."""

    def __init__(self, rows: list[np.ndarray], features: int):
        self.ids = np.concatenate([np.empty(0, np.int64), *(np.append(r, features) for r in rows)]).astype(np.int64)
        self.owner = np.repeat(np.arange(len(rows)), [len(r) + 1 for r in rows])
        self.count, self.features = len(rows), features

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, weights[self.ids], self.count)

    def gradient(self, slopes: np.ndarray) -> np.ndarray:
        return np.bincount(self.ids, slopes[self.owner], self.features + 1)


def informative(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The features seen more than once that are tied to the label, however many there are."""
    total, toxic = len(rows), max(int(labels.sum()), 1)
    every = np.bincount(np.concatenate(rows), minlength=FEATURES)
    among = np.bincount(np.concatenate([np.empty(0, np.int32), *(r for r, y in zip(rows, labels) if y)]),
                        minlength=FEATURES)
    spread = every * toxic / total * (1 - toxic / (total + 1)) * (1 - every / (total + 1))
    return np.flatnonzero((every > 1) & ((among - every * toxic / total) ** 2 >= LEAST_TIE * spread))


def fit(rows: list[np.ndarray], copies: list[np.ndarray | None], labels: np.ndarray, penalty: float = 1.0,
        ridge: float = 1e-5, steps: int = 600) -> np.ndarray:
    """Weights of the features, with the bias at the end, by gradient steps with Adam.

    ``copies`` holds the counterfactual copy of each row, or None where it names no group.
    Features without a weight are left out of all steps, and the others numbered anew.
    """
    used = informative(rows, labels)
    number = np.full(FEATURES, -1)
    number[used] = np.arange(len(used))
    renumbered = lambda row: number[row][number[row] >= 0]
    pairs = [i for i, c in enumerate(copies) if c is not None]
    copies = Rows([renumbered(copies[i]) for i in pairs], len(used))
    rows = [renumbered(r) for r in rows]
    data, originals = Rows(rows, len(used)), Rows([rows[i] for i in pairs], len(used))
    weights, mean, square = np.zeros(len(used) + 1), 0.0, 0.0
    score = lambda m: 1 / (1 + np.exp(-np.clip(m, -50, 50)))
    for step in range(1, steps + 1):
        gradient = data.gradient(score(data.margins(weights)) - labels) / len(rows) + ridge * weights
        if pairs:
            a, b = score(originals.margins(weights)), score(copies.margins(weights))
            change = 2 * penalty * (a - b) / len(pairs)
            gradient += originals.gradient(change * a * (1 - a)) - copies.gradient(change * b * (1 - b))
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        weights -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-4)
    found = np.zeros(FEATURES + 1)
    found[np.append(used, FEATURES)] = weights
    return found


def train(docs: DataFrame, labels: DataFrame, terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
          penalty: float = 1.0, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Fit the classifier in one task to a bounded sample of labelled documents.

    Without labelled documents, or with toxic ones only, there is nothing to tell apart:
    all weights are 0, and every text scores 0.5.
    """

    other = swaps(terms)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordFeatures()
        for batch in batches:
            texts = [words_of(t) for t in texts_of(batch)]
            copies = [known.of({other.get(w, w) for w in words}).tobytes() if words.intersection(other) else None
                      for words in texts]
            yield pa.record_batch({"label": batch.column("label"), "copy": pa.array(copies, pa.binary()),
                                   "features": pa.array([known.of(w).tobytes() for w in texts], pa.binary())})

    def fit_sample(sample: pa.Table) -> pa.Table:
        unpack = lambda name: [None if r is None else np.frombuffer(r, np.int32)
                               for r in sample.column(name).to_pylist()]
        labels = sample.column("label").to_numpy()
        weights = np.zeros(FEATURES + 1) if labels.all() else fit(unpack("features"), unpack("copy"), labels, penalty)
        return pa.table({"weights": pa.array([weights.astype(np.float32).tobytes()], pa.binary())})

    sample = labelled_sample(docs, labels, sample_rows).mapInArrow(
        extract, "label int, copy binary, features binary")
    fitted = sample.groupBy().applyInArrow(fit_sample, "weights binary").first()
    return np.frombuffer(fitted[0], np.float32) if fitted else np.zeros(FEATURES + 1, np.float32)


def toxicity(docs: DataFrame, weights: np.ndarray) -> Column:
    """The score, 0 to 1, of the column ``text``; null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    known = WordFeatures()

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weights = shared.value
        rows = [known.of(words_of(t or b"")) for t in texts.cast(pa.large_binary()).to_pylist()]
        margins = np.array([weights[r].sum(dtype=float) + float(weights[-1]) for r in rows], float)
        return pa.array(1 / (1 + np.exp(-np.clip(margins, -50, 50))))

    return score(F.col("text").cast("string"))
