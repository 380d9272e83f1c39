"""Score texts by a bigram model with deleted interpolation.

The probability of a word after another mixes three estimates: the pair's relative
frequency, the word's relative frequency and a uniform one. How much each counts
depends on how often the first word was seen. The weights are learned by expectation-
maximisation on held-out counts: each block of training documents is predicted from
the counts of all other blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardloom.llm import exchange
from rewardloom.llm.scratch import shuffle_files_freed, stored
from rewardloom.llm.words import LOWER, WordHashes, mixed, numbered, texts_of

#: Contexts are grouped by the number of binary digits of their count.
BUCKETS = 65
#: Held-out tokens are summed up by their estimates, rounded to this part of a power of two.
STEPS = 8
#: More than an estimate can have: it is at least one over the number of tokens, below 2 ** 64.
MOST_STEPS = 64 * STEPS + 2
SCORES = ("doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double")
_END = np.uint64(0x5BD1E995)
_PAIR = np.uint64(1)
#: Counts travel in 32 bits. Few keys can be as frequent as this: their counts are sent apart.
LARGE = 0xFFFFFFFF


@dataclass
class Block:
    """A block's tokens and pairs as hashed keys: words are even, pairs are odd."""

    doc_ids: pa.ChunkedArray
    training: np.ndarray
    lengths: np.ndarray
    keys: np.ndarray
    word: np.ndarray
    context: np.ndarray
    pair: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Block:
        hashes, end = WordHashes(), np.array([_END], np.uint64)
        parts = [np.concatenate((hashes.of(t, LOWER), end)) for t in texts_of(table)]
        lengths = np.array([len(p) for p in parts])
        words = np.concatenate(parts) & ~_PAIR
        before = np.roll(words, 1)
        before[0] = _END & ~_PAIR  # a text starts after the end of another
        pairs = mixed(before, words) | _PAIR
        keys, which = numbered(np.concatenate((words, pairs)))
        word, pair = np.split(which, 2)
        training = np.repeat(table.column("training").to_numpy(zero_copy_only=False).astype(bool), lengths)
        context = np.concatenate((np.searchsorted(keys, before[:1]), word[:-1]))
        return cls(table.column("doc_id"), training, lengths, keys, word, context, pair)

    def counts(self) -> np.ndarray:
        """How often each key occurs in the block's training documents."""
        return np.bincount(np.concatenate((self.word[self.training], self.pair[self.training])),
                           minlength=len(self.keys)).astype(np.uint32)

    def estimates(self, counts: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's context bucket and its relative frequencies after the context and alone."""
        context = counts[self.context]
        bucket = np.frexp(context.astype(float))[1]
        return bucket, counts[self.pair] / np.maximum(context, 1), counts[self.word] / max(total, 1)


def _total_counts(keys: np.ndarray, blocks: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The keys' counts in all blocks; :data:`LARGE` stands for those that do not fit.

    The summary holds the training tokens and the distinct training words among the keys,
    then every large key and its count.
    """
    distinct, which = numbered(keys)
    counts = np.bincount(which, weights).astype(np.uint64)
    words, large = counts[distinct & _PAIR == 0], counts >= LARGE
    sums = np.array([words.sum(), np.count_nonzero(words)], np.uint64)
    return (np.minimum(counts, LARGE).astype(np.uint32)[which],
            np.concatenate((sums, np.stack((distinct[large], counts[large]), axis=1).ravel())).tobytes())


def exact_counts(counts: np.ndarray, keys: np.ndarray, large: dict[int, int]) -> np.ndarray:
    """A block's counts with the large ones in full."""
    if not large:
        return counts
    counts = counts.astype(np.int64)
    for i in np.flatnonzero(counts == LARGE):
        counts[i] = large[int(keys[i])]
    return counts


def learned_weights(cells: list[tuple[int, float, float, int]], uniform: float, rounds: int = 60) -> np.ndarray:
    """Mixture weights by context bucket, from (bucket, pair estimate, word estimate, tokens)."""
    weights = np.tile([0.4, 0.4, 0.2], (BUCKETS, 1))
    weights[0] = [0.0, 0.8, 0.2]
    if not cells:
        return weights
    bucket, pair, word, tokens = (np.array(c) for c in zip(*cells))
    estimates = np.column_stack((pair, word, np.full(len(pair), uniform)))
    for _ in range(rounds):
        parts = estimates * weights[bucket]
        parts *= (tokens / parts.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(bucket, p, BUCKETS) for p in parts.T], axis=1)
        # A thousandth of a token each keeps every estimate possible.
        weights = np.where(sums.sum(axis=1, keepdims=True) > 0,
                           (sums + 1e-3) / (sums + 1e-3).sum(axis=1, keepdims=True), weights)
    return weights


def _rounded(estimates: np.ndarray) -> np.ndarray:
    """Estimates as whole steps below 1; 0 for an estimate of 0."""
    return np.where(estimates > 0, 1 - np.rint(STEPS * np.log2(np.where(estimates > 0, estimates, 1))), 0).astype(int)


def _restored(steps: int) -> float:
    return 2.0 ** ((1 - steps) / STEPS) if steps else 0.0


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probabilities of all texts under a model of those where ``training`` holds.

    Tokens are the words between ASCII white space, with A-Z in lower case, and one end
    per text. Columns: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (all training tokens), ``base_score`` (word counts plus one) and
    ``score`` (the interpolated model). Null and empty texts are the end alone, and
    repeated rows count each. Without training texts every word is equally likely.
    """
    blocks = exchange.block_count(exchange.text_bytes(docs))
    rows = exchange.hashed_blocks(docs.select("doc_id", F.col("text").cast("string").alias("text"),
                                              F.coalesce(training, F.lit(False)).alias("training")), blocks)

    def send_counts(table: pa.Table) -> pa.Table:
        block = Block.of(table)
        return exchange.packed(table.column("block")[0].as_py(), block.keys, blocks, block.counts())

    counts = stored(exchange.answered(rows.groupBy("block").applyInArrow(send_counts, exchange.MESSAGE),
                                      _total_counts, blocks), "ngram-counts")
    sums = counts.where(F.col("block") == exchange.SUMMARY).select("answers").collect()  # 16 bytes per key range, and large keys
    sums = [np.frombuffer(r[0], np.uint64).tolist() for r in sums]
    total, words = sum(s[0] for s in sums), sum(s[1] for s in sums)
    large = {key: count for s in sums for key, count in zip(s[2::2], s[3::2])}
    uniform = 1 / (words + 1)
    by_block = rows.groupBy("block")
    answers = counts.where(F.col("block") != exchange.SUMMARY).groupBy("block")

    def held_out(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block.of(table)
        own = block.counts()
        others = exact_counts(exchange.received(answers, np.uint32), block.keys, large) - own
        bucket, pair, word = block.estimates(others, total - int(block.training.sum()))
        cells = ((bucket * MOST_STEPS + _rounded(pair)) * MOST_STEPS + _rounded(word))[block.training]
        cells, tokens = np.unique(cells, return_counts=True)
        parts = cells // MOST_STEPS ** 2, cells // MOST_STEPS % MOST_STEPS, cells % MOST_STEPS
        return pa.table([*(pa.array(p, pa.int32()) for p in parts), pa.array(tokens, pa.int64())],
                        names=["bucket", "pair", "word", "tokens"])

    with shuffle_files_freed(docs.sparkSession):
        # Bounded by the rounding: at most some hundred steps for either estimate and 65 buckets.
        cells = (by_block.cogroup(answers).applyInArrow(held_out, "bucket int, pair int, word int, tokens bigint")
                 .groupBy("bucket", "pair", "word").agg(F.sum("tokens")).collect())
    weights = learned_weights([(b, _restored(p), _restored(w), n) for b, p, w, n in cells], uniform)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block.of(table)
        counts = exact_counts(exchange.received(answers, np.uint32), block.keys, large)
        bucket, pair, word = block.estimates(counts, total)
        mix = weights[bucket]
        seen = counts[block.word].astype(np.int64)
        starts = np.cumsum(block.lengths) - block.lengths
        by_text = lambda values: pa.array(np.add.reduceat(values, starts))
        return pa.table({
            "doc_id": block.doc_ids.cast(pa.int64()), "n_tokens": pa.array(block.lengths, pa.int64()),
            "n_known": by_text((seen > 0).astype(np.int64)),
            "base_score": by_text(np.log10((seen + 1) / (total + words + 1))),
            "score": by_text(np.log10(mix[:, 0] * pair + mix[:, 1] * word + mix[:, 2] * uniform))})

    scored = by_block.cogroup(answers).applyInArrow(score, SCORES)
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))
