"""Keys exchanged directly and by relays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from rewardloom.llm import exchange

BLOCKS = 90


def block_keys(block):
    """Some keys that every block has, and some of few blocks; one block has none."""
    draw = np.random.default_rng(block)
    keys = np.concatenate((np.arange(5) << 59, draw.integers(0, 1 << 62, 3), draw.integers(0, 200, 40) << 54))
    return np.unique(keys.astype(np.uint64) * np.uint64(2)) if block != 7 else np.empty(0, np.uint64)


@pytest.mark.parametrize("most", [exchange.MOST_MESSAGES, 10])
def test_every_key_is_answered(spark, most):
    def later_blocks(keys, blocks, weights):
        """How many earlier entries the same key has, and the sum of all weights."""
        order = np.argsort(keys, kind="stable")
        first = np.searchsorted(keys[order], keys[order])
        earlier = np.empty(len(keys), np.uint32)
        earlier[order] = np.arange(len(keys)) - first
        assert (np.diff(blocks) >= 0).all()
        return earlier, np.array([weights.sum()], np.uint64).tobytes()

    names = [field.split()[0] for field in exchange.MESSAGE.split(", ")]
    sent = [exchange.packed(b, block_keys(b), BLOCKS, np.full(len(block_keys(b)), b, np.uint32), most) for b in range(BLOCKS)]
    assert max(s.num_rows for s in sent) <= most
    messages = spark.createDataFrame([tuple(r[n] for n in names) for s in sent for r in s.to_pylist()], exchange.MESSAGE)
    answers = exchange.answered(messages, later_blocks, BLOCKS, most).toArrow()
    seen, total = {}, 0
    for block in range(BLOCKS):
        own = answers.filter(pc.equal(answers.column("block"), block))
        expected = [seen.get(k, 0) for k in block_keys(block).tolist()]
        assert exchange.received(own, np.uint32).tolist() == expected
        total += block * len(expected)
        seen |= {k: n + 1 for k, n in zip(block_keys(block).tolist(), expected)}
    sums = answers.filter(pc.equal(answers.column("block"), exchange.SUMMARY)).column("answers").to_pylist()
    assert sum(int(np.frombuffer(s, np.uint64)[0]) for s in sums) == total


def test_messages_per_block_stay_bounded():
    for blocks in (10, 4096, 4097, 10 ** 5, 10 ** 7):
        size = exchange.district_size(blocks)
        assert size <= exchange.MOST_MESSAGES and -(-blocks // size) <= exchange.MOST_MESSAGES
