"""Filling in the middle, importance resampling and byte-pair encoding against brute-force
versions. All texts are made up for the tests, odd ones included."""

import math
import random
import zlib
from collections import Counter
from hashlib import sha256

import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from rewardloom.llm import byte_pairs, fill_in_middle, importance

ODD_TEXTS = [None, "", " ", "a", "née Zoë 漢字 🎉🎉", "with <P> inside", "<M>", "x" * 70_000, "word " * 30_000,
             "Ab́ \x1c\x85   12½ don't  \n\n stop ", "\U000323b0 and \U0003d000 are new letters"]


def sha(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def rows_of(documents, seed: int = 5):
    """Odd and random texts; some rows repeat, some ids repeat with another text, one is null."""
    rng = random.Random(seed)
    words = ["alpha", "Beta", "gamma,", "delta", "e", "12", "ß", "…", "omega-3"]
    texts = ODD_TEXTS + [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(150)]
    rows = [(i * 7, text) for i, text in enumerate(texts)]
    rows += rows[:20] + rows[:5] + [(7, "another text for a known id"), (None, "no id"), (None, None)]
    return rows, documents(rows).withColumn("row_key", F.lit(1)).withColumn("ids", F.lit("clash")).withColumn(
        "score", F.lit("clash")).withColumn("position", F.lit("clash"))


# --- filling in the middle -----------------------------------------------------------

def rearranged(doc_id, text):
    text = text or ""
    digest = sha(f"1:{'' if doc_id is None else doc_id}")
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if text == "" or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.mark.parametrize("size", [3, fill_in_middle.CHUNK])
def test_outputs_and_restored_texts(documents, size):
    rows, docs = rows_of(documents)
    if size == 3:  # many chunks to a text
        rows = [(i, t) for i, t in rows if len(t or "") < 2000]
        docs = documents(rows)
    chunks = fill_in_middle.output_chunks(docs, size=size)
    expected, texts = Counter(), Counter()
    for doc_id, text in rows:
        form, prefix, middle, output = rearranged(doc_id, text)
        expected[doc_id, len(text or ""), form, prefix, middle, sha(output), sha(text or "")] += 1
        texts[doc_id, form, output] += 1
    assert Counter(map(tuple, fill_in_middle.digests(chunks).collect())) == expected
    assert Counter(map(tuple, fill_in_middle.output_texts(chunks).collect())) == texts
    assert len({form for _, _, form, *_ in expected}) == 3


def test_no_documents_to_rearrange(documents):
    chunks = fill_in_middle.output_chunks(documents([]))
    assert fill_in_middle.digests(chunks).count() == fill_in_middle.output_texts(chunks).count() == 0


# --- importance resampling -----------------------------------------------------------

def test_checksums_of_byte_matrices():
    import numpy as np
    rows = np.random.default_rng(1).integers(0, 256, (50, 9), np.uint8)
    assert importance.crc32_of_rows(rows).tolist() == [zlib.crc32(r.tobytes()) for r in rows]


def features(text, width=1):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = regex.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [" ".join(words[i:i + n]) for n in range(1, width + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("width,buckets", [(1, 10_000), (2, 50)])
def test_importance_sample(documents, spark, width, buckets):
    rows, docs = rows_of(documents)
    target = spark.createDataFrame([("i1", "alpha gamma " * 9), ("i2", None), ("i3", "12 Alpha")], "item_id string, text string")
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s = Counter(bucket(f) for _, t in rows for f in features(t, width)[1])
    t = Counter(bucket(f) for r in target.collect() for f in features(r.text, width)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    scored = []
    for doc_id, text in rows:
        words, found = features(text, width)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(sha(f"2024:{'' if doc_id is None else doc_id}")[:8], 16)
        scored.append((words >= 20, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), doc_id, len(found), weight))
    drawn = sorted((r for r in scored if r[0]), key=lambda r: (-r[1], r[2] is None, r[2], r[3]))
    drawn = drawn[:10 * len(drawn) // 100]
    got = importance.resample(docs, target, width=width, buckets=buckets).collect()
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in got) == Counter((r[2], r[3], r[4], r[1]) for r in scored)
    ranked = sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(drawn) + 1)) and len(drawn) > 3
    assert [(r.score, r.doc_id, r.n_features) for r in ranked] == [r[1:4] for r in drawn]


def test_nothing_to_sample(documents, spark):
    assert importance.resample(documents([]), documents([])).count() == 0
    assert importance.resample(documents([(1, "one two")]), documents([])).first()["rank"] is None


# --- byte pairs ----------------------------------------------------------------------

def test_perfect_hash_fills_all_slots():
    ranks = byte_pairs.read_ranks()
    for keys in (ranks, {}, {b"one": 1}, {bytes([i]) * n: i for i in range(9) for n in (1, 2, 3)}):
        found = byte_pairs.PerfectHash(keys)
        assert sorted(found.slots) == sorted(keys.items() or [(b"", None)])
        assert all(found.get(key) == value for key, value in keys.items())
        assert found.get(b"surely not a token") is None


def test_ids_equal_the_library_and_decode_to_the_text(documents):
    rng = random.Random(3)
    characters = [*range(0x20, 0x7f), *range(0xa0, 0x250), 0x85, 0x1c, 9, 10, 0x2028, 0x4e2d, 0x1f600, 0x88f]
    rows, _ = rows_of(documents)
    rows += [(10_000 + i, "".join(chr(rng.choice(characters)) for _ in range(rng.randrange(80)))) for i in range(400)]
    library = tiktoken.Encoding("whole", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.read_ranks(),
                                special_tokens={})
    expected = Counter((i, tuple(library.encode_ordinary(t or "")), (t or "").encode()) for i, t in rows)
    got = byte_pairs.decode(byte_pairs.encode(documents(rows))).collect()
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in got) == expected


def test_nothing_to_encode(documents):
    assert byte_pairs.decode(byte_pairs.encode(documents([]))).count() == 0
