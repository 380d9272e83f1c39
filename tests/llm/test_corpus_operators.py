"""The corpus operators against brute-force versions, on made-up texts with odd rows."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rewardloom.llm import embedding_dedup, interpolated_lm, ngram_join, packing, substring_dedup, token_files
from rewardloom.llm.decontamination import find_passages
from rewardloom.llm.fm_index import FMIndex
from rewardloom.llm.tokens import TextEncoder, tokenizer_file
from rewardloom.llm.words import ALPHANUMERIC, LOWER, numbered
from rewardloom.session import fresh_folder

draw = random.Random(5)


def prose(words, vocabulary=400):
    return " ".join(f"w{int(draw.paretovariate(0.6)) % vocabulary}" for _ in range(words))


PASSAGE, LONG = prose(60), prose(9000)
ODD = [(100, None), (101, ""), (102, " \n\t "), (103, "one two"), (104, LONG), (105, LONG), (None, prose(40)),
       (107, PASSAGE), (107, PASSAGE), (108, "é ü \x1c x"), (109, "same " * 500)]
ROWS = ([(i, prose(draw.randint(1, 120))) for i in range(30)]
        + [(30 + i, prose(30) + " " + PASSAGE.replace(" ", "\n" if i % 2 else "  ") + " " + prose(20)) for i in range(12)]
        + [(50 + i, f"{PASSAGE} tail{i}") for i in range(9)] + ODD)


def split(text, table=None):
    data = (text or "").encode()
    return (data.translate(table) if table else data).split()


def test_index_finds_every_occurrence():
    text = np.random.default_rng(1).integers(1, 5, 500)
    index = FMIndex(text, 5)
    phrases = np.random.default_rng(2).integers(1, 5, (50, 3))
    for phrase, low, high in zip(phrases, *index.search(phrases)):
        expected = [i for i in range(498) if (text[i:i + 3] == phrase).all()]
        assert sorted(index.locate(np.arange(low, high)).tolist()) == expected


@pytest.mark.parametrize("passes", [1, 3])
def test_benchmark_passages(spark, documents, monkeypatch, passes):
    items = [(1, PASSAGE), (1, PASSAGE), (2, "One, two"), (3, None), (None, "w1 w2"), (4, ""), (10, " ".join(LONG.split()[50:80]))]
    if passes > 1:
        monkeypatch.setattr("rewardloom.llm.decontamination.PASS_BYTES", sum(len(t or "") for _, t in items) // 3)
    found = find_passages(documents(ROWS), spark.createDataFrame(items, "item_id bigint, text string"))
    windows = [(i, w[k:k + 13]) for i, t in items if (w := split(t, ALPHANUMERIC)) for k in range(max(len(w) - 12, 1))]
    expected = []
    for doc, text in ROWS:
        words, hit, names = split(text, ALPHANUMERIC), set(), set()
        for item, window in windows:
            for k in range(len(words) - len(window) + 1):
                if words[k:k + len(window)] == window:
                    hit.update(range(k, k + len(window)))
                    names |= {str(item)} if item is not None else set()
        expected.append((doc, len(words), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(words)))
    got = [(r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in found.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("width", [20, 5])
def test_repeated_windows_go(documents, width):
    seen, expected = set(), []
    for doc, text in sorted(ROWS, key=lambda r: (r[0] is None, r[0] or 0, r[1] or "")):
        words = split(text)
        gone = set()
        for k in range(len(words) - width + 1):
            window = tuple(words[k:k + width])
            gone.update(range(k, k + width) if window in seen else ())
            seen.add(window)
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        expected.append((doc, len(words), len(gone), kept, kept if gone else text))
    found = substring_dedup.remove_repeats(documents(ROWS), width).select("document.doc_id", "n_words", "n_removed", "kept", "document.text")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_similar_sets_are_linked(documents):
    rows = [r for r in ROWS if r[0] is not None] + [(200 + i, f"{PASSAGE} {' '.join(PASSAGE.split()[i:i + 9])}") for i in range(80)]
    sets = [(d, frozenset(tuple(w[k:k + 4]) for k in range(max(len(w) - 3, 1))) if (w := split(t, LOWER)) else frozenset())
            for d, t in rows]
    component = {d: d for d, _ in rows}
    links = [sum(100 * len(x & y) >= 85 * len(x | y) > 0 for _, y in sets) - bool(x) for _, x in sets]
    for a, x in sets:
        for b, y in sets:
            if a < b and 100 * len(x & y) >= 85 * len(x | y) > 0:
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {d: new if c == old else c for d, c in component.items()}
    got = ngram_join.link_similar(documents(rows), 4, 85).collect()
    assert sorted(map(tuple, got)) == sorted((d, len(s), component[d], n) for (d, s), n in zip(sets, links))
    assert max(links) > ngram_join.LARGEST_GROUP  # some are found across chunks


def test_interpolated_model_counts_and_beats_the_base(documents):
    rows = [(i, t.upper() if t and i and i % 2 else t) for i, t in ROWS]
    got = interpolated_lm.score_texts(documents(rows), F.col("doc_id") % 3 != 0).collect()
    known = [w for d, t in rows if d is not None and d % 3 for w in [*split(t, LOWER), None]]
    assert len(got) == len(rows) and {r.train_tokens for r in got} == {len(known)}
    assert sum(r.n_tokens for r in got) == sum(len(split(t, LOWER)) + 1 for _, t in rows)
    assert sum(r.n_known for r in got) == sum(w in set(known) for _, t in rows for w in [*split(t, LOWER), None])
    assert all(r.score < 0 for r in got) and sum(r.score for r in got) > sum(r.base_score for r in got)
    seen = Counter(known)
    base = lambda t: sum(math.log10((seen[w] + 1) / (len(known) + len(seen) + 1)) for w in [*split(t, LOWER), None])
    assert np.allclose(sorted(r.base_score for r in got), sorted(base(t) for _, t in rows))


def test_counts_beyond_32_bits_are_exact():
    """Three blocks that each saw one word 2 ** 31 times, and another word once."""
    keys, weights = np.array([2, 4, 2, 4, 2, 4], np.uint64), np.array([1 << 31, 1] * 3, np.uint32)
    counts, summary = interpolated_lm._total_counts(keys, None, weights)
    total, words, *large = np.frombuffer(summary, np.uint64).tolist()
    assert (total, words, large) == (3 * (1 << 31) + 3, 2, [2, 3 << 31])
    assert interpolated_lm.exact_counts(counts[:2], keys[:2], dict([large])).tolist() == [3 << 31, 3]


@pytest.mark.parametrize("size", [0, 1, 2, 1000])
def test_hashes_are_numbered_in_order(size):
    """Half of the hashes differ only in their last bits."""
    rng = np.random.default_rng(size)
    keys = np.concatenate((rng.integers(0, 300, size), rng.integers(0, 1 << 62, size))).astype(np.uint64)
    for got, expected in zip(numbered(keys), np.unique(keys, return_inverse=True)):
        assert got.tolist() == expected.tolist()


def test_vectors_are_linked(spark):
    rng = np.random.default_rng(3)
    near = rng.normal(size=(1, 16)) + 0.2 * rng.normal(size=(60, 16))
    vectors = [*rng.normal(size=(100, 16)).tolist(), *near.tolist(), near[0].tolist(), near[0].tolist()]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [None] * 16, 1), (903, [float("nan")] * 16, 1), (904, vectors[0], None), (905, [1.0], 1)]
    got = {r.vec_id: r for r in embedding_dedup.link_vectors(
        spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int")).collect()}
    units = embedding_dedup.unit(np.array(vectors, np.float32))
    linked = (units @ units.T >= 0.93) & (np.arange(len(rows))[:, None] % 2 == np.arange(len(rows)) % 2)
    assert len(got) == len(rows) + len(odd)
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, _, _ in odd)
    found = sum(got[i].n_links for i in range(len(rows)))
    assert 0.9 * (linked.sum() - len(rows)) <= found <= linked.sum() - len(rows) and found > 100


def whole_ids(end):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


def test_pieces_encode_like_whole_texts():
    encoder, whole = TextEncoder(open(tokenizer_file()).read()), whole_ids(0)
    odd = ["".join(draw.choice(" \n\t\r\x1c\u0085 　ab1'é.s!#_×") for _ in range(12)) for _ in range(5000)]
    assert all(np.frombuffer(encoder.encode(t), encoder.type).tolist() == whole(t)[:-1] for t in [*odd, LONG, "<|endoftext|>", "x <|endoftext|> y"])


def test_packed_pieces_cover_every_token_once(documents):
    pieces = packing.pack(documents(ROWS), length=64, with_ids=True)
    sequences = packing.sequences(pieces).orderBy("sequence_id").collect()
    assert [len(s.ids) for s in sequences[:-1]] == [128] * (len(sequences) - 1)
    whole = whole_ids(0)
    stream = np.frombuffer(b"".join(s.ids for s in sequences), np.uint16).tolist()
    texts, starts = {}, []
    for s in sequences:
        for b in s.boundaries:
            place = s.sequence_id * 64 + b.offset
            starts += [(b.doc_id, place)] if b.start == 0 else []
    for (doc, start), (_, stop) in zip(starts, [*starts[1:], (None, len(stream))]):
        texts.setdefault(doc, []).append(stream[start:stop])
    expected = {}
    for doc, text in ROWS:
        expected.setdefault(doc, []).append(whole(text))
    assert texts == expected


@pytest.mark.parametrize("file_bytes", [token_files.FILE_BYTES, 600])
def test_token_files_round_trip(spark, documents, file_bytes):
    folder = fresh_folder(spark, "token-files")
    index = token_files.write_token_files(documents(ROWS), folder, length=32, file_bytes=file_bytes)
    got = sorted((r.start, r.doc_id, r.n_tokens, r.ids_crc32) for r in token_files.read_token_files(index, folder).collect())
    whole, start, expected = whole_ids(2), 0, []
    for doc, text in sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array(whole(text), "<u4")
        expected.append((start, doc, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == expected
    full = index.groupBy("file").agg(F.sum("n_tokens") - F.max_by("n_tokens", "first")).collect()
    assert all(2 * before_the_last < file_bytes for _, before_the_last in full)
    name = index.first().file
    sequence, mask = token_files.TokenFile(os.path.join(folder, name)).sequence(0)
    assert len(sequence) == len(mask) == 32 and not sequence.flags.owndata


def test_empty_tables(spark, documents):
    none = documents([(1, "x")]).where("false")
    items = spark.createDataFrame([(1, "x y")], "item_id bigint, text string")
    assert find_passages(none, items).count() == 0
    assert find_passages(documents([(1, "x")]), items.where("false")).first().n_hit == 0
    assert substring_dedup.remove_repeats(none).count() == 0
    assert ngram_join.link_similar(none).count() == 0
    assert interpolated_lm.score_texts(none, F.lit(True)).count() == 0
    assert packing.pack(none).count() == 0
    folder = fresh_folder(spark, "token-files")
    assert token_files.read_token_files(token_files.write_token_files(none, folder), folder).count() == 0
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert embedding_dedup.link_vectors(vectors).count() == 0
