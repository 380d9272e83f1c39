"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two places, drawn from its id, and its parts are put in another order
behind marks: ``<P>`` prefix, ``<S>`` suffix, ``<M>`` middle. Some texts stay as they are.

Parts travel as chunks of a bounded number of code points, keyed by document and by their
position in the output. One shuffle brings a document's chunks together and sorts them, so
a task streams them in output order into a digest, whatever the length of the text. For the
way back, a second sort of the same partitions puts the chunks into the order of the text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import blake2b, sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"
#: The order of the parts behind their marks, by the name of the form.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
#: The order of the parts in the text.
TEXT_ORDER = PREFIX, MIDDLE, SUFFIX
PLAIN = "plain"
#: Code points in a chunk at most, and chunks in a batch.
CHUNK, BATCH = 1 << 15, 500
#: Rows a task remembers to send equal ones once; beyond that it starts afresh.
REMEMBERED_ROWS = 1_000_000

CHUNKS = pa.schema({"doc_id": pa.int64(), "row_key": pa.binary(), "position": pa.int32(), "form": pa.string(),
                    "copies": pa.int32(), "chunk": pa.string()})
#: Chunks in the order of the text, each document's facts before them at position -1.
RESTORED = pa.schema({"row_key": pa.binary(), "position": pa.int64(), "chunk": pa.string(), "doc_id": pa.int64(),
                      "n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(),
                      "output_sha256": pa.string(), "copies": pa.int32()})
DIGESTS = pa.schema({"doc_id": pa.int64(), "n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(),
                     "middle_chars": pa.int64(), "output_sha256": pa.string(), "restored_sha256": pa.string()})


def draws(doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 that depend on the id alone; a null id counts as empty text."""
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in (0, 4, 8, 12)]


def arranged(doc_id: int | None, text: str, plain_percent: int, spm_percent: int) -> tuple[str, list[tuple[str, str]]]:
    """The form of a text, and its parts in output order, each with its mark."""
    one, other, plain, order = draws(doc_id)
    if not text or any(mark in text for mark in MARKS) or plain % 100 >= 100 - plain_percent:
        return PLAIN, [("", text)]
    first, last = sorted((one % (len(text) + 1), other % (len(text) + 1)))
    parts = dict(zip(TEXT_ORDER, (text[:first], text[first:last], text[last:])))
    form = "spm" if order % 100 < spm_percent else "psm"
    return form, [(mark, parts[mark]) for mark in FORMS[form]]


def mapped(df: DataFrame, rows: Callable[[Iterator[tuple]], Iterator[tuple]], schema: pa.Schema) -> DataFrame:
    """``df`` with each partition's rows replaced by those that ``rows`` makes of them."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = rows(_rows(batches))
        while batch := list(islice(made, BATCH)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*batch), schema)], schema=schema)

    return df.mapInArrow(map_batches, from_arrow_schema(schema))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, BATCH).columns))


def output_chunks(docs: DataFrame, plain_percent: int = 10, spm_percent: int = 20, size: int = CHUNK) -> DataFrame:
    """The rearranged texts as chunks; ``position`` orders a document's chunks in its output.

    A null text counts as empty and stays plain, as does a text that holds a mark. The mark
    of a part opens its first chunk. ``row_key`` tells rows apart that have the same id and
    different texts. Equal rows share one key, and ``copies`` adds up to their number: a task
    sends their text once, so rows that repeat without end don't gather anywhere.
    """

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        seen, again = set(), Counter()
        for doc_id, text in rows:
            text = text or ""
            key = blake2b(f"{doc_id}:{text}".encode(), digest_size=16).digest()
            if key in seen:
                again[doc_id, key] += 1
                continue
            if len(seen) == REMEMBERED_ROWS:
                seen.clear()
            seen.add(key)
            form, parts = arranged(doc_id, text, plain_percent, spm_percent)
            chunks = [(mark if start == 0 else "") + part[start:start + size]
                      for mark, part in parts for start in range(0, len(part) or 1, size)]
            for position, chunk in enumerate(chunks):
                yield doc_id, key, position, form, int(position == 0), chunk
        for (doc_id, key), copies in again.items():
            yield doc_id, key, 0, None, copies, None

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return mapped(texts, cut, CHUNKS)


def output_texts(chunks: DataFrame) -> DataFrame:
    """``doc_id``, ``form`` and the whole rearranged text as ``output``, one row per document."""
    one = chunks.where("chunk IS NOT NULL").groupBy("row_key", "position").agg(
        F.first("form").alias("form"), F.first("chunk").alias("chunk"))
    whole = one.groupBy("row_key").agg(
        F.first("form").alias("form"),
        F.expr("array_join(transform(array_sort(collect_list(struct(position, chunk))), p -> p.chunk), '')").alias("output"))
    rows = chunks.groupBy("row_key").agg(F.first("doc_id").alias("doc_id"), F.sum("copies").cast("int").alias("copies"))
    return rows.join(whole, "row_key").select(
        "doc_id", "form", "output", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).drop("col")


def _restored(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Digests each output as it streams by, and finds each chunk's place in the text."""
    for key, chunks in groupby(rows, itemgetter(1)):
        digest, copies, expected, form = sha256(), 0, 0, PLAIN
        part, sizes = 0, [0, 0, 0]
        for doc_id, _, position, named, more, chunk in chunks:
            copies += more
            if chunk is None or position < expected:  # an equal row
                continue
            expected, form = position + 1, named
            digest.update(chunk.encode())
            if form != PLAIN and chunk[:3] in TEXT_ORDER:
                part, chunk = TEXT_ORDER.index(chunk[:3]), chunk[3:]
            sizes[part] += len(chunk)
            yield key, (part << 32) + position, chunk, *[None] * 7
        prefix, middle = (None, None) if form == PLAIN else sizes[:2]
        yield key, -1, None, doc_id, sum(sizes), form, prefix, middle, digest.hexdigest(), copies


def _digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    for _, chunks in groupby(rows, itemgetter(0)):
        _, _, _, *facts, copies = next(chunks)
        digest = sha256()
        for _, _, chunk, *_ in chunks:
            digest.update(chunk.encode())
        for _ in range(copies):
            yield *facts, digest.hexdigest()


def digests(chunks: DataFrame) -> DataFrame:
    """SHA-256 of every output, and of the text rebuilt from its chunks and form alone.

    One row per document: ``n`` code points, of which ``prefix_chars`` and ``middle_chars``
    are before and between the cuts (null for plain texts).
    """
    in_output_order = chunks.repartition("row_key").sortWithinPartitions("row_key", "position")
    in_text_order = mapped(in_output_order, _restored, RESTORED).sortWithinPartitions("row_key", "position")
    return mapped(in_text_order, _digests, DIGESTS)
