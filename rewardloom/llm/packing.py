"""Pack documents into fixed-length token sequences by concatenating and cutting.

Partitions number their tokens from 0; a prefix sum over the partitions' totals turns
these into offsets in one endless sequence, which is cut every ``length`` tokens. Only
the last sequence is short, so nothing is padded but the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardloom.llm.scratch import stored
from rewardloom.llm.tokens import ids_crc32, shared_tokenizer, text_encoder

ENCODED = "doc_id bigint, part int, first bigint, n_tokens bigint, ids binary"
PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def encoded(docs: DataFrame, end_id: int, tokenizer: str | None = None) -> DataFrame:
    """Token ids per document, numbered within the partition that encoded them."""
    shared = shared_tokenizer(docs.sparkSession, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(shared.value)
        end = np.array([end_id], encoder.type).tobytes()
        part, first = TaskContext.get().partitionId(), 0
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                rows = batch.slice(i, 1000)
                ids = [encoder.encode(t or "") + end for t in rows.column("text").to_pylist()]
                counts = np.array([len(x) // len(end) for x in ids], np.int64)
                firsts = first + np.cumsum(counts) - counts
                first += int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").cast(pa.int64()), pa.array([part] * len(ids), pa.int32()),
                     pa.array(firsts), pa.array(counts), pa.array(ids, pa.binary())],
                    names=["doc_id", "part", "first", "n_tokens", "ids"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(encode, ENCODED)


def pack(docs: DataFrame, length: int = 1024, end_id: int = 0, tokenizer: str | None = None,
         with_ids: bool = False) -> DataFrame:
    """The pieces into which documents are cut, each within one sequence.

    A document is its text's token ids and ``end_id``; null and empty texts are the end
    alone. Columns: ``doc_id``, ``start`` (the document's tokens before the piece),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` (position in
    the sequence), and with ``with_ids`` the packed ids. Repeated rows are packed each;
    an empty table gives no pieces.
    """
    tokens = stored(encoded(docs, end_id, tokenizer), "packing-tokens")
    totals = tokens.groupBy("part").agg(F.sum("n_tokens")).collect()  # a row per partition
    before = np.zeros(max((r[0] for r in totals), default=-1) + 2, np.int64)
    for part, total in totals:
        before[part + 1] = total
    before = np.cumsum(before)
    schema = PIECES + (", ids binary" if with_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            columns = [batch.column(n).to_pylist() for n in ("doc_id", "part", "first", "n_tokens", "ids")]
            for doc, part, first, count, packed in zip(*columns):
                ids = np.frombuffer(packed, f"<u{len(packed) // count}")
                begin = int(before[part]) + first
                edges = [begin, *range((begin // length + 1) * length, begin + count, length), begin + count]
                for a, b in zip(edges, edges[1:]):
                    piece = ids[a - begin:b - begin]
                    rows.append((doc, a - begin, b - a, ids_crc32(piece), count, a // length, a % length,
                                 piece.tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if i == 7 else pa.int64())
                     for i, c in enumerate(list(zip(*rows))[:8 if with_ids else 7])],
                    names=[f.split()[0] for f in schema.split(", ")])

    return tokens.mapInArrow(cut, schema)


def sequences(pieces: DataFrame) -> DataFrame:
    """One row per sequence: its ids, and the boundaries at which documents start or go on."""
    part = F.struct("offset", "length", "doc_id", "start", "ids")
    ordered = pieces.groupBy("sequence_id").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    return ordered.select(
        "sequence_id", F.expr("aggregate(parts, cast('' as binary), (a, p) -> concat(a, p.ids))").alias("ids"),
        F.expr("transform(parts, p -> struct(p.offset, p.length, p.doc_id, p.start))").alias("boundaries"))
