"""Token ids as Arrow stream files of equal-length sequences with masks.

Every record batch holds two fixed-size-list columns, ``ids`` and ``mask``, so a reader
that maps a file into memory reaches any sequence by arithmetic and without a copy. The
documents of a file follow each other through its sequences; only the last one has
padding, where the mask is false. A table beside the files says where documents begin.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardloom.llm.scratch import shuffle_files_freed
from rewardloom.llm.tokens import ids_crc32, shared_tokenizer, text_encoder

INDEX = "doc_id bigint, file string, first bigint, n_tokens bigint"
DOCUMENTS = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
BATCH_SEQUENCES = 256
#: A file ends with the document that brings its ids to this many bytes.
FILE_BYTES = 256 << 20


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder that all executors share."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


class TokenFileWriter:
    """Writes ids, as they come, into sequences of ``length``."""

    def __init__(self, uri: str, length: int, id_type: str):
        system, path = file_system(uri)
        self.length, self.type, self.waiting = length, np.dtype(id_type), []
        self.size = 0
        kind = pa.from_numpy_dtype(self.type)
        self.schema = pa.schema({"ids": pa.list_(kind, length), "mask": pa.list_(pa.bool_(), length)})
        self.file = system.open_output_stream(path)
        self.stream = ipc.new_stream(self.file, self.schema)

    def append(self, ids: bytes) -> None:
        self.waiting.append(ids)
        self.size += len(ids)
        if self.size >= BATCH_SEQUENCES * self.length * self.type.itemsize:
            self._write(whole=True)

    def _write(self, whole: bool) -> None:
        ids = np.frombuffer(b"".join(self.waiting), self.type)
        rows = len(ids) // self.length if whole else -(-len(ids) // self.length)
        used = min(len(ids), rows * self.length)
        self.waiting = [ids[used:].tobytes()]
        self.size = len(self.waiting[0])
        values, mask = np.zeros(rows * self.length, self.type), np.zeros(rows * self.length, bool)
        values[:used], mask[:used] = ids[:used], True
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(v), self.length) for v in (values, mask)]
        for i in range(0, rows, BATCH_SEQUENCES):
            self.stream.write_batch(pa.record_batch([x.slice(i, BATCH_SEQUENCES) for x in lists], schema=self.schema))

    def close(self) -> None:
        if self.size:
            self._write(whole=False)
        self.stream.close()
        self.file.close()


class TokenFile:
    """Random access to the sequences of one file; local files are mapped, not read."""

    def __init__(self, uri: str):
        system, path = file_system(uri)
        local = isinstance(system, fs.LocalFileSystem)
        with pa.memory_map(path) if local else system.open_input_file(path) as source:
            self.table = ipc.open_stream(source).read_all()
        self.batches = self.table.to_batches()
        self.length = self.table.schema.field("ids").type.list_size
        self.flat = [b.column("ids").flatten().to_numpy() for b in self.batches]
        self.ends = np.cumsum([len(x) for x in self.flat])

    def sequence(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """The ids of sequence ``i``, a view of the file, and its mask."""
        batch = int(np.searchsorted(self.ends, i * self.length, side="right"))
        row = i - (int(self.ends[batch]) - len(self.flat[batch])) // self.length
        return (self.flat[batch][row * self.length:(row + 1) * self.length],
                self.batches[batch].column("mask")[row].values)

    def ids(self, first: int, count: int) -> np.ndarray:
        """``count`` ids from the position ``first`` on, across sequences."""
        batch, parts = int(np.searchsorted(self.ends, first, side="right")), []
        while count:
            begin = first - (int(self.ends[batch]) - len(self.flat[batch]))
            parts.append(self.flat[batch][begin:begin + count])
            first, count, batch = first + len(parts[-1]), count - len(parts[-1]), batch + 1
        return np.concatenate(parts) if len(parts) != 1 else parts[0]


def write_token_files(docs: DataFrame, folder: str, length: int = 2048, end_id: int = 2,
                      tokenizer: str | None = None, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write the documents' ids in ascending ``doc_id`` and return the table of documents.

    Each text's ids are followed by ``end_id``; null and empty texts are the end alone.
    Null ids of documents come first, and repeated ids follow each other. Each range of
    ids fills files in ``folder``, the next one once a file's ids take ``file_bytes``; the
    table is stored beside them as ``documents`` with
    ``doc_id``, ``file``, ``first`` (position in the file) and ``n_tokens``. A retried task
    writes a new file, and the table names only files of finished tasks.
    """
    spark = docs.sparkSession
    shared = shared_tokenizer(spark, tokenizer)
    system, path = file_system(folder)
    system.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = text_encoder(shared.value), None
        files, first = 0, 0
        width = np.dtype(encoder.type).itemsize
        end = np.array([end_id], encoder.type).tobytes()
        for batch in batches:
            names, firsts, counts = [], [], []
            for text in batch.column("text").to_pylist():
                if not writer:
                    name = f"{TaskContext.get().partitionId():06d}-{files:06d}-{uuid.uuid4().hex}.arrows"
                    writer = TokenFileWriter(f"{folder}/{name}", length, encoder.type)
                    files, first = files + 1, 0
                ids = encoder.encode(text or "") + end
                writer.append(ids)
                names.append(name)
                firsts.append(first)
                counts.append(len(ids) // width)
                first += counts[-1]
                if first * width >= file_bytes:
                    writer.close()
                    writer = None
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(names, pa.string()),
                 pa.array(firsts, pa.int64()), pa.array(counts, pa.int64())],
                names=["doc_id", "file", "first", "n_tokens"])
        if writer:
            writer.close()

    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select("doc_id", F.col("text").cast("string").alias("text"))
               .repartitionByRange(ranges, "doc_id").sortWithinPartitions("doc_id"))
    with shuffle_files_freed(spark):
        ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/documents")
    return spark.read.schema(INDEX).parquet(f"{folder}/documents")


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """Read every document's ids back: its place in the whole, its length and its CRC-32."""
    totals = index.groupBy("file").agg(F.sum("n_tokens")).orderBy("file").collect()  # a row per file
    ends = np.cumsum([t for _, t in totals]).tolist()
    before = {name: end - total for (name, total), end in zip(totals, ends)}

    def read(documents: pa.Table) -> pa.Table:
        name = documents.column("file")[0].as_py()
        file = TokenFile(f"{folder}/{name}")
        firsts, counts = documents.column("first").to_numpy(), documents.column("n_tokens").to_numpy()
        return pa.table({
            "doc_id": documents.column("doc_id"), "start": pa.array(firsts + before[name]),
            "n_tokens": documents.column("n_tokens"),
            "ids_crc32": pa.array([ids_crc32(file.ids(a, n)) for a, n in zip(firsts.tolist(), counts.tolist())],
                                  pa.int64())})

    return index.groupBy("file").applyInArrow(read, DOCUMENTS)
