"""Window files of the old landing layout, decoded inside tasks.

The old layout stores one Parquet file per window at
``raw/<day>/<after>-<till>.parquet``, with colons in the names, columns named by
their dotted JSON path (``block.height``, ``block.timestamp.iso8601``), the fee
payer renamed to a program-specific keeper column, a pandas index column, and a
file with no columns at all for an empty window.

Files come as rows of ``name`` and ``content``: from an archive table that holds them,
or read from a folder by :func:`files_under`. Spark's Parquet reader cannot open them
where they lie (colon names, empty schemas), so tasks decode them with pyarrow.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rewardloom.operators import storage

# Old column names (dotted paths and earlier keeper column names) and the
# ingest column each becomes. Programs also put their own name before ``keeper_address``.
OLD_COLUMN_NAMES = {
    "block.height": "block_height",
    "block_height": "block_height",
    "block.timestamp.iso8601": "block_timestamp_iso8601",
    "block_timestamp_iso8601": "block_timestamp_iso8601",
    "transaction.feePayer": "keeper_address",
    "keeper_address": "keeper_address",
    "instruction_type": "instruction_type",
    "transaction.signature": "transaction_id",
    "transaction_id": "transaction_id",
}

ROWS = pa.schema({"name": pa.string(), "block_height": pa.int64(), "block_timestamp_iso8601": pa.string(),
                  "keeper_address": pa.string(), "instruction_type": pa.string(), "transaction_id": pa.string()})
COUNTS = pa.schema({"name": pa.string(), "stored_rows": pa.int64()})


def _rows(name: str, file: pq.ParquetFile) -> Iterator[pa.RecordBatch]:
    """A file's rows under today's column names; columns it lacks are null."""
    places = {}
    for i, column in enumerate(file.schema_arrow.names):
        target = OLD_COLUMN_NAMES.get(column) or ("keeper_address" if column.endswith("_keeper_address") else None)
        places.setdefault(target, i)
    for batch in file.iter_batches() if file.metadata.num_rows else ():
        columns = [batch.column(places[f.name]).cast(f.type) if f.name in places else pa.nulls(batch.num_rows, f.type)
                   for f in list(ROWS)[1:]]
        yield pa.RecordBatch.from_arrays([pa.array([name] * batch.num_rows), *columns], schema=ROWS)


def _count(name: str, file: pq.ParquetFile) -> Iterator[pa.RecordBatch]:
    yield pa.RecordBatch.from_arrays([[name], pa.array([file.metadata.num_rows])], schema=COUNTS)


def _decoded(files: DataFrame, read, schema: pa.Schema) -> DataFrame:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("name"), batch.column("content")):
                yield from read(name.as_py(), pq.ParquetFile(pa.BufferReader(content.as_buffer())))

    return files.select("name", "content").mapInArrow(decode, from_arrow_schema(schema))


def window_files(files: DataFrame) -> DataFrame:
    """The files whose name is that of a window; markers, uploads and copies are left out."""
    return files.where(storage.names_a_window())


def stored_rows(files: DataFrame) -> DataFrame:
    """Every row of every window file with the file's ``name``, repeats included."""
    return _decoded(window_files(files), _rows, ROWS)


def stored_counts(files: DataFrame) -> DataFrame:
    """``name`` and ``stored_rows`` of every window file, from its footer alone."""
    return _decoded(window_files(files), _count, COUNTS)


def _content(path: str) -> bytes:
    system, inner = pafs.FileSystem.from_uri(path)
    with system.open_input_file(inner) as file:
        return file.read()


def files_under(spark: SparkSession, raw_root: str) -> DataFrame:
    """``name`` and ``content`` of the window files under ``raw_root``, the folder holding ``raw/``.

    Only paths are listed with Spark's ``binaryFile`` source: Hadoop's local file system
    cannot open names with colons. Tasks read the files by path.
    """
    paths = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(f"{raw_root.rstrip('/')}/raw").select("path"))
    named = paths.select(F.regexp_extract("path", r"(raw/[^/]+/[^/]+)$", 1).alias("name"), "path")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, path in zip(*(column.to_pylist() for column in batch.columns)):
                yield pa.RecordBatch.from_arrays([[name], pa.array([_content(path)], pa.binary())], ["name", "content"])

    return named.where(storage.names_a_window()).repartition("path").mapInArrow(read, "name string, content binary")
