"""Take over an archive of old window files: compact it by day, or import it into the
ingest table with a manifest that says what is there and what must be fetched again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardloom import schemas
from rewardloom.functions import columns as C
from rewardloom.operators import fetches as fetch_ops, storage
from rewardloom.plans.jobs import INGEST_TABLE_SCHEMA, read_ingested
from rewardloom.session import fresh_folder
from rewardloom.sinks import writers as W
from rewardloom.sources import legacy_files, tables

COMPACTED_COLUMNS = ("day",) + schemas.KEEPER_TRANSACTION_COLUMNS
MANIFEST_COLUMNS = ("window_start", "window_end", "window_id", "date", "stored_rows", "row_count")


def named_windows(files: DataFrame) -> DataFrame:
    """``name``, ``folder_day`` and the window bounds of the window files."""
    listing = files.select("name", F.octet_length("content").alias("size_bytes"),
                           F.lit(None).cast("timestamp").alias("updated"))
    return storage.raw_object_windows(listing).select("name", "folder_day", "window_after", "window_till")


def run_compaction(files: DataFrame, out: str) -> None:
    """Merge each day folder's window files into one file under ``out``, rows as they are.

    A day has 144 windows at most, so its rows fit one task. A day compacted again is
    replaced; the window files stay.
    """
    rows = legacy_files.stored_rows(files).join(named_windows(files).select("name", "folder_day"), "name")
    by_day = rows.select(F.col("folder_day").alias("day"), *schemas.KEEPER_TRANSACTION_COLUMNS)
    W.write_partitions(by_day.repartition("day"), out, ["day"])


def run_import(files: DataFrame, table: str, manifest: str) -> None:
    """Import window files into the ingest table, and record every window of their span.

    As in live ingest, a window holds distinct rows whose block time lies inside it; a row
    on its start belongs to the window before. Manifest entries of windows without a file
    have no counts, which marks them for fetching.
    """
    spark = files.sparkSession
    windows = named_windows(files)
    time = C.parse_iso_second(F.col("block_timestamp_iso8601"))
    rows = (legacy_files.stored_rows(files).join(windows, "name")
            .where((time > F.col("window_after")) & (time <= F.col("window_till")))
            .select(*schemas.KEEPER_TRANSACTION_COLUMNS, F.to_date(time).alias("date"),
                    F.to_date("window_after").alias("window_date"), C.window_id(F.col("window_after")).alias("window_id"))
            .repartition("window_id").distinct())
    W.write_partitions(rows, table, ["window_date", "window_id"])
    kept = spark.read.schema(INGEST_TABLE_SCHEMA).parquet(table).groupBy("window_id").agg(F.count(F.lit(1)).alias("_rows"))
    stored = legacy_files.stored_counts(files).join(windows, "name").groupBy(
        F.col("window_after").alias("window_start")).agg(F.sum("stored_rows").alias("stored_rows"))
    bounds = windows.agg(F.min("window_after").alias("lo"), F.max("window_till").alias("hi"))
    entries = (fetch_ops.window_grid(bounds).join(stored, "window_start", "left").join(kept, "window_id", "left")
               .withColumn("row_count", F.when(F.col("stored_rows").isNotNull(), F.coalesce("_rows", F.lit(0)))))
    W.append_manifest(entries.select(*MANIFEST_COLUMNS), manifest)


def compact_stored_windows(spark: SparkSession, root: str) -> DataFrame:
    """The archived window files compacted by day, read back."""
    out = fresh_folder(spark, "compacted-windows")
    run_compaction(tables.window_files(spark, root), out)
    return spark.read.parquet(out).select(*COMPACTED_COLUMNS)


def _imported(spark: SparkSession, root: str) -> tuple[str, str]:
    out = fresh_folder(spark, "imported-windows")
    run_import(tables.window_files(spark, root), f"{out}/ingest", f"{out}/manifest")
    return f"{out}/ingest", f"{out}/manifest"


def legacy_raw_import(spark: SparkSession, root: str) -> DataFrame:
    """The archived window files imported into an ingest table, read back."""
    return read_ingested(spark, *_imported(spark, root))


def legacy_import_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every window of the archive's span with the rows stored and imported."""
    return W.current_manifest(spark, _imported(spark, root)[1]).select(*MANIFEST_COLUMNS)
