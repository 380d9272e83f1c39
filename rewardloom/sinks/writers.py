"""Writers for published results.

* Partitioned tables are written with dynamic partition overwrite: a rerun
  replaces exactly the partitions it produces and never appends twice.
* Snapshots ("current" totals or statistics) are written as a new version
  folder each time; readers take the newest committed version, so a snapshot is
  replaced whole and atomically, and nothing is deleted in place.
* The window manifest is an append-only log; the newest entry of a window wins.
  Ingest writes window rows first and the manifest entry after them, so a crash
  between the two leaves the previous state visible.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

VERSION_COLUMN = "snapshot_version"


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def write_days(df: DataFrame, path: str, partition_by: list[str], days: DataFrame) -> None:
    """Replace the partitions of ``days`` (column ``date``), also of days without rows.

    The last column of ``partition_by`` is the day; a ``month`` may stand before it. A
    published day that ``df`` has no rows for is overwritten with an empty file.
    """
    spark, column, published = df.sparkSession, partition_by[-1], {}
    if path_exists(spark, path):
        for row in days.select("date").distinct().collect():  # calendar-sized
            values = {"month": f"{row.date:%Y-%m}", column: row.date.isoformat()}
            folder = "/".join([path.rstrip("/"), *(f"{name}={values[name]}" for name in partition_by)])
            if path_exists(spark, folder):
                published[row.date] = folder
    write_partitions(df, path, partition_by)
    if published:
        filled = {r[0] for r in df.where(F.col(column).isin(*published)).select(column).distinct().collect()}
        for day in published.keys() - filled:
            (df.where(F.lit(False)).drop(*partition_by).write.mode("overwrite")
             .option("partitionOverwriteMode", "static").parquet(published[day]))


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def new_version() -> str:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new version of the snapshot at ``path``; returns the version."""
    version = new_version()
    (df.write.mode("errorifexists").partitionBy(*partition_by)
     .parquet(f"{path.rstrip('/')}/{VERSION_COLUMN}={version}"))
    return version


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Versions of the snapshot at ``path`` whose write committed, oldest first."""
    p, fs = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    prefix = f"{VERSION_COLUMN}="
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(name[len(prefix):])
    return sorted(out)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest committed version of the snapshot at ``path`` (None if none)."""
    versions = committed_versions(spark, path)
    if not versions:
        return None
    return spark.read.parquet(f"{path.rstrip('/')}/{VERSION_COLUMN}={versions[-1]}")


def append_manifest(manifest: DataFrame, path: str) -> None:
    """Append manifest entries, stamped with the commit time of this write."""
    stamped = manifest.withColumn("committed_at", F.lit(dt.datetime.now(dt.timezone.utc)))
    append(stamped, path)


def current_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The newest manifest entry of every window."""
    log = spark.read.parquet(path)
    newest = Window.partitionBy("window_id").orderBy(F.desc("committed_at"))
    return (log.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1)
            .drop("_n", "committed_at"))


def read_ingest_table(spark: SparkSession, table: str, manifest: str) -> DataFrame:
    """Rows of the ingest table whose window's newest manifest entry counts rows.

    A window replaced by an empty response keeps no visible rows even though its
    old partition folder is still on storage.
    """
    rows = spark.read.parquet(table)
    live = current_manifest(spark, manifest).where(F.col("row_count") > 0).select("window_id")
    return rows.join(live, "window_id", "left_semi")
