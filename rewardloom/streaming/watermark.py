"""Event-time bounded processing of arriving keeper rows.

Live ingest appends every batch's keeper rows to an arrival log (partitioned by
batch id). Two streams read that log:

* :func:`start_dedup_within_watermark` keeps each distinct keeper row once while
  it is within ``delay`` of the newest block time seen, comparing new rows only with
  kept rows of that span; a row behind the watermark is dropped. The newest block time
  counts one ingest batch later than for the routing below.
* :func:`start_late_row_routing` splits each ingest batch into rows at or after the
  watermark and rows behind it, writing the late ones to a side table for the
  next backfill instead of dropping them.

The watermark of an ingest batch is the newest block time of all earlier ingest batches
minus ``delay``. It goes by the batch that brought a row, so neither the number of files
that a batch was written as nor how many of them one trigger reads changes a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rewardloom import schemas
from rewardloom.functions import columns as C
from rewardloom.sinks import writers as W

ARRIVALS_SCHEMA = T.StructType([
    T.StructField("block_height", T.LongType()),
    T.StructField("block_timestamp_iso8601", T.StringType()),
    T.StructField("keeper_address", T.StringType()),
    T.StructField("instruction_type", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("window_id", T.StringType()),
    T.StructField("window_date", T.DateType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])


def _arrivals(spark: SparkSession, arrivals: str, files_per_batch: int | None) -> DataFrame:
    log = spark.readStream.schema(ARRIVALS_SCHEMA)
    if files_per_batch is not None:
        log = log.option("maxFilesPerTrigger", files_per_batch)
    return log.parquet(arrivals).withColumn("block_time", C.parse_iso_second(F.col("block_timestamp_iso8601")))


def batch_watermarks(rows: DataFrame, trigger: int, marks: str, delay_seconds: int, behind: int = 1) -> DataFrame:
    """The ``watermark`` of each ingest batch (``batch_id``) in ``rows``; NULL for the first ones.

    It follows the newest block time up to the batch that lies ``behind`` batches earlier.
    ``marks`` keeps these times by trigger, so a replayed trigger gets the same watermarks.
    """
    spark, schema = rows.sparkSession, "batch_id long, newest long, trigger long"
    found = {r.batch_id: r.newest for r in rows.groupBy("batch_id").agg(
        F.max(F.unix_micros("block_time")).alias("newest")).collect()}
    before = []
    if found and W.path_exists(spark, marks):
        before = (spark.read.schema(schema).parquet(marks)
                  .where((F.col("trigger") < trigger) & (F.col("batch_id") <= max(found)))
                  .groupBy("batch_id").agg(F.max("newest").alias("newest"))
                  .orderBy(F.desc("batch_id")).limit(behind + len(found)).collect())
    times = {r.batch_id: r.newest for r in before}
    newest, reached, watermarks = None, [], []
    for batch_id in sorted(times.keys() | found.keys()):
        if batch_id in found:
            seen = reached[-behind] if len(reached) >= behind else None
            watermarks.append((batch_id, None if seen is None else seen - delay_seconds * 1_000_000))
        newest = max((t for t in (newest, times.get(batch_id), found.get(batch_id)) if t is not None), default=None)
        reached.append(newest)
        if batch_id in found:
            found[batch_id] = newest
    W.write_partitions(spark.createDataFrame([(*mark, trigger) for mark in found.items()], schema), marks, ["trigger"])
    return (spark.createDataFrame(watermarks, "batch_id long, watermark long")
            .withColumn("watermark", F.timestamp_micros("watermark")))


def _start(rows: DataFrame, each_batch, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


class RecentRowKeeper:
    """``foreachBatch`` body that keeps each row once and drops rows behind the watermark."""

    SCHEMA = T.StructType([f for f in ARRIVALS_SCHEMA if f.name in schemas.INGEST_COLUMNS] + [
        T.StructField("block_time", T.TimestampType()), T.StructField("arrived_at", T.TimestampType()),
        T.StructField("trigger", T.LongType())])

    def __init__(self, out: str, delay_seconds: int):
        self.out = out.rstrip("/")
        self.delay_seconds = delay_seconds

    def __call__(self, batch: DataFrame, trigger: int) -> None:
        spark = batch.sparkSession
        marks = batch_watermarks(batch, trigger, f"{self.out}_high_water", self.delay_seconds, behind=2)
        row = [*schemas.INGEST_COLUMNS, "block_time"]
        rows = (batch.join(F.broadcast(marks), "batch_id")
                .where(F.coalesce(F.col("block_time") > F.col("watermark"), F.lit(True)))
                .select(*row, "arrived_at", F.lit(True).alias("is_new")))
        if W.path_exists(spark, self.out):
            kept = spark.read.schema(self.SCHEMA).parquet(self.out).where(F.col("trigger") < trigger)
            oldest = marks.agg(F.min("watermark"), F.count_if(F.col("watermark").isNull())).first()
            if oldest[0] is not None and not oldest[1]:
                kept = kept.where(F.coalesce(F.col("block_time") > F.lit(oldest[0]), F.lit(True)))
            rows = rows.unionByName(kept.select(*row, "arrived_at", F.lit(False).alias("is_new")))
        once = rows.groupBy(*row).agg(F.min("arrived_at").alias("arrived_at"), F.min("is_new").alias("is_new"))
        W.write_partitions(once.where("is_new").drop("is_new").withColumn("trigger", F.lit(trigger)), self.out, ["trigger"])


def start_dedup_within_watermark(spark: SparkSession, arrivals: str, out: str, checkpoint: str,
                                 delay: str = "2 hours", files_per_batch: int | None = None,
                                 available_now: bool = True) -> StreamingQuery:
    """Stream distinct keeper rows to ``out``, compared over a span bounded by ``delay``."""
    seconds = spark.range(1).select(F.unix_seconds(F.expr(f"timestamp_seconds(0) + INTERVAL {delay}"))).first()[0]
    return _start(_arrivals(spark, arrivals, files_per_batch), RecentRowKeeper(out, seconds), checkpoint, available_now)


def recent_rows(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(RecentRowKeeper.SCHEMA).parquet(out).drop("trigger")


class LateRowRouter:
    """``foreachBatch`` body that routes rows behind the watermark to a side table."""

    def __init__(self, out: str, delay_seconds: int):
        self.out = out.rstrip("/")
        self.delay_seconds = delay_seconds

    def __call__(self, batch: DataFrame, trigger: int) -> None:
        marks = batch_watermarks(batch, trigger, f"{self.out}/high_water", self.delay_seconds)
        routed = (batch.join(F.broadcast(marks), "batch_id")
                  .withColumn("route", F.when(F.col("block_time") < F.col("watermark"), F.lit("late"))
                              .otherwise(F.lit("on_time")))
                  .withColumnRenamed("batch_id", "routed_batch").withColumn("trigger", F.lit(trigger)))
        W.write_partitions(routed, f"{self.out}/routed", ["routed_batch", "trigger"])


def start_late_row_routing(spark: SparkSession, arrivals: str, out: str, checkpoint: str,
                           delay_seconds: int = 7200, files_per_batch: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    return _start(_arrivals(spark, arrivals, files_per_batch), LateRowRouter(out, delay_seconds), checkpoint, available_now)


def routed_rows(spark: SparkSession, out: str) -> DataFrame:
    return (spark.read.parquet(f"{out.rstrip('/')}/routed")
            .select(*schemas.INGEST_COLUMNS, "block_time", "arrived_at", "watermark", "route",
                    "routed_batch"))
