"""Live ingest as a Structured Streaming query.

The stream is the API request log: every response, empty or not, appends one
record to it, while the response rows sit in a response store keyed by
``fetch_id``. Each micro-batch does work proportional to the batch, not to the
history:

1. keeps the good responses of the batch (bad ones are skipped) and loads their
   rows from the response store with a pushed-down ``fetch_id`` filter, keeping
   those inside their window under the keeper-transaction rules;
2. reads only the partitions of the windows it touches, merges the new rows into
   them (each distinct row kept once) and derives the delta: rows never seen
   before. A transaction's rows share one block time and so one window, so the
   touched windows are enough to tell new rows and new transactions apart;
3. stages the merge, which marks the delta, per-keeper counter increments and per-(type, day)
   latest block times under the batch id. A replayed batch finds its committed
   staging and applies the same results again instead of recomputing them;
4. overwrites the touched window partitions, then appends their manifest entries;
5. writes the increments as the batch's partition, so counters are the sum over
   batches, and re-prices the complete days from the earliest changed one,
   seeding the lag from the small per-(type, day) table.

No row is dropped for arriving late: dedup is against the landed table, not
against bounded watermark state.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rewardloom import schemas
from rewardloom.config import DEFAULT, RewardConfig
from rewardloom.functions import columns as C
from rewardloom.operators import attribution, fetches as fetch_ops, instructions as ins
from rewardloom.operators import rewards as rew, transactions as txn
from rewardloom.plans.jobs import INGEST_TABLE_SCHEMA, REWARDS_TABLE_SCHEMA
from rewardloom.session import written_once
from rewardloom.sinks import writers as W

MERGED_SCHEMA = T.StructType([*INGEST_TABLE_SCHEMA.fields, T.StructField("is_new", T.BooleanType())])


class IngestLayout:
    """Folders written by the live ingest stream under one output root."""

    def __init__(self, root: str):
        root = root.rstrip("/")
        self.table = f"{root}/ingest"
        self.manifest = f"{root}/manifest"
        self.seen_fetches = f"{root}/seen_fetches"
        self.staging = f"{root}/staging"
        self.increments = f"{root}/counter_increments"
        self.day_edges = f"{root}/day_edges"
        self.rewards = f"{root}/rewards"
        self.arrivals = f"{root}/arrivals"
        self.checkpoint = f"{root}/checkpoint"
        self.origin = f"{root}/origin"


def _window_date() -> F.Column:
    return F.to_date(F.substring("window_id", 1, 8), "yyyyMMdd")


def _empty_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], INGEST_TABLE_SCHEMA)


def _children(spark: SparkSession, path: str) -> list[str]:
    p, fs = W._hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def read_windows(spark: SparkSession, table: str, window_ids: list[str]) -> DataFrame:
    """Rows of the given windows only; other partitions are never listed."""
    by_day: dict[str, set[str]] = {}
    for w in window_ids:
        by_day.setdefault(f"{w[:4]}-{w[4:6]}-{w[6:8]}", set()).add(w)
    paths = []
    for day, ids in by_day.items():
        folder = f"{table}/window_date={day}"
        present = {name.split("=", 1)[1] for name in _children(spark, folder) if name.startswith("window_id=")}
        paths += [f"{folder}/window_id={w}" for w in sorted(ids & present)]
    if not paths:
        return _empty_table(spark)
    return spark.read.schema(INGEST_TABLE_SCHEMA).option("basePath", table).parquet(*paths)


def read_days_from(spark: SparkSession, table: str, first_day: dt.date) -> DataFrame:
    """Rows of window days on or after ``first_day``; older days are never listed."""
    days = [name.split("=", 1)[1] for name in _children(spark, table) if name.startswith("window_date=")]
    paths = [f"{table}/window_date={d}" for d in sorted(days) if d >= first_day.isoformat()]
    if not paths:
        return _empty_table(spark)
    return spark.read.schema(INGEST_TABLE_SCHEMA).option("basePath", table).parquet(*paths)


def read_landed(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    if not W.path_exists(spark, layout.table):
        return _empty_table(spark)
    return spark.read.schema(INGEST_TABLE_SCHEMA).parquet(layout.table)


def counter_increments(delta: DataFrame, previous: DataFrame, cfg: RewardConfig = DEFAULT) -> DataFrame:
    """Per keeper: transactions and per-type transactions first seen in ``delta``."""
    return count_new_transactions(delta.withColumn("is_new", F.lit(True)).unionByName(
        previous.withColumn("is_new", F.lit(False))), cfg)


def count_new_transactions(merged: DataFrame, cfg: RewardConfig = DEFAULT) -> DataFrame:
    """:func:`counter_increments` of rows that ``is_new`` tells from those landed before."""
    rows = merged.select("keeper_address", "transaction_id", "instruction_type", F.col("is_new").alias("_new"))
    # Per transaction, true where all of its rows (of a type) are new, NULL where it has none.
    transactions = rows.groupBy("keeper_address", "transaction_id").agg(
        F.max("_new").alias("_any_new"), F.min("_new").alias("total_transactions_confirmed"),
        *[F.min(F.when(F.col("instruction_type") == F.lit(t), F.col("_new"))).alias(f"{t}_txns") for t in cfg.keeper_types])
    return transactions.where("_any_new").groupBy("keeper_address").agg(
        *[F.count_if(F.col(c)).alias(c) for c in
          ["total_transactions_confirmed"] + [f"{t}_txns" for t in cfg.keeper_types]])


def dealt_out(responses: DataFrame) -> DataFrame:
    """The same rows, with the responses spread over all tasks.

    Responses of one time lie side by side in the store, so that one or two tasks read nearly
    all rows of a batch. Small batches stay in one task.
    """
    return responses.repartition("fetch_id")


def merge_windows(previous: DataFrame, new: DataFrame) -> DataFrame:
    """Each distinct row of both once; ``is_new`` tells those that ``previous`` lacks.

    A window's rows come out of one task, so that writing the windows makes one file for
    each and not one per task and window.
    """
    rows = (previous.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
            .repartition(int(new.sparkSession.conf.get("spark.sql.shuffle.partitions")), "window_id"))
    return rows.groupBy(*previous.columns).agg(F.min("is_new").alias("is_new"))


class IngestBatch:
    """The ``foreachBatch`` body of the live ingest stream."""

    def __init__(self, responses: Callable[[], DataFrame], rates: DataFrame | None, layout: IngestLayout,
                 program_id: str, cfg: RewardConfig = DEFAULT, first_batch: int = 0):
        self.first_batch = first_batch
        self.responses = responses
        self.rates = rates
        self.layout = layout
        self.program_id = program_id
        self.cfg = cfg

    # -- staging -------------------------------------------------------------------

    def _committed_attempt(self, spark: SparkSession, batch_id: int) -> str | None:
        folder = f"{self.layout.staging}/batch_id={batch_id}"
        for name in sorted(_children(spark, folder)):
            if W.path_exists(spark, f"{folder}/{name}/edges/_SUCCESS"):
                return f"{folder}/{name}"
        return None

    def _stage(self, batch: DataFrame, batch_id: int) -> str | None:
        spark = batch.sparkSession
        good = (fetch_ops.validate_fetches(batch, full=True).where("good")
                .select("fetch_id", "window_after", "window_till"))
        # The batch's good fetches are bounded by the trigger size.
        fetched = good.collect()
        if not fetched:
            return None
        ids = [r.fetch_id for r in fetched]
        touched = sorted({r.window_after.strftime("%Y%m%dT%H%M%S") for r in fetched})
        arrived_at = batch.agg(F.max("requested_at")).first()[0]
        rows = ins.land_from(dealt_out(self.responses().where(F.col("fetch_id").isin(ids))), good, len(fetched))
        new = (txn.keeper_rows(rows, self.program_id, self.cfg)
               .withColumn("window_date", _window_date())
               .select(*[f.name for f in INGEST_TABLE_SCHEMA.fields]))
        previous = read_windows(spark, self.layout.table, touched)
        stage = f"{self.layout.staging}/batch_id={batch_id}/attempt={W.new_version()}"
        new.withColumn("arrived_at", F.lit(arrived_at)).write.parquet(f"{stage}/arrivals")
        good.write.parquet(f"{stage}/fetches")
        staged_new = spark.read.parquet(f"{stage}/arrivals").drop("arrived_at")
        merge_windows(previous, staged_new).write.parquet(f"{stage}/merged")
        merged = spark.read.schema(MERGED_SCHEMA).parquet(f"{stage}/merged")
        delta = merged.where("is_new")
        count_new_transactions(merged, self.cfg).write.parquet(f"{stage}/increments")
        t = F.date_trunc("second", C.parse_iso_second(F.col("block_timestamp_iso8601")))
        # Written last: its commit marks the staging complete.
        (delta.groupBy("instruction_type", "date").agg(F.max(t).alias("last_time"))
         .write.parquet(f"{stage}/edges"))
        return stage

    # -- apply ---------------------------------------------------------------------

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lay, batch_id = self.layout, self.first_batch + batch_id
        stage = self._committed_attempt(spark, batch_id) or self._stage(batch, batch_id)
        if stage is None:
            return
        previous_last_day = self._last_landed_day(spark, before_batch=batch_id)
        fetched = spark.read.parquet(f"{stage}/fetches")
        merged = spark.read.schema(INGEST_TABLE_SCHEMA).parquet(f"{stage}/merged")
        W.write_partitions(merged, lay.table, ["window_date", "window_id"])
        W.write_partitions(fetched.withColumn("batch_id", F.lit(batch_id)), lay.seen_fetches, ["batch_id"])
        W.write_partitions(spark.read.parquet(f"{stage}/arrivals").withColumn("batch_id", F.lit(batch_id)),
                           lay.arrivals, ["batch_id"])
        self._append_manifest(spark, merged, fetched, batch_id)
        for name, path in (("increments", lay.increments), ("edges", lay.day_edges)):
            W.write_partitions(spark.read.parquet(f"{stage}/{name}").withColumn("batch_id", F.lit(batch_id)),
                               path, ["batch_id"])
        if self.rates is not None:
            delta = spark.read.schema(MERGED_SCHEMA).parquet(f"{stage}/merged").where("is_new")
            self._reprice(spark, delta, previous_last_day, batch_id)

    def _last_landed_day(self, spark: SparkSession, before_batch: int | None = None):
        if not W.path_exists(spark, self.layout.seen_fetches):
            return None
        seen = spark.read.parquet(self.layout.seen_fetches)
        if before_batch is not None:
            seen = seen.where(F.col("batch_id") < before_batch)
        return seen.agg(F.max(F.to_date("window_after"))).first()[0]

    def _append_manifest(self, spark, merged: DataFrame, fetched: DataFrame, batch_id: int) -> None:
        touched = fetched.select(C.window_id(F.col("window_after")).alias("window_id")).distinct()
        seen = spark.read.parquet(self.layout.seen_fetches)
        good_per_window = (seen.withColumn("window_id", C.window_id(F.col("window_after")))
                           .join(touched, "window_id", "left_semi")
                           .groupBy("window_id", F.col("window_after").alias("window_start"))
                           .agg(F.count_distinct("fetch_id").alias("good_fetches")))
        counts = merged.groupBy("window_id").agg(F.count(F.lit(1)).alias("_rows"))
        entries = (good_per_window.join(counts, "window_id", "left")
                   .select("window_start",
                           C.window_end(F.col("window_start"), self.cfg).alias("window_end"),
                           "window_id", F.to_date("window_start").alias("date"), "good_fetches",
                           F.coalesce("_rows", F.lit(0)).cast("bigint").alias("row_count"),
                           F.lit(batch_id).alias("batch_id")))
        W.append_manifest(entries, self.layout.manifest)

    def _reprice(self, spark, delta: DataFrame, previous_last_day, batch_id: int) -> None:
        last_day = self._last_landed_day(spark)
        first_changed = delta.agg(F.min("date")).first()[0]
        starts = [d for d in (first_changed, previous_last_day) if d is not None]
        if last_day is None or not starts or min(starts) >= last_day:
            return
        since = min(starts)
        # Midnight rows sit in the previous day's last window.
        recent = (read_days_from(spark, self.layout.table, since - dt.timedelta(days=1))
                  .where((F.col("date") >= F.lit(since)) & (F.col("date") < F.lit(last_day))))
        edges = spark.read.parquet(self.layout.day_edges).where(F.col("batch_id") <= batch_id)
        seeds = (edges.where(F.col("date") < F.lit(since))
                 .groupBy("instruction_type").agg(F.max("last_time").alias("last_time")))
        shares = attribution.daily_shares(lag_after_seeds(recent, seeds))
        days = spark.range(1).select(F.explode(F.sequence(
            F.lit(since), F.date_sub(F.lit(last_day), 1))).alias("date"))
        # Priced once: the writer also looks for days that lost all of their rows.
        priced = written_once(rew.price_shares(shares, self.rates, strict=True), "live-rewards")
        W.write_days(priced, self.layout.rewards, ["date"], days)


def lag_after_seeds(rows: DataFrame, seeds: DataFrame) -> DataFrame:
    """The time lag of ``rows`` given each type's last time before them.

    ``seeds`` (``instruction_type``, ``last_time``) becomes one placeholder row per
    type, so the first row of the range keeps its gap; placeholders are dropped.
    """
    real = (rows.select(*schemas.INGEST_COLUMNS)
            .withColumn("date_time", F.date_trunc("second", C.parse_iso_second(F.col("block_timestamp_iso8601"))))
            .withColumn("_seed", F.lit(False)))
    placeholders = seeds.select(
        F.lit(None).cast("bigint").alias("block_height"),
        F.lit(None).cast("string").alias("block_timestamp_iso8601"),
        F.lit(None).cast("string").alias("keeper_address"), "instruction_type",
        F.lit(None).cast("string").alias("transaction_id"),
        F.to_date("last_time").alias("date"),
        C.window_id(C.window_start(F.col("last_time"))).alias("window_id"),
        F.col("last_time").alias("date_time"),
        F.lit(True).alias("_seed"))
    lagged = attribution.lag_within(real.unionByName(placeholders), "instruction_type",
                                    ["date_time", "block_height", "transaction_id"])
    return lagged.where(~F.col("_seed")).select(*attribution.LAG_COLUMNS)


def stream_origin(spark: SparkSession, layout: IngestLayout, start: dt.datetime | None) -> tuple[int, dt.datetime | None]:
    """The number of the stream's first batch, and the first window it takes (None: all).

    Both are fixed when a stream starts without a checkpoint. Where windows have landed, all
    of the log is read again: known rows are found in place and change nothing. An empty
    store needs an explicit start time, since the log's history may be long. Batches are
    numbered on from those of a stream whose checkpoint was lost.
    """
    if not W.path_exists(spark, layout.checkpoint):
        landed = W.path_exists(spark, layout.manifest)
        if not landed and start is None:
            raise ValueError("no checkpoint and no landed window; give an explicit start time")
        used = [int(name.removeprefix("batch_id=")) for name in _children(spark, layout.staging)]
        origin = [(max(used, default=-1) + 1, None if landed else start)]
        W.write_snapshot(spark.createDataFrame(origin, "first_batch long, since timestamp"), layout.origin)
    known = W.read_snapshot(spark, layout.origin)
    if known is None:
        return 0, None
    first_batch, since = known.select("first_batch", F.unix_seconds("since")).first()
    return first_batch, None if since is None else dt.datetime.fromtimestamp(since, dt.timezone.utc)


def start_ingest_stream(spark: SparkSession, fetch_log: str, responses: Callable[[], DataFrame], out: str,
                        program_id: str, rates: DataFrame | None = None,
                        files_per_batch: int = 1, available_now: bool = True,
                        cfg: RewardConfig = DEFAULT, start: dt.datetime | None = None) -> StreamingQuery:
    """Start or resume live ingest over the request-log folder ``fetch_log``.

    ``responses`` opens the flat response store (``flatten_instructions`` of the
    landed API responses); every batch opens it anew, so responses stored after the
    start are found; ``out`` receives the ingest table, manifest, counters,
    rewards (when ``rates`` is given) and the stream checkpoint. A first start needs
    ``start``, the start of the first window to take; later ones go on from the checkpoint.
    """
    layout = IngestLayout(out)
    first_batch, since = stream_origin(spark, layout, start)
    log = (spark.readStream.schema(schemas.FETCHES)
           .option("maxFilesPerTrigger", files_per_batch).parquet(fetch_log))
    if since is not None:
        log = log.where(C.parse_iso_second(F.col("window_after")) >= F.lit(since))
    writer = (log.writeStream.foreachBatch(IngestBatch(responses, rates, layout, program_id, cfg, first_batch))
              .option("checkpointLocation", layout.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landed_rows(spark: SparkSession, out: str) -> DataFrame:
    """The live ingest table as the manifest says it is."""
    lay = IngestLayout(out)
    rows = read_landed(spark, lay)
    live = W.current_manifest(spark, lay.manifest).where(F.col("row_count") > 0).select("window_id")
    return rows.join(live, "window_id", "left_semi").select(*schemas.INGEST_COLUMNS)


def live_manifest(spark: SparkSession, out: str) -> DataFrame:
    return (W.current_manifest(spark, IngestLayout(out).manifest)
            .select("window_start", "window_id", "date", "good_fetches", "row_count"))


def live_counters(spark: SparkSession, out: str, cfg: RewardConfig = DEFAULT) -> DataFrame:
    """Per-keeper transaction counters: the sum of every batch's increments."""
    inc = spark.read.parquet(IngestLayout(out).increments)
    sums = [F.sum(c).cast("bigint").alias(c) for c in
            ["total_transactions_confirmed"] + [f"{t}_txns" for t in cfg.keeper_types]]
    return (inc.groupBy("keeper_address").agg(*sums)
            .withColumn("total_sol_burn", F.col("total_transactions_confirmed").cast("double")
                        * F.lit(cfg.fee_per_transaction))
            .select("keeper_address", *schemas.TXN_COUNT_COLUMNS))


def live_rewards(spark: SparkSession, out: str) -> DataFrame:
    return (spark.read.schema(REWARDS_TABLE_SCHEMA).parquet(IngestLayout(out).rewards)
            .select(*schemas.DAILY_REWARD_COLUMNS))
