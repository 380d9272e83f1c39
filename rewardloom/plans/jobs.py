"""Publishing jobs: ingest windows into the partitioned ingest table, compact
days, publish daily rewards, cumulative totals and the current snapshots.

Each job has a core function taking explicit output paths, and a
``(spark, root)`` form that writes under a fresh folder of the session's
checkpoint folder and returns what it published, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewardloom import schemas
from rewardloom.operators import fetches as fetch_ops, instructions as ins
from rewardloom.operators import rewards as rew, stats as st, transactions as txn
from rewardloom.plans.context import (AS_OF_DAY, BACKFILL_END, BACKFILL_START,
                                      INGEST_WINDOW_AFTER, REPORT_DAY, KeeperData, yesterday_utc)
from rewardloom.session import fresh_folder, written_once
from rewardloom.sinks import writers as W

REWARDS_TABLE_SCHEMA = T.StructType([
    T.StructField("keeper_address", T.StringType()),
    T.StructField("instruction_type", T.StringType()),
    T.StructField("total_time_by_address_instruction_type", T.LongType()),
    T.StructField("total_time_overall", T.LongType()),
    T.StructField("pct_of_time", T.DoubleType()),
    T.StructField("daily_total_reward", T.DoubleType()),
    T.StructField("daily_keeper_reward", T.DoubleType()),
    T.StructField("date", T.DateType()),
])

TOTALS_TABLE_SCHEMA = T.StructType([
    T.StructField("keeper_address", T.StringType()),
    T.StructField("total_keeper_reward", T.DoubleType()),
    T.StructField("as_of_date", T.DateType()),
])

INGEST_TABLE_SCHEMA = T.StructType([
    T.StructField("block_height", T.LongType()),
    T.StructField("block_timestamp_iso8601", T.StringType()),
    T.StructField("keeper_address", T.StringType()),
    T.StructField("instruction_type", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("window_date", T.DateType()),
    T.StructField("window_id", T.StringType()),
])


def _month(col: str) -> F.Column:
    return F.date_format(col, "yyyy-MM")


def read_rewards(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(REWARDS_TABLE_SCHEMA).parquet(table).select(*schemas.DAILY_REWARD_COLUMNS)


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(TOTALS_TABLE_SCHEMA).parquet(table).select(*schemas.TOTAL_REWARD_COLUMNS)


# --- daily rewards -----------------------------------------------------------------

def publish_daily_rewards(rewards: DataFrame, table: str, dated: str, days: DataFrame) -> None:
    """Overwrite each day's partition of the rewards table, then write each day's
    dated copy under its month folder from what was just written."""
    spark = rewards.sparkSession
    W.write_days(rewards, table, ["date"], days)
    written = read_rewards(spark, table).join(days, "date", "left_semi")
    W.write_days(written.withColumn("month", _month("date")), dated, ["month", "date"], days)


def run_daily_rewards_job(data: KeeperData, table: str, dated: str, day=None) -> DataFrame:
    """Price ``day`` (default: yesterday on the UTC calendar) and publish it.

    The lag is computed over all history before the day is selected. The job
    fails when the day has activity but no valid rate.
    """
    day = day or yesterday_utc()
    rewards = data.daily_rewards(day)
    days = data.spark.range(1).select(F.lit(day).cast("date").alias("date"))
    publish_daily_rewards(rewards, table, dated, days)
    return read_rewards(data.spark, table).where(F.col("date") == F.lit(day).cast("date"))


def daily_rewards_job(spark: SparkSession, root: str, day=REPORT_DAY) -> DataFrame:
    """The daily job for one day, published to a fresh table and read back."""
    out = fresh_folder(spark, "daily-rewards-job")
    return run_daily_rewards_job(KeeperData(spark, root), f"{out}/rewards", f"{out}/daily", day)


def daily_rewards_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Publish 2026-03-12, then 2026-03-13 twice, and read the rewards table back:
    a rerun replaces its day instead of adding to it."""
    out = fresh_folder(spark, "daily-rewards-rerun")
    data = KeeperData(spark, root)
    for day in (dt.date(2026, 3, 12), REPORT_DAY, REPORT_DAY):
        run_daily_rewards_job(data, f"{out}/rewards", f"{out}/daily", day)
    return read_rewards(spark, f"{out}/rewards")


def daily_rewards_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Daily rewards of every completed day in one job, published and read back."""
    out = fresh_folder(spark, "daily-rewards-backfill")
    data = KeeperData(spark, root)
    publish_daily_rewards(data.r, f"{out}/rewards", f"{out}/daily", data.completed_days)
    return read_rewards(spark, f"{out}/rewards")


# --- cumulative totals -------------------------------------------------------------

def publish_totals(totals: DataFrame, table: str, dated: str, snapshot: str,
                   days: DataFrame) -> None:
    """Overwrite each as-of partition, write dated copies under month folders,
    and replace the current snapshot when the newest published as-of day is among
    ``days``."""
    spark = totals.sparkSession
    W.write_days(totals, table, ["as_of_date"], days)
    published = read_totals(spark, table)
    written = published.join(days.select(F.col("date").alias("as_of_date")), "as_of_date", "left_semi")
    W.write_days(written.withColumn("month", _month("as_of_date")), dated, ["month", "as_of_date"], days)
    newest = published.agg(F.max("as_of_date")).first()[0]
    if newest is not None and days.where(F.col("date") == F.lit(newest)).limit(1).count():
        W.write_snapshot(published.where(F.col("as_of_date") == F.lit(newest)), snapshot)


def run_total_rewards_job(data: KeeperData, table: str, dated: str, snapshot: str, as_of=None) -> DataFrame:
    """The scheduled totals job: publish every keeper's total as of ``as_of`` (default:
    yesterday, UTC) to the totals table, the dated folder and, if newest, the snapshot."""
    as_of = as_of or yesterday_utc()
    days = data.spark.range(1).select(F.lit(as_of).cast("date").alias("date"))
    publish_totals(rew.total_rewards_as_of(data.r, as_of), table, dated, snapshot, days)
    return read_totals(data.spark, table).where(F.col("as_of_date") == F.lit(as_of).cast("date"))


def total_rewards_job(spark: SparkSession, root: str, as_of=AS_OF_DAY) -> DataFrame:
    """The totals job for one day, published to a fresh table and read back."""
    out = fresh_folder(spark, "total-rewards-job")
    return run_total_rewards_job(KeeperData(spark, root), f"{out}/totals", f"{out}/cumulative", f"{out}/current", as_of)


def total_rewards_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Totals as of every completed day in one job; the snapshot is written once."""
    out = fresh_folder(spark, "total-rewards-backfill")
    data = KeeperData(spark, root)
    totals = rew.total_rewards_backfill(data.r, data.completed_days)
    publish_totals(totals, f"{out}/totals", f"{out}/cumulative", f"{out}/current",
                   data.completed_days)
    return read_totals(spark, f"{out}/totals")


def current_totals_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Totals as of the latest completed day, written as the current snapshot."""
    out = fresh_folder(spark, "current-totals")
    data = KeeperData(spark, root)
    latest = data.latest_completed_day()
    totals = rew.total_rewards_as_of(data.r, latest)
    W.write_snapshot(totals, f"{out}/current")
    return W.read_snapshot(spark, f"{out}/current").select(*schemas.TOTAL_REWARD_COLUMNS)


def run_keeper_stats_job(data: KeeperData, snapshot: str, as_of=None) -> DataFrame:
    """The scheduled statistics job: rebuild the keeper profile as of ``as_of`` (default:
    yesterday, UTC) and replace the snapshot that lookups read."""
    as_of = as_of or yesterday_utc()
    W.write_snapshot(st.keeper_stats(st.keeper_txn_counts(data.lag, as_of, data.cfg),
                                     st.keeper_reward_stats(data.r, as_of)), snapshot)
    return W.read_snapshot(data.spark, snapshot).select(*schemas.KEEPER_STATS_COLUMNS)


def keeper_stats_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The statistics job as of a day (default: the latest completed one), read back."""
    data = KeeperData(spark, root)
    return run_keeper_stats_job(data, f"{fresh_folder(spark, 'keeper-stats-job')}/current",
                                as_of or data.latest_completed_day())


def publish_rewards(spark: SparkSession, root: str) -> DataFrame:
    """Publish R by month and date, the totals of every completed day by month and
    as-of day, and the current snapshot. Each result is computed once: totals are
    derived from the rewards table as written, and the snapshot from the totals
    table as written. Both tables are written as fresh versions, so no partition
    of a day whose result became empty can linger."""
    out = fresh_folder(spark, "publish")
    data = KeeperData(spark, root)
    version = W.new_version()
    rewards_path = f"{out}/rewards/{W.VERSION_COLUMN}={version}"
    totals_path = f"{out}/totals/{W.VERSION_COLUMN}={version}"
    W.write_partitions(data.r.withColumn("month", _month("date")), rewards_path, ["month", "date"])
    published = spark.read.parquet(rewards_path)
    totals = rew.total_rewards_backfill(published, data.completed_days)
    W.write_partitions(totals.withColumn("month", _month("as_of_date")), totals_path,
                       ["month", "as_of_date"])
    written_totals = spark.read.parquet(totals_path)
    newest = written_totals.agg(F.max("as_of_date")).first()[0]
    if newest is not None:
        W.write_snapshot(written_totals.where(F.col("as_of_date") == F.lit(newest))
                         .select(*schemas.TOTAL_REWARD_COLUMNS), f"{out}/current")
    return published.select(*schemas.DAILY_REWARD_COLUMNS, "month")


# --- ingest ----------------------------------------------------------------------

def _window_date(col: str = "window_id") -> F.Column:
    return F.to_date(F.substring(col, 1, 8), "yyyyMMdd")


def land_windows(data: KeeperData, chosen: DataFrame, windows: DataFrame, table: str,
                 manifest: str, flat: DataFrame | None = None, side_rows: int | None = None) -> None:
    """Land the chosen responses of ``windows`` into the ingest table.

    ``chosen`` holds one good response per window (``fetch_id``, ``window_after``,
    ``window_till``); ``windows`` is a window grid. Each window's partition
    (start day, window id) is overwritten, then one manifest entry per window is
    appended: its row count, 0 for an empty response, NULL when no response was
    chosen for it.
    """
    spark = data.spark
    chosen = chosen.join(windows.select(F.col("window_start").alias("window_after")),
                         "window_after", "left_semi")
    flat = ins.only_fetches(data.flat if flat is None else flat, chosen)
    k = txn.keeper_transactions(ins.land_from(flat, chosen, side_rows), data.program_id, cfg=data.cfg)
    W.write_partitions(k.withColumn("window_date", _window_date()), table,
                       ["window_date", "window_id"])
    first, last = windows.agg(F.min("date"), F.max("date")).first()
    counts = (spark.read.schema(INGEST_TABLE_SCHEMA).parquet(table)
              .where(F.col("window_date").between(F.lit(first), F.lit(last)))
              .join(windows.select("window_id"), "window_id", "left_semi")
              .groupBy("window_id").agg(F.count(F.lit(1)).alias("_rows")))
    entries = (windows.join(chosen.select(F.col("window_after").alias("window_start"), "fetch_id"),
                            "window_start", "left")
               .join(counts, "window_id", "left")
               .select("window_start", "window_end", "window_id", "date", "fetch_id",
                       F.when(F.col("fetch_id").isNotNull(), F.coalesce("_rows", F.lit(0)))
                       .cast("bigint").alias("row_count")))
    W.append_manifest(entries, manifest)


def read_ingested(spark: SparkSession, table: str, manifest: str) -> DataFrame:
    """The ingest table as its manifest says it is."""
    rows = spark.read.schema(INGEST_TABLE_SCHEMA).parquet(table)
    live = W.current_manifest(spark, manifest).where(F.col("row_count") > 0).select("window_id")
    return rows.join(live, "window_id", "left_semi").select(*schemas.INGEST_COLUMNS)


def read_windows_between(spark: SparkSession, table: str, manifest: str, start: dt.datetime,
                         end: dt.datetime) -> DataFrame:
    """The ingested rows of the windows that start in ``[start, end)``."""
    first, last = (t.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") for t in (start, end))
    if start >= end:
        return spark.createDataFrame([], INGEST_TABLE_SCHEMA).select(*schemas.INGEST_COLUMNS)
    return read_ingested(spark, table, manifest).where((F.col("window_id") >= first) & (F.col("window_id") < last))


def run_ingest_window(data: KeeperData, after: dt.datetime, table: str, manifest: str,
                      now: dt.datetime | None = None) -> DataFrame:
    """Land one window from its latest good response, then record it.

    Only a window whose end has passed is read. Responses come from the request
    log, where each run retried bad responses within its budget
    (:mod:`rewardloom.sources.keeper_api` does the fetching). If the window has
    no good response, the run fails and writes nothing, so the cursor (the newest
    manifest entry) stays where it was.
    """
    width = dt.timedelta(seconds=data.cfg.window_seconds)
    now = now or dt.datetime.now(dt.timezone.utc)
    if after + width > now:
        raise ValueError(f"window ({after}, {after + width}] has not closed yet")
    chosen = (fetch_ops.latest_good_fetches(data.fetches)
              .where(F.col("window_after") == F.lit(after))
              .select("fetch_id", "window_after", "window_till"))
    if chosen.count() == 0:
        raise RuntimeError(f"no good response for window after {after}")
    windows = fetch_ops.window_grid_between(data.spark, after, after + width, data.cfg)
    land_windows(data, chosen, windows, table, manifest)
    return read_windows_between(data.spark, table, manifest, after, after + width)


def ingest_window(spark: SparkSession, root: str, after: dt.datetime = INGEST_WINDOW_AFTER) -> DataFrame:
    out = fresh_folder(spark, "ingest-window")
    return run_ingest_window(KeeperData(spark, root), after, f"{out}/ingest", f"{out}/manifest")


def run_ingest_backfill(data: KeeperData, start: dt.datetime, end: dt.datetime, table: str,
                        manifest: str) -> DataFrame:
    """Land every window of ``[start, end)`` from its latest good response in one job."""
    windows = fetch_ops.window_grid_between(data.spark, start, end, data.cfg)
    land_windows(data, fetch_ops.latest_good_fetches(data.fetches), windows, table, manifest,
                 side_rows=data.fetch_rows)
    return read_windows_between(data.spark, table, manifest, start, end)


def ingest_backfill(spark: SparkSession, root: str, start: dt.datetime = BACKFILL_START,
                    end: dt.datetime = BACKFILL_END) -> DataFrame:
    out = fresh_folder(spark, "ingest-backfill")
    return run_ingest_backfill(KeeperData(spark, root), start, end, f"{out}/ingest", f"{out}/manifest")


def merge_refetched_windows(spark: SparkSession, root: str) -> DataFrame:
    """Write each window from its earliest good response, then merge every later
    good response in request order, replacing windows whole."""
    out = fresh_folder(spark, "merge-refetched")
    table, manifest = f"{out}/ingest", f"{out}/manifest"
    data = KeeperData(spark, root)
    good = fetch_ops.validate_fetches(data.fetches, full=True).where("good")
    bounds = good.agg(F.min("window_after").alias("lo"), F.max("window_till").alias("hi"))
    windows = fetch_ops.window_grid(bounds, data.cfg)
    deepest = good.agg(F.max("good_rank")).first()[0] or 0
    for rank in range(1, deepest + 1):
        chosen = good.where(F.col("good_rank") == rank).select("fetch_id", "window_after", "window_till")
        merged = windows.join(chosen.select(F.col("window_after").alias("window_start")),
                              "window_start", "left_semi")
        land_windows(data, chosen, merged if rank > 1 else windows, table, manifest,
                     side_rows=data.fetch_rows)
    return read_ingested(spark, table, manifest)


def run_daily_compaction(k: DataFrame, out: str, files_per_day: int = 1) -> DataFrame:
    """Merge the ingested rows ``k`` into one output per window start day, without dedup.

    A day that is compacted again is replaced. ``files_per_day`` > 1 spreads a large day
    over several files (rows are salted by transaction id).
    """
    rows = k.withColumn("window_date", _window_date())
    salt = [F.pmod(F.xxhash64("transaction_id"), F.lit(files_per_day))] if files_per_day > 1 else []
    W.write_partitions(rows.repartition("window_date", *salt), out, ["window_date"])
    return (k.sparkSession.read.schema(INGEST_TABLE_SCHEMA).parquet(out)
            .select(*schemas.INGEST_COLUMNS, "window_date"))


def daily_compaction(spark: SparkSession, root: str, files_per_day: int = 1) -> DataFrame:
    """Every day compacted into a fresh folder, the open day included."""
    return run_daily_compaction(KeeperData(spark, root).k, f"{fresh_folder(spark, 'daily-compaction')}/daily",
                                files_per_day)


def run_api_requests(spark: SparkSession, program_id: str, start: dt.datetime, end: dt.datetime, responses: str,
                     request_log: str | None = None, **source_options: str) -> DataFrame:
    """Request every window of ``[start, end)`` from the API; returns the requests made.

    Good responses are added to ``responses``, which holds them by window day and ``fetch_id``:
    neither other windows' nor the window's earlier responses change. All requests, bad answers
    included, are then appended to ``request_log``, which live ingest reads as a stream: a good
    request is logged only when its response can be read. ``source_options`` go to the ``keeper_api``
    source (transport, endpoint, retries, partitioning).
    """
    from rewardloom.functions import columns as C
    from rewardloom.sources import keeper_api

    keeper_api.register(spark)
    # Kept first, since every further reading of the source would request the windows again.
    answers = written_once(spark.read.format("keeper_api")
                           .option("start", start.astimezone(dt.timezone.utc).strftime(keeper_api.ISO))
                           .option("end", end.astimezone(dt.timezone.utc).strftime(keeper_api.ISO))
                           .option("program_id", program_id).options(**source_options).load(), "api-answers")
    stored = (answers.where(F.col("response_rows").isNotNull()).drop("http_status", "errors")
              .withColumn("window_id", C.window_id(F.col("window_after")))
              .withColumn("window_date", F.to_date("window_after")))
    W.append(stored.hint("rebalance", "window_date"), responses, ["window_date"])
    requests = answers.select(
        "fetch_id", C.format_iso_second(F.col("window_after")).alias("window_after"),
        C.format_iso_second(F.col("window_till")).alias("window_till"), F.col("request_no").alias("attempt"),
        "requested_at", "http_status", "errors", F.lit("live").alias("run_kind")).distinct()
    if request_log is not None:
        W.append(requests, request_log)
    return requests


def read_responses(spark: SparkSession, responses: str, start: dt.datetime | None = None,
                   end: dt.datetime | None = None) -> DataFrame:
    """The stored responses of the windows that start in ``[start, end)``, or all."""
    stored = spark.read.parquet(responses)
    if start is not None:
        stored = stored.where(F.col("window_date") >= F.lit(start.astimezone(dt.timezone.utc).date()))
        stored = stored.where(F.col("window_after") >= F.lit(start))
    return stored if end is None else stored.where(F.col("window_after") < F.lit(end))


def run_api_ingest(data: KeeperData, start: dt.datetime, end: dt.datetime, responses: str,
                   table: str, manifest: str, request_log: str | None = None,
                   **source_options: str) -> DataFrame:
    """Request every window of ``[start, end)`` as :func:`run_api_requests` does, and land it.

    Keeper rows and manifest entries are derived from the stored responses.
    """
    spark = data.spark
    requests = run_api_requests(spark, data.program_id, start, end, responses, request_log, **source_options)
    chosen = fetch_ops.latest_good_fetches(requests)
    landed = read_responses(spark, responses, start, end).where(F.col("response_rows") > 0)
    windows = fetch_ops.window_grid_between(spark, start, end, data.cfg)
    land_windows(data, chosen, windows, table, manifest, flat=landed.select(*schemas.FLAT_INSTRUCTION_COLUMNS))
    return read_windows_between(spark, table, manifest, start, end)


def request_outcomes(request_log: DataFrame, responses: DataFrame) -> DataFrame:
    """Per request made: its answer, whether it was good, and the rows of its stored response."""
    checked = fetch_ops.validate_fetches(request_log, full=True)
    rows = responses.groupBy("fetch_id").agg(F.max("response_rows").cast("bigint").alias("response_rows"))
    return checked.join(rows, "fetch_id", "left").select(
        "window_after", F.col("attempt").cast("bigint").alias("request_no"), "fetch_id", "http_status", "good",
        "response_rows")


# --- daily rewards from the ingest table -----------------------------------------

LOOKBACK_DAYS = (1, 7, 31, 366)


def _window_days(spark: SparkSession, table: str) -> list[str]:
    p, fs = W._hadoop_fs(spark, table)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName().split("=", 1)[1] for s in fs.listStatus(p)
                  if s.isDirectory() and s.getPath().getName().startswith("window_date="))


def _read_window_days(spark: SparkSession, table: str, days: list[str],
                      manifest: str | None = None) -> DataFrame:
    if not days:
        return spark.createDataFrame([], INGEST_TABLE_SCHEMA)
    rows = (spark.read.schema(INGEST_TABLE_SCHEMA).option("basePath", table)
            .parquet(*[f"{table}/window_date={d}" for d in days]))
    if manifest is None:
        return rows
    live = W.current_manifest(spark, manifest).where(F.col("row_count") > 0).select("window_id")
    return rows.join(live, "window_id", "left_semi")


def lag_seeds(spark: SparkSession, table: str, first_day: dt.date, types: list[str],
              manifest: str | None = None) -> DataFrame:
    """Each type's latest block time before ``first_day``, from the ingest table.

    Only recent window days are read: the lookback widens (1, 7, 31, 366 days,
    then everything) until every type in ``types`` has an earlier row or the
    history is exhausted, so a daily run reads one or two days in the usual case.
    """
    from rewardloom.functions import columns as C

    available = [d for d in _window_days(spark, table) if d <= first_day.isoformat()]
    t = F.date_trunc("second", C.parse_iso_second(F.col("block_timestamp_iso8601")))
    found = None
    for span in LOOKBACK_DAYS + (None,):
        lo = None if span is None else (first_day - dt.timedelta(days=span)).isoformat()
        days = [d for d in available if lo is None or d >= lo]
        found = (_read_window_days(spark, table, days, manifest)
                 .where((F.col("date") < F.lit(first_day)) & F.col("instruction_type").isin(*types))
                 .groupBy("instruction_type").agg(F.max(t).alias("last_time")))
        seeded = {r.instruction_type for r in found.collect()}
        if seeded >= set(types) or span is None or len(days) == len(available):
            break
    return found


def daily_rewards_from_ingest(spark: SparkSession, table: str, rates: DataFrame, day,
                              manifest: str | None = None) -> DataFrame:
    """One day's rewards from the window-partitioned ingest table, reading only the
    day (and the previous day's last window, which holds midnight rows) plus the
    small lookback that seeds each type's first gap. Equal to pricing the day
    after a lag over all history. With ``manifest``, windows whose newest entry
    counts no rows are hidden."""
    from rewardloom.operators import attribution
    from rewardloom.streaming.ingest import lag_after_seeds

    day = dt.date.fromisoformat(str(day))
    days = [d for d in _window_days(spark, table)
            if (day - dt.timedelta(days=1)).isoformat() <= d <= day.isoformat()]
    rows = _read_window_days(spark, table, days, manifest).where(F.col("date") == F.lit(day))
    types = [r.instruction_type for r in rows.select("instruction_type").distinct().collect()]
    if not types:
        return rew.price_shares(attribution.daily_shares(attribution.txn_time_lag(rows)), rates)
    seeds = lag_seeds(spark, table, day, types, manifest)
    shares = attribution.daily_shares(lag_after_seeds(rows, seeds))
    return rew.price_shares(shares, rates, strict=True)


def run_daily_rewards_from_ingest(spark: SparkSession, ingest_table: str, rates: DataFrame,
                                  table: str, dated: str, day=None,
                                  manifest: str | None = None) -> DataFrame:
    """The production daily job: price ``day`` (default yesterday, UTC) from the
    ingest table and publish it to the rewards table and the dated folder."""
    day = day or yesterday_utc()
    rewards = daily_rewards_from_ingest(spark, ingest_table, rates, day, manifest)
    days = spark.range(1).select(F.lit(day).cast("date").alias("date"))
    publish_daily_rewards(rewards, table, dated, days)
    return read_rewards(spark, table).where(F.col("date") == F.lit(day).cast("date"))
