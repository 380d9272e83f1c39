"""Keeper transactions: the distinct (transaction, instruction type) rows that all
reward work reads, plus the audits of what ingest kept and removed.

The keeper rows are hash-partitioned on ``window_id`` before the distinct step.
That one shuffle serves the dedup, the time lag downstream (computed per
instruction type and window, a finer key) and the partitioned write by window,
which then gets one file per window. A window holds ten minutes of rows, so no
key can grow with a hot keeper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardloom import schemas
from rewardloom.config import DEFAULT, UNKNOWN_TYPE, RewardConfig
from rewardloom.functions import columns as C
from rewardloom.operators import instructions as I

LAG_PARTITION = ("window_id",)


def keeper_rows(landed: DataFrame, program_id: str, cfg: RewardConfig = DEFAULT) -> DataFrame:
    """Successful keeper-type instructions of the program, projected to the
    ingest columns (before dedup)."""
    rows = I.filter_program_success(I.classify(landed, cfg), program_id).where("is_keeper_type")
    if "block_time" not in rows.columns:
        rows = I.with_block_time(rows)
    return rows.select(
        "block_height", "block_timestamp_iso8601",
        F.col("transaction_feePayer").alias("keeper_address"),
        "instruction_type",
        F.col("transaction_signature").alias("transaction_id"),
        F.to_date("block_time").alias("date"),
        C.window_id(C.window_start(F.col("block_time"), cfg)).alias("window_id"))


def keeper_transactions(landed: DataFrame, program_id: str, *, dedup: bool = True,
                        cfg: RewardConfig = DEFAULT) -> DataFrame:
    """Distinct keeper transaction rows (``dedup=False`` keeps repeats).

    ``date`` and ``window_id`` are functions of the block time, so distinct rows
    over the seven columns are distinct rows over the five projected ones.
    """
    rows = keeper_rows(landed, program_id, cfg).repartition(*LAG_PARTITION)
    if dedup:
        rows = rows.distinct()
    return rows.select(*schemas.INGEST_COLUMNS)


def ingest_funnel_counts(flat: DataFrame, fetches: DataFrame, program_id: str,
                         k: DataFrame, cfg: RewardConfig = DEFAULT,
                         side_rows: int | None = None) -> DataFrame:
    """Per UTC day of block time: rows surviving each ingest stage."""
    rows = I.classify(I.with_landing(flat, fetches, side_rows), cfg)
    landed = F.col("reason").isNull()
    prog = landed & F.coalesce(F.col("transaction_success"), F.lit(False)) \
        & (F.col("program_id") == F.lit(program_id))
    stages = (rows.where(F.col("block_time").isNotNull())
              .groupBy(F.to_date("block_time").alias("date"))
              .agg(F.count(F.lit(1)).alias("raw_rows"),
                   F.count_if(landed).alias("landed_rows"),
                   F.count_if(prog).alias("program_rows"),
                   F.count_if(prog & F.col("is_keeper_type")).alias("keeper_type_rows")))
    kept = (k.groupBy("date")
            .agg(F.count(F.lit(1)).alias("keeper_txn_rows"),
                 F.count_distinct("transaction_id").alias("distinct_transactions")))
    return (stages.join(kept, "date", "left")
            .select("date", "raw_rows", "landed_rows", "program_rows", "keeper_type_rows",
                    F.coalesce("keeper_txn_rows", F.lit(0)).cast("bigint").alias("keeper_txn_rows"),
                    F.coalesce("distinct_transactions", F.lit(0)).cast("bigint")
                    .alias("distinct_transactions")))


def unclassified_prefixes(landed: DataFrame, program_id: str,
                          cfg: RewardConfig = DEFAULT) -> DataFrame:
    """Landed program instructions whose prefix names no known type, per prefix."""
    rows = (I.filter_program_success(I.classify(landed, cfg), program_id)
            .where(F.col("instruction_type").isin(UNKNOWN_TYPE, "")))
    return (rows.groupBy("data_prefix")
            .agg(F.first("instruction_type").alias("instruction_type"),
                 F.count(F.lit(1)).alias("instruction_rows"),
                 F.count_distinct("transaction_signature").alias("distinct_transactions"),
                 F.count_distinct("transaction_feePayer").alias("fee_payers")))


def refetch_late_rows(flat: DataFrame, fetches: DataFrame) -> DataFrame:
    """Records a window's latest good response added or lost against its first one.

    Every good response's in-window rows are grouped by window and full record
    (all leaves but the fetch id); a record present in exactly one of the first
    and latest responses is reported with the earliest response that held it.
    """
    from rewardloom.operators.fetches import validate_fetches

    good = (validate_fetches(fetches, full=True).where("good")
            .select("fetch_id", F.col("window_after").alias("_after"),
                    F.col("window_till").alias("_till"), "requested_at", "good_rank",
                    "good_fetches", "is_latest_good")
            .where(F.col("good_fetches") >= 2))
    record = [name for _, name in I.LEAVES]
    rows = (I.with_block_time(flat).join(good, "fetch_id")
            .where((F.col("block_time") > F.col("_after")) & (F.col("block_time") <= F.col("_till"))))
    per_record = (rows.groupBy("_after", *record)
                  .agg(F.max(F.col("good_rank") == 1).alias("in_first"),
                       F.max("is_latest_good").alias("in_latest"),
                       F.min_by(F.struct("fetch_id", "requested_at"), "good_rank").alias("seen"),
                       F.first("block_time").alias("block_time")))
    return (per_record.where(F.col("in_first") != F.col("in_latest"))
            .select(F.col("_after").alias("window_after"), "transaction_signature", "data_base58",
                    "block_time",
                    F.when(F.col("in_latest"), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
                    F.col("seen.fetch_id").alias("first_seen_fetch_id"),
                    C.seconds_between(F.col("seen.requested_at"), F.col("block_time")).alias("delay_seconds")))


def boundary_rows(k: DataFrame, cfg: RewardConfig = DEFAULT) -> DataFrame:
    """Keeper rows exactly on a window boundary: they land in the earlier window
    but earn on their own day."""
    t = C.parse_iso_second(F.col("block_timestamp_iso8601"))
    rows = k.withColumn("block_time", t).where(C.on_window_boundary(F.col("block_time"), cfg))
    start = C.window_start(F.col("block_time"), cfg)
    return rows.select(
        "transaction_id", "instruction_type", "block_time",
        C.window_id(start).alias("window_id"),
        F.to_date(start).alias("window_date"),
        F.to_date("block_time").alias("reward_date"),
        (F.date_trunc("day", F.col("block_time")) == F.col("block_time")).alias("at_midnight"))

