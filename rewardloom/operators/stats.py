"""Keeper profile: transaction counts and fees, reward and share statistics,
their join, and rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rewardloom import schemas
from rewardloom.config import CONSUME_CLASS, DEFAULT, OTHER_CLASS, RewardConfig
from rewardloom.session import written_once


def transaction_counts(rows: DataFrame, cfg: RewardConfig = DEFAULT,
                       by: tuple[str, ...] = ("keeper_address",)) -> DataFrame:
    """Distinct transactions per keeper (or other columns), in total and per keeper type, and fees.

    Seven exact distinct counts would make Spark expand every row seven times.
    Instead rows are first reduced to one per (keeper, transaction) with a flag
    per type (high-cardinality key, combined map-side), then counted per keeper
    (map-side partial counts, so a keeper holding a third of all rows still sends
    one partial row per task).
    """
    flags = [F.max(F.col("instruction_type") == F.lit(t)).alias(f"_{t}") for t in cfg.keeper_types]
    per_txn = rows.groupBy(*by, "transaction_id").agg(*flags)
    counts = [F.count_if(F.col(f"_{t}")).alias(f"{t}_txns") for t in cfg.keeper_types]
    return (per_txn.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("total_transactions_confirmed"), *counts)
            .withColumn("total_sol_burn",
                        F.col("total_transactions_confirmed").cast("double")
                        * F.lit(cfg.fee_per_transaction))
            .select(*by, *schemas.TXN_COUNT_COLUMNS))


def keeper_txn_counts(lag: DataFrame, as_of, cfg: RewardConfig = DEFAULT) -> DataFrame:
    """Transaction counts of the time-lag rows dated on or before ``as_of``."""
    rows = lag.where(F.to_date("date_time") <= F.lit(as_of).cast("date"))
    return transaction_counts(rows, cfg)


def _class_value(cls: str, col: str) -> Column:
    return F.when(F.col("instruction_type") == F.lit(cls), F.col(col))


def keeper_reward_stats(rewards: DataFrame, as_of) -> DataFrame:
    """First day, days kept, and mean/best/worst daily reward and share per class,
    over the daily reward rows dated on or before ``as_of``. Idle days are not
    counted as zero."""
    rows = rewards.where(F.col("date") <= F.lit(as_of).cast("date"))
    aggs = [F.min("date").alias("first_keeper_day"),
            F.count_distinct("date").alias("number_of_days_keeping")]
    for measure, suffix in (("daily_keeper_reward", "reward"), ("pct_of_time", "pct_of_time")):
        for fn, label in ((F.avg, "avg_daily"), (F.max, "best"), (F.min, "worst")):
            for cls, name in ((CONSUME_CLASS, "consume_events"), (OTHER_CLASS, "other_events")):
                aggs.append(fn(_class_value(cls, measure)).alias(f"{label}_{name}_{suffix}"))
    return (rows.groupBy("keeper_address").agg(*aggs)
            .select("keeper_address", *schemas.REWARD_STAT_COLUMNS))


def keeper_stats(counts: DataFrame, reward_stats: DataFrame) -> DataFrame:
    """The 23-column profile: every keeper with transactions, left-matched to its
    reward statistics (NULL statistics when it has none)."""
    return (counts.join(reward_stats, "keeper_address", "left")
            .select(*schemas.KEEPER_STATS_COLUMNS))


def ordinal_rank(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row in a total order.

    A window with no partition would sort everything in one task. Here rows are
    range-partitioned by the order and ranked within their partition; each
    partition's offset is the count of rows in the partitions before it, taken
    from a table with one row per partition. Range partitioning samples its input and
    may cut it differently each time, so rows and offsets come from one stored copy.
    """
    part = "_rank_part"
    ranged = written_once(df.repartitionByRange(*order).withColumn(part, F.spark_partition_id()), "rank")
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy(part).orderBy(*order)))
    sizes = local.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    return (local.join(offsets.select(part, "_offset"), part)
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop(part, "_local", "_offset"))


def keeper_rankings(stats: DataFrame) -> DataFrame:
    """Positions of each keeper by confirmed transactions and by average
    ConsumeEvents reward (NULLs last), ties broken by address."""
    base = stats.select("keeper_address", "total_transactions_confirmed",
                        "avg_daily_consume_events_reward")
    ranked = ordinal_rank(base, [F.desc("total_transactions_confirmed"), F.asc("keeper_address")],
                          "txn_rank")
    ranked = ordinal_rank(ranked, [F.desc_nulls_last("avg_daily_consume_events_reward"),
                                   F.asc("keeper_address")], "consume_rank")
    return ranked.select("keeper_address", "total_transactions_confirmed",
                         "avg_daily_consume_events_reward", F.col("txn_rank").cast("int"),
                         F.col("consume_rank").cast("int"))
