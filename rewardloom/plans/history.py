"""The history table: every keeper's totals and statistics by day, one partition a day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardloom.config import DEFAULT, RewardConfig
from rewardloom.operators import history
from rewardloom.plans.context import KeeperData
from rewardloom.session import fresh_folder
from rewardloom.sinks import writers as W


def run_history_backfill(transactions: DataFrame, rewards: DataFrame, days: DataFrame, table: str,
                         cfg: RewardConfig = DEFAULT) -> None:
    """Write the states of all ``days`` in one job."""
    facts = history.day_facts(transactions, rewards, cfg)
    states = history.states_of_all_days(facts, days)
    W.write_partitions(states.hint("rebalance", "as_of_date"), table, ["as_of_date"])


def run_history_day(transactions: DataFrame, rewards: DataFrame, day: dt.date, table: str,
                    cfg: RewardConfig = DEFAULT) -> None:
    """Add ``day`` to the history, or replace it if it is there.

    ``transactions`` and ``rewards`` hold that day's rows. Everything before comes from the
    latest earlier day of the table.
    """
    spark, before = transactions.sparkSession, None
    if W.path_exists(spark, table):
        states = spark.read.parquet(table)
        previous = states.where(F.col("as_of_date") < F.lit(day)).agg(F.max("as_of_date")).first()[0]
        before = states.where(F.col("as_of_date") == F.lit(previous)) if previous else None
    state = history.merged_state(before, history.day_facts(transactions, rewards, cfg), day)
    W.write_partitions(state, table, ["as_of_date"])


def keeper_history(spark: SparkSession, root: str) -> DataFrame:
    """The history of all completed days: the latest one is added to the others by the daily job."""
    out = fresh_folder(spark, "keeper-history")
    data = KeeperData(spark, root)
    W.write_partitions(data.r, f"{out}/rewards", ["date"])
    rewards = spark.read.parquet(f"{out}/rewards")
    latest = data.latest_completed_day()
    earlier = data.completed_days.where(F.col("date") < F.lit(latest))
    if not earlier.isEmpty():
        run_history_backfill(data.stored_k, rewards, earlier, f"{out}/history", data.cfg)
    of_day = F.col("date") == F.lit(latest)
    run_history_day(data.stored_k.where(of_day), rewards.where(of_day), latest, f"{out}/history", data.cfg)
    return history.profiles(spark.read.parquet(f"{out}/history"), data.cfg)
