"""The history by day against full recomputations."""

import pytest
from pyspark.sql import functions as F

from compare import data_dir, spark_rows
from rewardloom import schemas
from rewardloom.operators import history as H, rewards as rew
from rewardloom.plans import history, reward_reports as RR
from rewardloom.plans.context import KeeperData
from rewardloom.session import fresh_folder


def test_every_day_equals_a_recomputation(spark):
    root = data_dir("sf0.01")
    data = KeeperData(spark, root)
    got = history.keeper_history(spark, root).persist()
    assert got.columns == list(H.HISTORY_COLUMNS)
    days = sorted(r.date for r in data.completed_days.collect())
    assert sorted(r.as_of_date for r in got.select("as_of_date").distinct().collect()) == days
    for day in (days[0], days[9], days[-2], days[-1]):
        of_day = got.where(F.col("as_of_date") == F.lit(day))
        assert spark_rows(of_day.select(*schemas.KEEPER_STATS_COLUMNS)) == spark_rows(RR.keeper_stats(spark, root, day))
        assert spark_rows(of_day.select(*schemas.TOTAL_REWARD_COLUMNS)) == spark_rows(rew.total_rewards_as_of(data.r, day))


def test_days_added_one_by_one_equal_the_backfill(spark):
    data = KeeperData(spark, data_dir("sf0.001"))
    days = sorted(r.date for r in data.completed_days.collect())[:4]
    out = fresh_folder(spark, "test-history")
    few = data.completed_days.where(F.col("date") <= F.lit(days[-1]))
    history.run_history_backfill(data.stored_k, data.r, few, f"{out}/all")
    for day in [*days, days[-1]]:  # the last day runs twice
        of_day = F.col("date") == F.lit(day)
        history.run_history_day(data.stored_k.where(of_day), data.r.where(of_day), day, f"{out}/daily")
    read = lambda name: spark_rows(H.profiles(spark.read.parquet(f"{out}/{name}")))
    assert read("daily") == read("all") != []
