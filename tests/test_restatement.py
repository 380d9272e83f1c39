"""Corrections after re-fetches against full recomputations of both versions."""

import pytest
from pyspark.sql import functions as F

from compare import data_dir, spark_rows
from rewardloom.operators import attribution, fetches as fo, instructions as ins, rewards as rew, transactions as txn
from rewardloom.plans import jobs, restatement, reward_reports as RR
from rewardloom.plans.context import KeeperData


@pytest.fixture(scope="module")
def data(spark):
    return KeeperData(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def first_rewards(data):
    """All rewards by the first responses, landed and priced without any shortcut."""
    landed = ins.land_from(data.flat, fo.first_good_fetches(data.fetches), data.fetch_rows)
    k = txn.keeper_transactions(landed, data.program_id)
    return data.rewards(lag=attribution.txn_time_lag(k)).persist()


def test_restatement_equals_a_comparison_of_all_days(spark, data, first_rewards):
    expected = spark_rows(rew.rewards_restatement(first_rewards, data.r))
    assert spark_rows(RR.rewards_restatement(spark, data.root)) == expected != []


def test_days_priced_alone_equal_the_same_days_of_all(data):
    days = restatement.affected_days(data)
    assert 0 < len(days) < data.completed_days.count()
    alone = restatement.rewards_on(data, data.stored_k, days)
    assert spark_rows(alone) == spark_rows(data.r.where(F.col("date").isin(days)))


def test_republished_tables_equal_the_new_version(spark, data, first_rewards, monkeypatch):
    folders = {}
    keep = lambda spark, purpose, make=restatement.fresh_folder: folders.setdefault(purpose, make(spark, purpose))
    monkeypatch.setattr(restatement, "fresh_folder", keep)
    report = restatement.republish_after_refetch(spark, data.root).collect()
    out = folders["republication"]
    restated = rew.rewards_restatement(first_rewards, data.r).groupBy("date").count().collect()
    assert {(r.day, r.changed_rows) for r in report if r.table_name == "rewards_daily"} == {tuple(r) for r in restated}
    assert spark_rows(jobs.read_rewards(spark, f"{out}/rewards")) == spark_rows(data.r)
    totals = rew.total_rewards_backfill(data.r, data.completed_days)
    assert spark_rows(jobs.read_totals(spark, f"{out}/totals")) == spark_rows(totals)
    old = rew.total_rewards_backfill(first_rewards, data.completed_days)
    moved = restatement.changed_totals(old, totals).groupBy("date").count().collect()
    assert {(r.day, r.changed_rows) for r in report if r.table_name == "rewards_total"} == {tuple(r) for r in moved}
