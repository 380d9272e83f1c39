"""Laws the reports must satisfy on the small tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from rewardloom.plans import ingest_reports as IR, responses, reward_reports as RR


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


def test_pools_are_paid_in_full(spark, root):
    rows = RR.pool_reconciliation(spark, root).collect()
    assert rows and {r.status for r in rows} <= {"paid", "no_activity", "zero_time", "no_rate"}
    for r in rows:
        if r.status == "paid":
            assert r.paid == pytest.approx(r.pool, rel=1e-9)


def test_shares_add_up_to_one_per_day_and_class(spark, root):
    sums = (RR.daily_rewards_all_days(spark, root).where(F.col("total_time_overall") > 0)
            .groupBy("date", "instruction_type").agg(F.sum("pct_of_time").alias("s")).collect())
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_gaps_add_up_to_each_types_span(spark, root):
    lag = RR.txn_time_lag(spark, root)
    per_type = lag.groupBy("instruction_type").agg(
        F.sum("seconds_since_last_txn").alias("gaps"),
        (F.unix_seconds(F.max("date_time")) - F.unix_seconds(F.min("date_time"))).alias("span"),
        F.count_if(F.col("seconds_since_last_txn").isNull()).alias("nulls"),
        F.min("seconds_since_last_txn").alias("smallest")).collect()
    for r in per_type:
        assert r.gaps == r.span and r.nulls == 1 and r.smallest >= 0


def test_running_totals_give_the_as_of_totals(spark, root):
    as_of = dt.date(2026, 3, 20)
    rt = RR.keeper_running_totals(spark, root)
    carried = {r.keeper_address: r.running_total for r in
               rt.where((F.col("date") <= as_of) & (F.col("next_date").isNull() | (F.col("next_date") > as_of)))
               .collect()}
    direct = {r.keeper_address: r.total_keeper_reward for r in RR.total_rewards_as_of(spark, root, as_of).collect()}
    assert carried.keys() == direct.keys()
    assert all(carried[k] == pytest.approx(direct[k], rel=1e-9) for k in direct)


def test_rankings_are_permutations(spark, root):
    ranks = RR.keeper_rankings(spark, root).collect()
    n = len(ranks)
    assert sorted(r.txn_rank for r in ranks) == list(range(1, n + 1))
    assert sorted(r.consume_rank for r in ranks) == list(range(1, n + 1))


def test_funnel_counts_never_grow(spark, root):
    for r in IR.ingest_funnel_counts(spark, root).collect():
        assert r.raw_rows >= r.landed_rows >= r.program_rows >= r.keeper_type_rows >= r.keeper_txn_rows
        assert r.distinct_transactions <= r.keeper_txn_rows


def test_quarantine_and_landing_cover_the_input(spark, root):
    from rewardloom.plans.context import KeeperData

    d = KeeperData(spark, root)
    assert responses.quarantined_instructions(spark, root).count() + d.landed.count() == d.instructions.count()
