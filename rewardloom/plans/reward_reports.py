"""Read-only reports on time credit, rewards, keeper statistics and wallet
lookups. Each takes ``(spark, root)``; dates default to the bundled report days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardloom.operators import attribution, reports, rewards as rew
from rewardloom.operators import stats as st
from rewardloom.plans import jobs, restatement
from rewardloom.plans.context import AS_OF_DAY, REPORT_DAY, KeeperData
from rewardloom.sinks import writers as W
from rewardloom.sources import tables


def txn_time_lag(spark: SparkSession, root: str) -> DataFrame:
    """L: each keeper row credited with the seconds since the previous row of its type."""
    return KeeperData(spark, root).lag


def txn_time_lag_by_class(spark: SparkSession, root: str) -> DataFrame:
    """The time credit measured within each reward class."""
    return attribution.txn_time_lag_by_class(KeeperData(spark, root).stored_k)


def zero_gap_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows that earn nothing because an earlier row of their type shares the second."""
    return attribution.zero_gap_rows(KeeperData(spark, root).stored_k)


def daily_time_share(spark: SparkSession, root: str, day=REPORT_DAY) -> DataFrame:
    """Each keeper's share of one day's credited time per reward class."""
    return attribution.daily_time_share(KeeperData(spark, root).lag, day)


def daily_class_totals(spark: SparkSession, root: str) -> DataFrame:
    """Credited time, keepers and rows per day and reward class."""
    return attribution.daily_class_totals(KeeperData(spark, root).lag)


def reward_rates_validated(spark: SparkSession, root: str) -> DataFrame:
    """The rate table with parsed dates and a status per date text."""
    return rew.reward_rates_validated(KeeperData(spark, root).rates)


def daily_rewards(spark: SparkSession, root: str, day=REPORT_DAY) -> DataFrame:
    """One day's two pools split by time share; fails without a valid rate."""
    return KeeperData(spark, root).daily_rewards(day)


def daily_rewards_all_days(spark: SparkSession, root: str) -> DataFrame:
    """R: daily rewards of every completed day in one job."""
    return KeeperData(spark, root).r


def pool_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per completed day and class: whether the pool was paid out in full, or why not."""
    d = KeeperData(spark, root)
    return rew.pool_reconciliation(d.rewards(strict=False), d.rates, d.completed_days)


def keeper_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per keeper and active day: reward, running total and next active day."""
    return rew.keeper_running_totals(KeeperData(spark, root).r)


def total_rewards_as_of(spark: SparkSession, root: str, as_of=AS_OF_DAY) -> DataFrame:
    """Each keeper's cumulative reward through a day."""
    return rew.total_rewards_as_of(KeeperData(spark, root).r, as_of)


def total_rewards_all_days(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative totals as of every completed day, idle keepers carried forward."""
    d = KeeperData(spark, root)
    return rew.total_rewards_backfill(d.r, d.completed_days)


def rewards_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Daily rewards that change once re-fetched windows replace the first responses."""
    data = KeeperData(spark, root)
    days = restatement.affected_days(data)
    old, new = (restatement.rewards_on(data, k, days) for k in (restatement.first_k(data), data.stored_k))
    return rew.rewards_restatement(old, new)


def keeper_txn_counts(spark: SparkSession, root: str, as_of=AS_OF_DAY) -> DataFrame:
    """Distinct transactions per keeper and type through a day, and fees."""
    d = KeeperData(spark, root)
    return st.keeper_txn_counts(d.lag, as_of, d.cfg)


def keeper_reward_stats(spark: SparkSession, root: str, as_of=AS_OF_DAY) -> DataFrame:
    """Tenure and reward/share statistics per keeper through a day."""
    return st.keeper_reward_stats(KeeperData(spark, root).r, as_of)


def _keeper_stats(d: KeeperData, as_of) -> DataFrame:
    return st.keeper_stats(st.keeper_txn_counts(d.lag, as_of, d.cfg),
                           st.keeper_reward_stats(d.r, as_of))


def keeper_stats(spark: SparkSession, root: str, as_of=AS_OF_DAY) -> DataFrame:
    """The 23-column keeper profile through a day."""
    return _keeper_stats(KeeperData(spark, root), as_of)


def keeper_rankings(spark: SparkSession, root: str, as_of=AS_OF_DAY) -> DataFrame:
    """Keeper positions by confirmed transactions and by average ConsumeEvents reward."""
    return st.keeper_rankings(_keeper_stats(KeeperData(spark, root), as_of))


def current_totals(spark: SparkSession, root: str, snapshot: str | None = None) -> DataFrame:
    """The totals that lookups read: the newest version of the published ``snapshot``.

    Without one, the totals of the latest completed day are published first.
    """
    return jobs.current_totals_snapshot(spark, root) if snapshot is None else W.read_snapshot(spark, snapshot)


def current_stats(spark: SparkSession, root: str, snapshot: str | None = None) -> DataFrame:
    """The same for the keeper statistics."""
    return jobs.keeper_stats_job(spark, root) if snapshot is None else W.read_snapshot(spark, snapshot)


def wallet_lookup(spark: SparkSession, root: str, snapshot: str | None = None) -> DataFrame:
    """The current total of every asked wallet found in the totals snapshot."""
    return reports.wallet_lookup(tables.wallet_queries(spark, root), current_totals(spark, root, snapshot))


def rewards_report(spark: SparkSession, root: str, snapshot: str | None = None) -> DataFrame:
    """A formatted reply to every rewards lookup of a wallet in the totals snapshot."""
    return reports.rewards_report(tables.wallet_queries(spark, root), current_totals(spark, root, snapshot))


def stats_report(spark: SparkSession, root: str, snapshot: str | None = None) -> DataFrame:
    """A formatted reply with 22 statistics to every stats lookup of a wallet in the statistics snapshot."""
    return reports.stats_report(tables.wallet_queries(spark, root), current_stats(spark, root, snapshot))


def replies_as_asked(spark: SparkSession, root: str, totals: str | None = None) -> DataFrame:
    """What each rewards question was answered from: the stored totals of the day before.

    ``totals`` is the folder of the totals table; without one, all days are published first.
    """
    stored = jobs.total_rewards_backfill(spark, root) if totals is None else spark.read.parquet(totals)
    return reports.replies_as_asked(tables.wallet_queries(spark, root), stored)


def keeper_share_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per completed day and class: top keeper, its share, Herfindahl index and
    effective number of keepers."""
    return rew.share_concentration(KeeperData(spark, root).r)
