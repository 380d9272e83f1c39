"""Payouts and their explanation, over all landed history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rewardloom.operators import attribution, payouts, rewards as rew
from rewardloom.plans.context import PAID_THROUGH, PAYOUT_DAY, PAYOUT_MADE_AT, KeeperData
from rewardloom.session import written_once


def payout_run(spark: SparkSession, root: str, as_of: dt.date = PAYOUT_DAY, paid_at: dt.datetime = PAYOUT_MADE_AT,
               paid_through: dt.date = PAID_THROUGH) -> DataFrame:
    """What each keeper is owed through ``as_of`` after a payout made at ``paid_at``.

    That payout covered the days through ``paid_through`` as they were known then: windows
    fetched again since count with their earlier response. Corrections are thereby settled.
    """
    data = KeeperData(spark, root)
    earned = rew.total_rewards_as_of(data.r, as_of)
    paid = rew.total_rewards_as_of(data.known_at(paid_at).r, paid_through)
    return payouts.amounts_due(earned, paid)


def gap_rule_impact(spark: SparkSession, root: str) -> DataFrame:
    """What each keeper gains or loses if gaps are measured per reward class."""
    data = KeeperData(spark, root)
    by_class = data.rewards(lag=attribution.txn_time_lag_by_class(data.stored_k))
    return payouts.rule_impact(data.r, by_class)


def reward_statement(spark: SparkSession, root: str) -> DataFrame:
    """What every transaction of the completed days earned."""
    data = KeeperData(spark, root)
    return payouts.reward_statement(data.lag, written_once(data.r, "statement-rewards"), data.completed_days)


def upkeep_delays(spark: SparkSession, root: str) -> DataFrame:
    """Usual and longest waits between runs, per day and instruction type."""
    return payouts.upkeep_delays(KeeperData(spark, root).lag)
