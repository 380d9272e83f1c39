"""Correct what was published once windows have been fetched again.

Only windows with several good responses can differ between the first and the latest
version. Their rows are followed to the days they can affect, and only those are priced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardloom.functions import columns as C
from rewardloom.operators import attribution, fetches as fetch_ops, instructions as ins
from rewardloom.operators import rewards as rew, transactions as txn
from rewardloom.plans import jobs
from rewardloom.plans.context import KeeperData
from rewardloom.session import fresh_folder, written_once
from rewardloom.sinks import writers as W


def first_k(data: KeeperData) -> DataFrame:
    """The keeper rows as first landed: re-fetched windows with their earliest good response."""
    refetched = fetch_ops.refetched_windows(data.fetches)
    landed = ins.land_from(ins.only_fetches(data.flat, refetched), refetched, data.fetch_rows)
    earlier = txn.keeper_transactions(landed, data.program_id, cfg=data.cfg)
    same = data.stored_k.join(refetched.select(C.window_id(F.col("window_after")).alias("window_id")), "window_id",
                              "left_anti")
    return written_once(same.unionByName(earlier), "first-responses")


def affected_days(data: KeeperData) -> list[dt.date]:
    """The completed days whose rewards re-fetched windows can change."""
    days = attribution.days_affected_by(fetch_ops.refetched_windows(data.fetches), data.stored_k, data.cfg)
    return sorted(r.date for r in days.join(data.completed_days, "date", "left_semi").collect())  # calendar-sized


def rewards_on(data: KeeperData, k: DataFrame, days: list[dt.date], strict: bool = False) -> DataFrame:
    """Daily rewards of the given days alone, from the keeper rows ``k``."""
    lag = attribution.txn_time_lag_on(k, days, data.cfg)
    return rew.price_shares(attribution.daily_shares(lag), data.rates, strict=strict)


def changed_totals(old: DataFrame, new: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """``as_of_date`` and keeper of the totals that differ between two versions."""
    versions = [t.select(F.col("as_of_date").alias("date"), "keeper_address", F.lit("all").alias("instruction_type"),
                         F.col("total_keeper_reward").alias("daily_keeper_reward")) for t in (old, new)]
    return rew.rewards_restatement(*versions, tolerance)


def run_republication(data: KeeperData, days: list[dt.date], rewards: str, dated: str, totals: str, cumulative: str,
                      snapshot: str) -> DataFrame:
    """Replace the changed days of the published rewards and totals; returns what changed.

    ``days`` are the days that may have changed. Totals are carried on from the published
    rewards. The totals snapshot is replaced if the latest day changed.
    """
    spark = data.spark
    as_dates = lambda values: spark.createDataFrame([(d,) for d in values], "date date")
    count = lambda changes, name: changes.groupBy(F.col("date").alias("day")).agg(
        F.count(F.lit(1)).alias("changed_rows")).select(F.lit(name).alias("table_name"), "day", "changed_rows").collect()

    priced = written_once(rewards_on(data, data.stored_k, days, strict=True), "repriced-days")
    published = jobs.read_rewards(spark, rewards).where(F.col("date").isin(days))
    report = count(rew.rewards_restatement(published, priced), "rewards_daily")
    changed = [r.day for r in report]
    if changed:
        jobs.publish_daily_rewards(priced.where(F.col("date").isin(changed)), rewards, dated, as_dates(changed))
        later = data.completed_days.where(F.col("date") >= F.lit(min(changed)))
        new = written_once(rew.total_rewards_backfill(jobs.read_rewards(spark, rewards), later), "recounted-totals")
        old = jobs.read_totals(spark, totals).where(F.col("as_of_date") >= F.lit(min(changed)))
        of_totals = count(changed_totals(old, new), "rewards_total")
        if of_totals:
            moved = [r.day for r in of_totals]
            jobs.publish_totals(new.where(F.col("as_of_date").isin(moved)), totals, cumulative, snapshot, as_dates(moved))
        report += of_totals
    return spark.createDataFrame(report, "table_name string, day date, changed_rows bigint")


def republish_after_refetch(spark: SparkSession, root: str) -> DataFrame:
    """Publish what the first responses paid, then correct it by the latest ones."""
    out = fresh_folder(spark, "republication")
    data = KeeperData(spark, root)
    rewards = written_once(data.rewards(lag=attribution.txn_time_lag(first_k(data))), "first-rewards")
    jobs.publish_daily_rewards(rewards, f"{out}/rewards", f"{out}/daily", data.completed_days)
    jobs.publish_totals(rew.total_rewards_backfill(rewards, data.completed_days), f"{out}/totals", f"{out}/cumulative",
                        f"{out}/current", data.completed_days)
    return run_republication(data, affected_days(data), f"{out}/rewards", f"{out}/daily", f"{out}/totals",
                             f"{out}/cumulative", f"{out}/current")
