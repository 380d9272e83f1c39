"""Keeper totals and statistics carried forward from day to day.

What a keeper did on one day is reduced to facts that merge: sums, counts, least and
greatest values. Merging a day's facts into the state of the day before gives the new
state, so no earlier transaction or reward row is read again. A transaction has one block
time, so the distinct transactions of different days add up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rewardloom import schemas
from rewardloom.config import CONSUME_CLASS, DEFAULT, OTHER_CLASS, RewardConfig
from rewardloom.operators.stats import transaction_counts

HISTORY_COLUMNS = ("as_of_date", "keeper_address", "total_keeper_reward") + schemas.KEEPER_STATS_COLUMNS[1:]
#: Reward classes and measures, as the statistics columns name them.
_CLASSES = {"consume_events": CONSUME_CLASS, "other_events": OTHER_CLASS}
_MEASURES = {"reward": "daily_keeper_reward", "pct_of_time": "pct_of_time"}
_VALUES = {f"{cls}_{measure}": (name, column) for cls, name in _CLASSES.items() for measure, column in _MEASURES.items()}
_COUNTS = tuple(c for c in schemas.TXN_COUNT_COLUMNS if c != "total_sol_burn")

#: How each fact of two periods becomes that of both.
MERGE = {
    **dict.fromkeys(_COUNTS, F.sum),
    "total_keeper_reward": F.sum, "number_of_days_keeping": F.sum, "first_keeper_day": F.min,
    **{f"sum_{v}": F.sum for v in _VALUES}, **{f"n_{v}": F.sum for v in _VALUES},
    **{f"best_{v}": F.max for v in _VALUES}, **{f"worst_{v}": F.min for v in _VALUES},
}


def day_facts(transactions: DataFrame, rewards: DataFrame, cfg: RewardConfig = DEFAULT) -> DataFrame:
    """The facts per ``date`` and keeper, from the keeper rows and daily rewards of those days."""
    key = ("date", "keeper_address")
    of_class = lambda name, column: F.when(F.col("instruction_type") == name, F.col(column))
    facts = [fn(of_class(*value)).alias(f"{label}_{v}") for v, value in _VALUES.items()
             for label, fn in (("sum", F.sum), ("n", F.count), ("best", F.max), ("worst", F.min))]
    earned = rewards.groupBy(*key).agg(
        F.sum("daily_keeper_reward").alias("total_keeper_reward"), F.lit(1).cast("bigint").alias("number_of_days_keeping"),
        F.min("date").alias("first_keeper_day"), *facts)
    return transaction_counts(transactions, cfg, key).join(earned, list(key), "left").select(*key, *MERGE)


def merged_state(before: DataFrame | None, facts: DataFrame, day) -> DataFrame:
    """The state as of ``day``: that of the day before, if any, with the day's facts merged in."""
    rows = facts.select("keeper_address", *MERGE)
    if before is not None:
        rows = rows.unionByName(before.select("keeper_address", *MERGE))
    return rows.groupBy("keeper_address").agg(*[merge(c).alias(c) for c, merge in MERGE.items()]).withColumn(
        "as_of_date", F.lit(day).cast("date"))


def states_of_all_days(facts: DataFrame, days: DataFrame) -> DataFrame:
    """The states of every day in ``days`` at once, with idle keepers carried forward.

    A keeper has one row of facts a day at most, so its window is bounded by the calendar.
    """
    last = F.lit(days.agg(F.max("date")).first()[0]).cast("date")
    by_keeper = Window.partitionBy("keeper_address").orderBy("date")
    so_far = by_keeper.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.date_sub(F.lead("date").over(by_keeper), 1), last)
    states = facts.where(F.col("date") <= last).select(
        "keeper_address", "date", until.alias("until"), *[merge(c).over(so_far).alias(c) for c, merge in MERGE.items()])
    return (states.withColumn("as_of_date", F.explode(F.sequence("date", "until"))).drop("date", "until")
            .join(days.select(F.col("date").alias("as_of_date")), "as_of_date", "left_semi"))


def profiles(states: DataFrame, cfg: RewardConfig = DEFAULT) -> DataFrame:
    """The totals and the 23 profile columns of every state."""

    def column(name: str) -> Column:
        if name == "total_sol_burn":
            return F.col("total_transactions_confirmed").cast("double") * F.lit(cfg.fee_per_transaction)
        if name.startswith("avg_daily_"):
            value = name.removeprefix("avg_daily_")
            return F.try_divide(F.col(f"sum_{value}"), F.col(f"n_{value}"))
        return F.col(name)

    return states.select(*[column(name).alias(name) for name in HISTORY_COLUMNS])
