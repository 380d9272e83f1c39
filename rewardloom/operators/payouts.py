"""What keepers are owed, why, and what another rule would pay them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardloom.functions import columns as C

#: Amounts closer than this are equal: a settled account shows 0, not a rounding error.
SMALLEST_AMOUNT = 0.0001


def settled_difference(new: Column, old: Column) -> Column:
    """``new - old``, and exactly 0 when they are closer than the smallest amount."""
    return F.when(F.abs(new - old) < F.lit(SMALLEST_AMOUNT), F.lit(0.0)).otherwise(new - old)


def _summed(left: DataFrame, right: DataFrame, value: str, names: tuple[str, str]) -> DataFrame:
    """Per keeper, the sum of ``value`` over either side; 0 where a keeper or all values are missing."""
    named = [side.select("keeper_address", F.col(value).alias(name)) for side, name in zip((left, right), names)]
    return named[0].unionByName(named[1], allowMissingColumns=True).groupBy("keeper_address").agg(
        *[F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in names])


def amounts_due(earned: DataFrame, paid: DataFrame) -> DataFrame:
    """Per keeper: the total earned, the total paid before, and what is due.

    Both inputs hold ``keeper_address`` and ``total_keeper_reward``. What is due is negative
    when corrections took away more than the keeper has earned since.
    """
    both = _summed(earned, paid, "total_keeper_reward", ("earned", "paid"))
    return both.withColumn("due", settled_difference(F.col("earned"), F.col("paid")))


def rule_impact(by_type: DataFrame, by_class: DataFrame) -> DataFrame:
    """Per keeper: all rewards when gaps are measured per instruction type and per reward class."""
    both = _summed(by_type, by_class, "daily_keeper_reward", ("reward_by_type", "reward_by_class"))
    return both.withColumn("change", settled_difference(F.col("reward_by_class"), F.col("reward_by_type")))


def reward_statement(lag: DataFrame, rewards: DataFrame, days: DataFrame) -> DataFrame:
    """What every single transaction earned on the given days.

    A transaction earns its share of the pool: its credited seconds over those of all
    transactions of its class that day. The totals of a day and class come from
    ``rewards``, so a day's lines add up to what was paid.
    """
    pools = rewards.groupBy("date", F.col("instruction_type").alias("reward_class")).agg(
        F.first("total_time_overall").alias("_time"), F.first("daily_total_reward").alias("_pool"))
    seconds = F.coalesce(F.col("seconds_since_last_txn"), F.lit(0)).cast("double")
    return (lag.withColumn("date", F.to_date("date_time")).join(days, "date", "left_semi")
            .withColumn("reward_class", C.reward_class(F.col("instruction_type")))
            .join(pools, ["date", "reward_class"], "left")
            .select("date", "keeper_address", "reward_class", "transaction_id", "instruction_type", "date_time",
                    "seconds_since_last_txn",
                    F.when(F.col("_time") != 0, seconds / F.col("_time") * F.col("_pool")).alias("reward")))


def upkeep_delays(lag: DataFrame) -> DataFrame:
    """Per day and instruction type: how long the upkeep had to wait between two runs.

    Runs in the same second are one run. The median and the 95 % wait did occur.
    """
    rows = lag.select(F.to_date("date_time").alias("date"), "instruction_type", "date_time",
                      F.when(F.col("seconds_since_last_txn") > 0, F.col("seconds_since_last_txn")).alias("wait"))
    within = lambda share: F.expr(f"cast(percentile_disc({share}) WITHIN GROUP (ORDER BY wait) AS bigint)")
    longest = F.when(F.col("wait").isNotNull(), F.struct("wait", -F.unix_micros("date_time")))
    return (rows.groupBy("date", "instruction_type")
            .agg(F.count("wait").alias("waits"), within(0.5).alias("median_wait"), within(0.95).alias("p95_wait"),
                 F.max("wait").alias("longest_wait"),
                 F.max_by("date_time", longest).alias("longest_wait_end")))
