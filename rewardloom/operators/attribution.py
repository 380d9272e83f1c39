"""Time attribution: credit every keeper row with the seconds since the previous
row of its instruction type, then turn credited seconds into daily shares.

The lag is ordered over all keepers and all history of one type, which as a
plain window would put each type in a single task. Instead it runs per
``(type, ingest window)``, and the first row of each window is stitched to the
last time of the type's previous non-empty window through a small edge table
(one row per type and window). The result is identical; the sort is spread over
every window of the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rewardloom.config import DEFAULT, RewardConfig
from rewardloom.functions import columns as C

LAG_COLUMNS = ("keeper_address", "instruction_type", "transaction_id", "block_height",
               "date_time", "seconds_since_last_txn")


def _date_time() -> Column:
    t = C.parse_iso_second(F.col("block_timestamp_iso8601"))
    return F.date_trunc("second", t)


def lag_within(rows: DataFrame, key: str, order: list[str], history: DataFrame | None = None) -> DataFrame:
    """Add ``seconds_since_last_txn``: seconds since the previous row with the same
    ``key`` in ``order`` (which starts with ``date_time``), over all history.
    ``rows`` needs ``window_id`` and ``date_time``. If it holds whole windows of a longer
    ``history``, only the last times of the other windows are taken from there."""
    within = Window.partitionBy(key, "window_id").orderBy(*order)
    rows = rows.withColumn("_prev", F.lag("date_time").over(within))
    edges = ((rows if history is None else history).groupBy(key, "window_id").agg(F.max("date_time").alias("_last"))
             .withColumn("_prev_last",
                         F.lag("_last").over(Window.partitionBy(key).orderBy("window_id")))
             .select(key, "window_id", "_prev_last"))
    return (rows.join(edges, [key, "window_id"], "left")
            .withColumn("seconds_since_last_txn",
                        C.seconds_between(F.col("date_time"),
                                          F.coalesce(F.col("_prev"), F.col("_prev_last"))))
            .drop("_prev", "_prev_last"))


def txn_time_lag(k: DataFrame) -> DataFrame:
    """Seconds since the previous keeper row of the same instruction type.

    Rows are ordered by block time, block height, then transaction id; the first
    row of a type gets NULL, and of several rows in one second all but the first
    get 0.
    """
    rows = k.withColumn("date_time", _date_time())
    return lag_within(rows, "instruction_type",
                   ["date_time", "block_height", "transaction_id"]).select(*LAG_COLUMNS)


def txn_time_lag_on(k: DataFrame, days: list[dt.date], cfg: RewardConfig = DEFAULT) -> DataFrame:
    """The rows of :func:`txn_time_lag` on the given days, without computing the others."""
    history = k.withColumn("date_time", _date_time())
    # A window that ends at midnight holds rows of two days.
    end = C.window_end(C.window_start(F.col("date_time"), cfg), cfg)
    rows = history.where(F.col("date").isin(days) | F.to_date(end).isin(days))
    lagged = lag_within(rows, "instruction_type", ["date_time", "block_height", "transaction_id"], history)
    return lagged.where(F.col("date").isin(days)).select(*LAG_COLUMNS)


def days_affected_by(windows: DataFrame, k: DataFrame, cfg: RewardConfig = DEFAULT) -> DataFrame:
    """The days whose credited time can change when the rows of ``windows`` change.

    Those are the days of the windows (``window_after``, ``window_till``) themselves, and per
    instruction type the day of the next row after each window, whose gap may start in it.
    """
    types = F.explode(F.lit(list(cfg.keeper_types))).alias("instruction_type")
    marks = windows.select(C.window_id(F.col("window_after")).alias("window_id"), F.lit(True).alias("changed"), types)
    first_days = k.groupBy("window_id", "instruction_type").agg(F.min("date").alias("day"))
    # One row per window and type, whatever the traffic.
    later = Window.partitionBy("instruction_type").orderBy("window_id").rowsBetween(1, Window.unboundedFollowing)
    following = (marks.join(first_days, ["window_id", "instruction_type"], "full")
                 .select("changed", F.first("day", ignorenulls=True).over(later).alias("date")).where("changed"))
    own = windows.select(F.explode(F.array(F.to_date("window_after"), F.to_date("window_till"))).alias("date"))
    return own.union(following.select("date")).where(F.col("date").isNotNull()).distinct()


def txn_time_lag_by_class(k: DataFrame) -> DataFrame:
    """The same credit with the gap measured within each reward class."""
    rows = (k.withColumn("date_time", _date_time())
            .withColumn("reward_class", C.reward_class(F.col("instruction_type"))))
    out = lag_within(rows, "reward_class",
                  ["date_time", "block_height", "transaction_id", "instruction_type"])
    return out.select("keeper_address", "instruction_type", "reward_class", "transaction_id",
                      "date_time", "seconds_since_last_txn")


def zero_gap_rows(k: DataFrame) -> DataFrame:
    """Rows that earn nothing because an earlier row of their type shares the second,
    with the transaction that earned the gap."""
    rows = k.withColumn("date_time", _date_time())
    lagged = lag_within(rows, "instruction_type", ["date_time", "block_height", "transaction_id"])
    same_second = (Window.partitionBy("instruction_type", "window_id", "date_time")
                   .orderBy("block_height", "transaction_id"))
    return (lagged.withColumn("winner_transaction_id", F.first("transaction_id").over(same_second))
            .where(F.col("seconds_since_last_txn") == 0)
            .select("transaction_id", "instruction_type", "keeper_address", "date_time",
                    "winner_transaction_id"))


def daily_shares(lag: DataFrame) -> DataFrame:
    """Every day's share of credited time per keeper and reward class.

    ``instruction_type`` holds the reward class. A NULL gap counts as 0; a class
    whose day total is 0 gets a NULL share.
    """
    per_keeper = (lag.groupBy(F.to_date("date_time").alias("date"), "keeper_address",
                              C.reward_class(F.col("instruction_type")).alias("instruction_type"))
                  .agg(F.sum(F.coalesce(F.col("seconds_since_last_txn"), F.lit(0)))
                       .cast("bigint").alias("total_time_by_address_instruction_type")))
    # One row per keeper, class and day, so the class window holds at most the
    # day's active keepers.
    day_class = Window.partitionBy("date", "instruction_type")
    total = F.sum("total_time_by_address_instruction_type").over(day_class).cast("bigint")
    return (per_keeper.withColumn("total_time_overall", total)
            .withColumn("pct_of_time",
                        F.when(F.col("total_time_overall") != 0,
                               F.col("total_time_by_address_instruction_type").cast("double")
                               / F.col("total_time_overall").cast("double"))))


def daily_time_share(lag: DataFrame, day) -> DataFrame:
    """One day's shares. The lag is computed over all history first, so the day's
    first row keeps its gap from the day before."""
    day_rows = lag.where(F.to_date("date_time") == F.lit(day).cast("date"))
    return daily_shares(day_rows).drop("date")


def daily_class_totals(lag: DataFrame) -> DataFrame:
    """Credited time, keepers, rows and NULL gaps per day and reward class."""
    return (lag.groupBy(F.to_date("date_time").alias("date"),
                        C.reward_class(F.col("instruction_type")).alias("reward_class"))
            .agg(F.sum(F.coalesce(F.col("seconds_since_last_txn"), F.lit(0)))
                 .cast("bigint").alias("total_time_overall"),
                 F.count_distinct("keeper_address").alias("keepers"),
                 F.count(F.lit(1)).alias("txn_rows"),
                 F.count_if(F.col("seconds_since_last_txn").isNull()).alias("null_gaps"))
            .withColumn("over_day", F.col("total_time_overall") > F.lit(86_400)))
