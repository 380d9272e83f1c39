"""Wallet lookups answered in bulk: every question asked of the chat bot is joined
to the current snapshot and rendered as the bot's reply.

Addresses match exactly (case-sensitive, nothing trimmed). Unknown or altered
addresses get no reply row. A few wallets draw a large share of the questions;
the join is keyed on the address, so adaptive skew handling splits those hot
keys instead of sending them to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardloom.functions import columns as C

# Statistic columns in the order the stats reply prints them, with how each is formatted.
STATS_REPLY_FIELDS = (
    ("first_keeper_day", "day"),
    ("number_of_days_keeping", "int"),
    ("avg_daily_consume_events_reward", "amount"),
    ("best_consume_events_reward", "amount"),
    ("worst_consume_events_reward", "amount"),
    ("avg_daily_other_events_reward", "amount"),
    ("best_other_events_reward", "amount"),
    ("worst_other_events_reward", "amount"),
    ("avg_daily_consume_events_pct_of_time", "percent"),
    ("best_consume_events_pct_of_time", "percent"),
    ("worst_consume_events_pct_of_time", "percent"),
    ("avg_daily_other_events_pct_of_time", "percent"),
    ("best_other_events_pct_of_time", "percent"),
    ("worst_other_events_pct_of_time", "percent"),
    ("total_transactions_confirmed", "count"),
    ("CachePerpMarkets_txns", "count"),
    ("CachePrices_txns", "count"),
    ("CacheRootBanks_txns", "count"),
    ("UpdateRootBank_txns", "count"),
    ("UpdateFunding_txns", "count"),
    ("ConsumeEvents_txns", "count"),
    ("total_sol_burn", "amount"),
)

STATS_REPLY_LABELS = (
    "First keeper day", "Days keeping",
    "ConsumeEvents average daily reward", "ConsumeEvents best day", "ConsumeEvents worst day",
    "OtherEvents average daily reward", "OtherEvents best day", "OtherEvents worst day",
    "ConsumeEvents average share of time", "ConsumeEvents best share", "ConsumeEvents worst share",
    "OtherEvents average share of time", "OtherEvents best share", "OtherEvents worst share",
    "Transactions confirmed", "CachePerpMarkets transactions", "CachePrices transactions",
    "CacheRootBanks transactions", "UpdateRootBank transactions", "UpdateFunding transactions",
    "ConsumeEvents transactions", "SOL spent on fees",
)


def _formatted(col: str, kind: str) -> F.Column:
    c = F.col(col)
    if kind == "day":
        return C.format_day(c)
    if kind == "int":
        return F.coalesce(c.cast("string"), F.lit("n/a"))
    if kind == "count":
        return C.format_amount(c, 0)
    if kind == "percent":
        return C.format_percent(c)
    return C.format_amount(c, 2)


def _asked(queries: DataFrame, command: str) -> DataFrame:
    return queries.where(F.col("command") == F.lit(command)).select("query_id", "address")


def rewards_report(queries: DataFrame, totals_snapshot: DataFrame) -> DataFrame:
    """A reply per ``rewards`` question: the wallet's total and as-of date."""
    snap = totals_snapshot.select(F.col("keeper_address").alias("address"),
                                  "total_keeper_reward", "as_of_date")
    rows = _asked(queries, "rewards").join(snap, "address")
    reward_text = C.format_amount(F.col("total_keeper_reward"), 2)
    as_of_text = F.concat(F.date_format("as_of_date", "yyyy-MM-dd"), F.lit(" 23:59:59 UTC"))
    return (rows.select("query_id", "address", reward_text.alias("reward_text"),
                        as_of_text.alias("as_of_text"))
            .withColumn("message",
                        F.format_string("Total rewards up to %s: %s tokens",
                                        F.col("as_of_text"), F.col("reward_text"))))


def stats_report(queries: DataFrame, stats_snapshot: DataFrame) -> DataFrame:
    """A reply per ``stats`` question: the wallet's 22 statistics, formatted."""
    snap = stats_snapshot.withColumnRenamed("keeper_address", "address")
    rows = _asked(queries, "stats").join(snap, "address")
    values = F.array(*[_formatted(col, kind) for col, kind in STATS_REPLY_FIELDS])
    lines = [F.concat(F.lit(f"{label}: "), F.col("values")[i])
             for i, label in enumerate(STATS_REPLY_LABELS)]
    return (rows.select("query_id", "address", values.alias("values"))
            .withColumn("message", F.concat_ws("\n", F.lit("Keeper statistics"), *lines)))


def wallet_lookup(queries: DataFrame, totals_snapshot: DataFrame) -> DataFrame:
    """Each distinct asked address found in the snapshot, with how often it was asked."""
    asked = (queries.where(F.col("address").isNotNull())
             .groupBy("address").agg(F.count(F.lit(1)).alias("times_asked")))
    snap = totals_snapshot.select(F.col("keeper_address").alias("address"),
                                  "total_keeper_reward", "as_of_date")
    return asked.join(snap, "address").select("address", "times_asked", "total_keeper_reward",
                                              "as_of_date")


def replies_as_asked(queries: DataFrame, totals: DataFrame) -> DataFrame:
    """For each ``rewards`` question, the wallet's total as of the day before it was asked.

    ``totals`` holds stored totals by ``as_of_date``. Without a total for the very day
    before, the latest earlier day of the whole table counts. Questions about wallets that
    had no total then get no row.
    """
    rewards = queries.where(F.col("command") == F.lit("rewards")).withColumn("_asked_on", F.to_date("asked_at"))
    stored_days = [row.as_of_date for row in totals.select("as_of_date").distinct().collect()]  # calendar-sized
    earlier = F.filter(F.lit(stored_days).cast("array<date>"), lambda day: day < F.col("_asked_on"))
    days = rewards.select("_asked_on").distinct().withColumn("as_of_date", F.array_max(earlier))
    known = totals.select("as_of_date", F.col("keeper_address").alias("address"), "total_keeper_reward")
    return (rewards.join(days, "_asked_on").join(known, ["as_of_date", "address"])
            .select("query_id", "asked_at", "address", "as_of_date", "total_keeper_reward"))
