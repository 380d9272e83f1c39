"""Reward pools: validate the rate table, price daily shares, and roll daily
rewards up into cumulative totals.

Rate and day tables are calendar-sized (one row per day), so their joins are
left to adaptive execution, which broadcasts them once measured small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rewardloom import schemas
from rewardloom.config import CONSUME_CLASS, REWARD_CLASSES
from rewardloom.functions import columns as C


def reward_rates_validated(rates: DataFrame) -> DataFrame:
    """One row per distinct date text, with its parsed date and a status.

    Status, checked in this order: ``bad_date`` (text is not a calendar day),
    ``duplicate`` (the text repeats, or another text names the same day),
    ``missing_value`` (a pool is NULL), else ``ok``. Only ``ok`` rows may price a day.
    """
    per_text = (rates.groupBy(F.col("date").alias("raw_date"))
                .agg(F.count(F.lit(1)).alias("rate_rows"),
                     F.first("consume_events_reward").alias("_consume"),
                     F.first("other_events_reward").alias("_other"))
                .withColumn("date", C.parse_day(F.col("raw_date"))))
    texts_per_day = F.count(F.lit(1)).over(Window.partitionBy("date"))
    status = (F.when(F.col("date").isNull(), F.lit("bad_date"))
              .when((F.col("rate_rows") > 1) | (texts_per_day > 1), F.lit("duplicate"))
              .when(F.col("_consume").isNull() | F.col("_other").isNull(), F.lit("missing_value"))
              .otherwise(F.lit("ok")))
    ok = F.col("status") == "ok"
    return (per_text.withColumn("status", status)
            .select("raw_date", "date", "rate_rows",
                    F.when(ok, F.col("_consume")).alias("consume_events_reward"),
                    F.when(ok, F.col("_other")).alias("other_events_reward"),
                    "status"))


def ok_rates(rates: DataFrame) -> DataFrame:
    return (reward_rates_validated(rates).where(F.col("status") == "ok")
            .select("date", "consume_events_reward", "other_events_reward"))


def price_shares(shares: DataFrame, rates: DataFrame, *, strict: bool = True) -> DataFrame:
    """Multiply each share by its day's pool for its class.

    ``shares`` carries a ``date`` column. With ``strict`` a share row whose day
    has no valid rate fails the job; otherwise its pool and reward stay NULL.
    """
    priced = shares.join(ok_rates(rates), "date", "left")
    pool = F.when(F.col("instruction_type") == F.lit(CONSUME_CLASS),
                  F.col("consume_events_reward")).otherwise(F.col("other_events_reward"))
    if strict:
        pool = F.when(pool.isNull(),
                      F.raise_error(F.concat(F.lit("no valid reward rate for "),
                                             F.col("date").cast("string")))
                      .cast("double")).otherwise(pool)
    return (priced.withColumn("daily_total_reward", pool)
            .withColumn("daily_keeper_reward", F.col("pct_of_time") * F.col("daily_total_reward"))
            .select(*schemas.DAILY_REWARD_COLUMNS))


def total_rewards_as_of(rewards: DataFrame, as_of) -> DataFrame:
    """Each keeper's reward summed over both classes through ``as_of``."""
    a = F.lit(as_of).cast("date")
    return (rewards.where(F.col("date") <= a)
            .groupBy("keeper_address")
            .agg(F.sum("daily_keeper_reward").alias("total_keeper_reward"))
            .select(a.alias("as_of_date"), "keeper_address", "total_keeper_reward"))


def keeper_running_totals(rewards: DataFrame) -> DataFrame:
    """Per keeper and active day: the day's reward, the running total, and the next
    day the keeper earned (NULL on the last)."""
    per_day = (rewards.groupBy("keeper_address", "date")
               .agg(F.sum("daily_keeper_reward").alias("day_reward")))
    # At most one row per keeper and calendar day, so a hot keeper's partition is
    # bounded by the number of days.
    by_keeper = Window.partitionBy("keeper_address").orderBy("date")
    return (per_day
            .withColumn("running_total",
                        F.sum("day_reward").over(
                            by_keeper.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("next_date", F.lead("date").over(by_keeper))
            .select("keeper_address", "date", "day_reward", "running_total", "next_date"))


def total_rewards_backfill(rewards: DataFrame, days: DataFrame) -> DataFrame:
    """Totals as of every day in ``days``, carrying idle keepers forward.

    Each running-total row covers the days from its date up to the day before the
    keeper's next active day; those intervals are expanded into as-of days and
    kept where the day is in ``days``. Work is proportional to the output, with
    no rescan of history per day.
    """
    last_day = days.agg(F.max("date")).first()[0]
    if last_day is None:
        return rewards.sparkSession.createDataFrame([], "as_of_date date, keeper_address string, "
                                                        "total_keeper_reward double")
    last = F.lit(last_day).cast("date")
    rt = keeper_running_totals(rewards).where(F.col("date") <= last)
    until = F.least(F.coalesce(F.date_sub(F.col("next_date"), 1), last), last)
    spans = rt.select("keeper_address", "running_total",
                      F.explode(F.sequence(F.col("date"), until)).alias("as_of_date"))
    return (spans.join(days.select(F.col("date").alias("as_of_date")), "as_of_date", "left_semi")
            .select("as_of_date", "keeper_address",
                    F.col("running_total").alias("total_keeper_reward")))


def pool_reconciliation(unstrict_rewards: DataFrame, rates: DataFrame, days: DataFrame) -> DataFrame:
    """Per completed day and class: the pool, what was paid, and why they differ.

    ``unstrict_rewards`` are rewards priced with ``strict=False`` so that days
    without a valid rate still show their rows.
    """
    grid = days.select("date", F.explode(F.array(*[F.lit(c) for c in REWARD_CLASSES]))
                       .alias("reward_class"))
    paid = (unstrict_rewards.groupBy("date", F.col("instruction_type").alias("reward_class"))
            .agg(F.sum("daily_keeper_reward").alias("paid"),
                 F.count(F.lit(1)).alias("keepers"),
                 F.max("total_time_overall").alias("total_time_overall")))
    pools = ok_rates(rates)
    pool = F.when(F.col("reward_class") == F.lit(CONSUME_CLASS),
                  F.col("consume_events_reward")).otherwise(F.col("other_events_reward"))
    out = (grid.join(paid, ["date", "reward_class"], "left")
           .join(pools, "date", "left")
           .withColumn("pool", pool))
    status = (F.when(F.col("keepers").isNull(), F.lit("no_activity"))
              .when(F.col("pool").isNull(), F.lit("no_rate"))
              .when(F.col("total_time_overall") == 0, F.lit("zero_time"))
              .otherwise(F.lit("paid")))
    return out.select("date", "reward_class", "pool", "paid",
                      F.coalesce(F.col("keepers"), F.lit(0)).cast("bigint").alias("keepers"),
                      "total_time_overall", status.alias("status"))


def rewards_restatement(old: DataFrame, new: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Daily rewards that change between two computations, with both values."""
    key = ["date", "keeper_address", "instruction_type"]
    o = old.select(*key, F.col("daily_keeper_reward").alias("old_reward"), F.lit(True).alias("_o"))
    n = new.select(*key, F.col("daily_keeper_reward").alias("new_reward"), F.lit(True).alias("_n"))
    both = o.join(n, key, "full")
    scale = F.greatest(F.abs("old_reward"), F.abs("new_reward"))
    differs = (F.col("_o").isNull() | F.col("_n").isNull()
               | (F.col("old_reward").isNull() != F.col("new_reward").isNull())
               | F.coalesce(F.abs(F.col("new_reward") - F.col("old_reward"))
                            > F.lit(tolerance) * scale, F.lit(False)))
    return (both.where(differs)
            .select(*key, "old_reward", "new_reward",
                    (F.col("new_reward") - F.col("old_reward")).alias("delta")))


def share_concentration(rewards: DataFrame) -> DataFrame:
    """Per day and reward class: how concentrated the credited time is.

    ``top_keeper`` holds the largest share (ties go to the smaller address),
    ``hhi`` is the sum of squared shares (1 when one keeper holds everything) and
    ``effective_keepers`` its inverse. Rows with a NULL share (a class whose day
    total is 0) are left out. Grouped per day and class with map-side partial
    aggregation, so no keeper's rows gather in one task.
    """
    shared = rewards.where(F.col("pct_of_time").isNotNull())
    return (shared.groupBy("date", F.col("instruction_type").alias("reward_class"))
            .agg(F.count(F.lit(1)).alias("keepers"),
                 F.max("pct_of_time").alias("top_share"),
                 F.min_by("keeper_address", F.struct(-F.col("pct_of_time"), F.col("keeper_address")))
                 .alias("top_keeper"),
                 F.sum(F.col("pct_of_time") * F.col("pct_of_time")).alias("hhi"))
            .withColumn("effective_keepers",
                        F.when(F.col("hhi") > 0, F.lit(1.0) / F.col("hhi")))
            .select("date", "reward_class", "keepers", "top_keeper", "top_share", "hhi",
                    "effective_keepers"))
