"""The API request log: which responses are valid, how windows were fetched,
which windows are missing, and which days are complete.

The request log holds one row per request attempt, so it grows with the number
of 10-minute windows (144 a day), not with the instruction volume. Joins
against it are left to adaptive execution, which broadcasts it when its
measured size is small and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rewardloom.config import DEFAULT, RewardConfig
from rewardloom.functions import columns as C

VALIDATED_COLUMNS = ("fetch_id", "window_after", "window_till", "requested_at", "good",
                     "reason", "good_rank")


def validate_fetches(fetches: DataFrame, *, full: bool = False) -> DataFrame:
    """Mark every request attempt good or rejected.

    A response is good only with HTTP 200 and no ``errors`` value at all (an empty
    array or string still rejects it). Good responses of one window are ranked by
    request time; the highest rank is the window's latest good fetch, the one
    ingest lands. With ``full=True`` the request columns and
    ``good_fetches``/``is_latest_good`` are kept as well.
    """
    good = F.coalesce((F.col("http_status") == 200) & F.col("errors").isNull(), F.lit(False))
    reason = (F.when(good, F.lit("ok"))
              .when(F.col("errors").isNotNull(), F.lit("errors"))
              .otherwise(F.concat(F.lit("http_"), F.col("http_status").cast("string"))))
    by_window = Window.partitionBy("window_after", "good")
    ranked = Window.partitionBy("window_after", "good").orderBy("requested_at", "fetch_id")
    out = (fetches
           .withColumn("good", good)
           .withColumn("reason", reason)
           .withColumn("window_after", C.parse_iso_second(F.col("window_after")))
           .withColumn("window_till", C.parse_iso_second(F.col("window_till")))
           .withColumn("good_rank", F.when(F.col("good"), F.row_number().over(ranked)).cast("int"))
           .withColumn("good_fetches",
                       F.when(F.col("good"), F.count(F.lit(1)).over(by_window)).otherwise(F.lit(0)))
           .withColumn("is_latest_good",
                       F.coalesce(F.col("good_rank") == F.col("good_fetches"), F.lit(False))))
    if full:
        return out
    return out.select(*VALIDATED_COLUMNS)


def latest_good_fetches(fetches: DataFrame) -> DataFrame:
    """One row per window: the good fetch whose rows ingest lands."""
    return (validate_fetches(fetches, full=True)
            .where(F.col("is_latest_good"))
            .select("fetch_id", "window_after", "window_till", "requested_at"))


def first_good_fetches(fetches: DataFrame) -> DataFrame:
    """One row per window: its earliest good fetch, as live ingest first wrote it."""
    return (validate_fetches(fetches, full=True)
            .where(F.col("good_rank") == 1)
            .select("fetch_id", "window_after", "window_till", "requested_at"))


def refetched_windows(fetches: DataFrame) -> DataFrame:
    """One row per window with several good responses: the earliest of them."""
    return (validate_fetches(fetches, full=True)
            .where((F.col("good_rank") == 1) & (F.col("good_fetches") > 1))
            .select("fetch_id", "window_after", "window_till", "requested_at"))


def fetch_retry_summary(fetches: DataFrame) -> DataFrame:
    """Per requested window: attempts, failures, good responses and landing delay."""
    v = validate_fetches(fetches, full=True)
    good_at = F.when(F.col("good"), F.col("requested_at"))
    out = (v.groupBy("window_after")
           .agg(F.count(F.lit(1)).alias("attempts"),
                F.count_if(~F.col("good")).alias("failed"),
                F.count_if(F.col("good")).alias("good_fetches"),
                F.min("requested_at").alias("first_requested_at"),
                F.min(good_at).alias("first_good_at"),
                F.max(good_at).alias("latest_good_at"),
                F.max("window_till").alias("window_till"),
                F.coalesce(F.max(F.col("good") & (F.col("run_kind") == "backfill")),
                           F.lit(False)).alias("backfilled")))
    return out.select(
        "window_after", "attempts", "failed", "good_fetches", "first_requested_at",
        "first_good_at", "latest_good_at",
        C.seconds_between(F.col("first_good_at"), F.col("window_till")).alias("land_delay_seconds"),
        "backfilled")


def window_grid(bounds: DataFrame, cfg: RewardConfig = DEFAULT) -> DataFrame:
    """Every window between the ``lo`` and ``hi`` columns of a one-row frame.

    Emits ``window_start``, ``window_end``, ``window_id`` and ``date`` (the day of
    the window start). The row count is the covered time span divided by the
    window width, independent of data volume.
    """
    step = F.make_dt_interval(secs=F.lit(cfg.window_seconds))
    starts = bounds.where(F.col("lo") < F.col("hi")).select(
        F.explode(F.sequence(F.col("lo"), F.col("hi") - step, step)).alias("window_start"))
    return starts.select(
        "window_start",
        C.window_end(F.col("window_start"), cfg).alias("window_end"),
        C.window_id(F.col("window_start")).alias("window_id"),
        F.to_date("window_start").alias("date"))


def window_grid_between(spark, start: dt.datetime, end: dt.datetime,
                        cfg: RewardConfig = DEFAULT) -> DataFrame:
    """The windows covering ``[start, end)``, for backfill ranges."""
    bounds = spark.range(1).select(
        F.lit(start).cast("timestamp").alias("lo"), F.lit(end).cast("timestamp").alias("hi"))
    return window_grid(bounds, cfg)


def ingest_gaps(fetches: DataFrame, cfg: RewardConfig = DEFAULT) -> DataFrame:
    """Windows of the requested span that never got a good response."""
    v = validate_fetches(fetches, full=True)
    bounds = v.agg(F.min("window_after").alias("lo"), F.max("window_till").alias("hi"))
    per_window = (v.groupBy(F.col("window_after").alias("window_start"))
                  .agg(F.count(F.lit(1)).alias("attempts"),
                       F.count_if(F.col("good")).alias("good_fetches"),
                       F.max_by("reason", F.struct("requested_at", "fetch_id")).alias("last_reason")))
    grid = window_grid(bounds, cfg)
    return (grid.join(per_window, "window_start", "left")
            .where(F.coalesce(F.col("good_fetches"), F.lit(0)) == 0)
            .select("window_start", "window_end",
                    F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("failed_attempts"),
                    "last_reason"))


def landed_days(fetches: DataFrame) -> DataFrame:
    """Days (UTC date of the window start) with at least one good response,
    empty windows included."""
    v = validate_fetches(fetches)
    return v.where("good").select(F.to_date("window_after").alias("date")).distinct()


def completed_days(fetches: DataFrame) -> DataFrame:
    """Landed days except the latest one, which may still be open."""
    days = landed_days(fetches)
    latest = days.agg(F.max("date")).first()[0]
    if latest is None:
        return days.where(F.lit(False))
    return days.where(F.col("date") < F.lit(latest))
