"""The landing bucket and the window manifest.

The bucket listing is parsed with one anchored pattern, so folder markers,
``_SUCCESS``, ``.tmp`` uploads, manual copies and compacted day files never
count as windows. The manifest records every window of the fetched span with
its kept row count, so the resume point, the day listing and backfills need no
file names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardloom.config import DEFAULT, RewardConfig
from rewardloom.functions import columns as C
from rewardloom.operators.fetches import validate_fetches, window_grid

_ISO = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z"
WINDOW_OBJECT_PATTERN = rf"^raw/(\d{{4}}-\d{{2}}-\d{{2}})/({_ISO})-({_ISO})\.parquet\z"
DAY_FOLDER_PATTERN = r"^raw/(\d{4}-\d{2}-\d{2})/"


def names_a_window() -> F.Column:
    """Whether ``name`` has the form of a window file and real dates in it."""
    part = lambda i: F.regexp_extract("name", WINDOW_OBJECT_PATTERN, i)
    return (F.col("name").rlike(WINDOW_OBJECT_PATTERN) & C.parse_day(part(1)).isNotNull()
            & C.parse_iso_second(part(2)).isNotNull() & C.parse_iso_second(part(3)).isNotNull())


def raw_object_windows(objects: DataFrame, cfg: RewardConfig = DEFAULT) -> DataFrame:
    """Window files of the bucket: day folder and window bounds parsed from the name."""
    name = F.col("name")
    parsed = objects.where(name.rlike(WINDOW_OBJECT_PATTERN)).select(
        "name",
        C.parse_day(F.regexp_extract(name, WINDOW_OBJECT_PATTERN, 1)).alias("folder_day"),
        C.parse_iso_second(F.regexp_extract(name, WINDOW_OBJECT_PATTERN, 2)).alias("window_after"),
        C.parse_iso_second(F.regexp_extract(name, WINDOW_OBJECT_PATTERN, 3)).alias("window_till"),
        "size_bytes", "updated")
    parsed = parsed.where(names_a_window())
    consistent = ((F.col("folder_day") == F.to_date("window_after"))
                  & (F.col("window_till") == C.window_end(F.col("window_after"), cfg)))
    return parsed.select("name", "folder_day", "window_after", "window_till",
                         F.coalesce(consistent, F.lit(False)).alias("consistent"),
                         "size_bytes", "updated")


def raw_day_listing(objects: DataFrame) -> DataFrame:
    """Day folders under ``raw/``, with their objects, window files and last write."""
    name = F.col("name")
    day_text = F.regexp_extract(name, DAY_FOLDER_PATTERN, 1)
    rows = (objects.where(name.rlike(DAY_FOLDER_PATTERN))
            .withColumn("folder_day", C.parse_day(day_text))
            .where(F.col("folder_day").isNotNull())
            .withColumn("_marker", name == F.concat(F.lit("raw/"), day_text, F.lit("/")))
            .withColumn("_window", names_a_window()))
    member = ~F.col("_marker")
    return (rows.groupBy("folder_day")
            .agg(F.count_if(member).alias("objects"),
                 F.count_if(member & F.col("_window")).alias("window_files"),
                 F.max(F.when(member, F.col("updated"))).alias("last_updated")))


def resume_cursor(objects: DataFrame, start: dt.datetime | None = None,
                  cfg: RewardConfig = DEFAULT) -> DataFrame:
    """Where live ingest resumes: the end of the latest landed window.

    Without any window file the job fails, unless ``start`` is given.
    """
    wins = raw_object_windows(objects, cfg)
    agg = wins.agg(F.max("window_till").alias("cursor"),
                   F.max_by("name", F.struct("window_till", "name")).alias("last_object"))
    if start is None:
        cursor = F.coalesce(F.col("cursor"), F.raise_error(
            F.lit("no landed window found; give an explicit start time")).cast("timestamp"))
    else:
        cursor = F.coalesce(F.col("cursor"), F.lit(start).cast("timestamp"))
    return agg.select(cursor.alias("cursor"), "last_object").select(
        "cursor", "last_object", F.col("cursor").alias("next_after"),
        C.window_end(F.col("cursor"), cfg).alias("next_till"))


def window_manifest(fetches: DataFrame, k: DataFrame, cfg: RewardConfig = DEFAULT) -> DataFrame:
    """Every window from the first good fetch to the last, with good responses and
    kept rows (0 for an empty window, NULL for a window never fetched well)."""
    good = validate_fetches(fetches).where("good")
    bounds = good.agg(F.min("window_after").alias("lo"), F.max("window_till").alias("hi"))
    per_window = good.groupBy(F.col("window_after").alias("window_start")).agg(
        F.count(F.lit(1)).alias("good_fetches"))
    rows = k.groupBy("window_id").agg(F.count(F.lit(1)).alias("_rows"))
    return (window_grid(bounds, cfg)
            .join(per_window, "window_start", "left")
            .join(rows, "window_id", "left")
            .select("window_start", "window_end", "window_id", "date",
                    F.coalesce("good_fetches", F.lit(0)).cast("bigint").alias("good_fetches"),
                    F.when(F.coalesce("good_fetches", F.lit(0)) > 0,
                           F.coalesce("_rows", F.lit(0))).cast("bigint").alias("row_count")))
