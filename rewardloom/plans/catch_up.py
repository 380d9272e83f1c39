"""Ingest that finds its own place: the cursor of a store, the next window after it, and
all closed windows after an outage.

The cursor is the end of the latest window that the manifest counts rows for, 0 included.
Manifest entries are written after the rows, so a run that dies leaves the cursor where it
was and the next run lands the same windows again, replacing them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardloom.operators import fetches as fetch_ops
from rewardloom.plans import jobs
from rewardloom.plans.context import OUTAGE_END, KeeperData
from rewardloom.session import fresh_folder
from rewardloom.sinks import writers as W


def store_cursor(spark: SparkSession, manifest: str, start: dt.datetime | None = None) -> dt.datetime:
    """Where ingest into a store goes on; ``start`` if nothing has landed yet.

    An empty store without a start time is an error: the history before now may be long.
    """
    cursor = None
    if W.path_exists(spark, manifest):
        landed = W.current_manifest(spark, manifest).where(F.col("row_count").isNotNull())
        cursor = landed.agg(F.unix_seconds(F.max("window_end"))).first()[0]
    if cursor is not None:
        return dt.datetime.fromtimestamp(cursor, dt.timezone.utc)
    if start is None:
        raise ValueError("no window has landed yet; give an explicit start time")
    return start


def run_catch_up(data: KeeperData, table: str, manifest: str, now: dt.datetime | None = None,
                 start: dt.datetime | None = None) -> DataFrame:
    """Land every closed window after the store's cursor, and return their rows.

    Windows are taken in order up to the first without a good response: it and all later
    ones are left for the next run, so the cursor never passes a hole. Empty windows land
    too, as manifest entries of 0 rows. Earlier windows are neither read nor changed.
    """
    spark, width = data.spark, dt.timedelta(seconds=data.cfg.window_seconds)
    now = now or dt.datetime.now(dt.timezone.utc)
    cursor = store_cursor(spark, manifest, start)
    end = cursor + max((now - cursor) // width, 0) * width
    good = fetch_ops.latest_good_fetches(data.fetches)
    unanswered = fetch_ops.window_grid_between(spark, cursor, end, data.cfg).join(
        good.select(F.col("window_after").alias("window_start")), "window_start", "left_anti")
    hole = unanswered.agg(F.unix_seconds(F.min("window_start"))).first()[0]
    if hole is not None:
        end = dt.datetime.fromtimestamp(hole, dt.timezone.utc)
    if end > cursor:
        windows = fetch_ops.window_grid_between(spark, cursor, end, data.cfg)
        jobs.land_windows(data, good, windows, table, manifest, side_rows=data.fetch_rows)
    return jobs.read_windows_between(spark, table, manifest, cursor, end)


def run_next_window(data: KeeperData, table: str, manifest: str, now: dt.datetime | None = None,
                    start: dt.datetime | None = None) -> DataFrame:
    """Land the one window after the store's cursor; fails if it has no good response."""
    return jobs.run_ingest_window(data, store_cursor(data.spark, manifest, start), table, manifest, now)


def catch_up_ingest(spark: SparkSession, root: str, now: dt.datetime = OUTAGE_END,
                    start: dt.datetime | None = None) -> DataFrame:
    """Catch up after an outage that ended at ``now``.

    The store first gets the windows whose responses had come by then.
    """
    out = fresh_folder(spark, "catch-up")
    data = KeeperData(spark, root)
    before = data.known_at(now)
    good = fetch_ops.latest_good_fetches(before.fetches)
    landed = fetch_ops.window_grid(good.agg(F.min("window_after").alias("lo"), F.max("window_till").alias("hi")))
    if not landed.isEmpty():
        jobs.land_windows(before, good, landed, f"{out}/ingest", f"{out}/manifest", side_rows=data.fetch_rows)
    return run_catch_up(data, f"{out}/ingest", f"{out}/manifest", now, start)
