"""Read-only reports over the landing tables: request log, instruction records,
keeper transactions and the bucket listing. Each takes ``(spark, root)``, where
``root`` holds the landing tables as ``<name>.parquet``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rewardloom.operators import fetches as fetch_ops, instructions as ins
from rewardloom.operators import storage, transactions as txn
from rewardloom.plans.context import INGEST_WINDOW_AFTER, KeeperData


def validated_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Every API request attempt marked good or rejected, with its rank among the
    window's good responses."""
    return fetch_ops.validate_fetches(KeeperData(spark, root).fetches)


def fetch_retry_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per requested window: attempts, failures, good responses, landing delay."""
    return fetch_ops.fetch_retry_summary(KeeperData(spark, root).fetches)


def ingest_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Windows of the fetched span that never got a good response."""
    return fetch_ops.ingest_gaps(KeeperData(spark, root).fetches)


def completed_days(spark: SparkSession, root: str) -> DataFrame:
    """Days with a landed window, except the latest, which may still be open."""
    return KeeperData(spark, root).completed_days


def flat_instructions(spark: SparkSession, root: str) -> DataFrame:
    """Instruction records flattened to the fetch id and 17 leaf columns."""
    return KeeperData(spark, root).flat


def program_success_rows(spark: SparkSession, root: str, program_id: str | None = None) -> DataFrame:
    """Rows of successful transactions of the rewarded program."""
    d = KeeperData(spark, root, program_id)
    return ins.filter_program_success(d.flat, d.program_id).select(
        "fetch_id", "transaction_signature", "transaction_feePayer", "data_base58",
        "block_height", "block_timestamp_iso8601")


def rows_in_window(spark: SparkSession, root: str, after: dt.datetime = INGEST_WINDOW_AFTER,
                   minutes: int = 10) -> DataFrame:
    """Rows whose block time lies in ``(after, after + minutes]``, from any response."""
    d = KeeperData(spark, root)
    till = after + dt.timedelta(minutes=minutes)
    return ins.window_filter(d.flat, after, till).select(
        "fetch_id", "transaction_signature", "data_base58", "block_time")


def windowed_instructions(spark: SparkSession, root: str) -> DataFrame:
    """Every row with the ingest window holding its block time."""
    d = KeeperData(spark, root)
    return ins.assign_windows(d.flat, d.fetches, d.cfg, d.fetch_rows)


def classified_instructions(spark: SparkSession, root: str) -> DataFrame:
    """Every row's payload prefix and instruction type."""
    d = KeeperData(spark, root)
    return ins.classify_instructions(d.flat, d.cfg)


def keeper_transactions(spark: SparkSession, root: str) -> DataFrame:
    """K: distinct keeper transaction rows of each window's latest good response."""
    return KeeperData(spark, root).k


def keeper_transactions_with_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Keeper transaction rows without the distinct step."""
    d = KeeperData(spark, root)
    return txn.keeper_transactions(d.landed, d.program_id, dedup=False, cfg=d.cfg)


def ingest_funnel_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the rows surviving each ingest stage."""
    d = KeeperData(spark, root)
    return txn.ingest_funnel_counts(d.flat, d.fetches, d.program_id, d.k, d.cfg, d.fetch_rows)


def unclassified_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """Landed program instructions of unknown payload prefix, per prefix."""
    d = KeeperData(spark, root)
    return txn.unclassified_prefixes(d.landed, d.program_id, d.cfg)


def refetch_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Records a window's latest good response added or lost against its first."""
    d = KeeperData(spark, root)
    return txn.refetch_late_rows(d.flat, d.fetches)


def boundary_rows(spark: SparkSession, root: str) -> DataFrame:
    """Keeper rows exactly on a 10-minute boundary."""
    d = KeeperData(spark, root)
    return txn.boundary_rows(d.k, d.cfg)


def raw_object_windows(spark: SparkSession, root: str) -> DataFrame:
    """Window files of the landing bucket with their parsed bounds."""
    return storage.raw_object_windows(KeeperData(spark, root).raw_objects)


def raw_day_listing(spark: SparkSession, root: str) -> DataFrame:
    """Day folders of the landing bucket."""
    return storage.raw_day_listing(KeeperData(spark, root).raw_objects)


def resume_cursor(spark: SparkSession, root: str, start: dt.datetime | None = None) -> DataFrame:
    """Where live ingest resumes: the end of the latest landed window."""
    return storage.resume_cursor(KeeperData(spark, root).raw_objects, start)


def window_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every window of the fetched span with its good responses and kept rows."""
    d = KeeperData(spark, root)
    return storage.window_manifest(d.fetches, d.k, d.cfg)
