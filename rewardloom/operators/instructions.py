"""Instruction records: flatten, filter, assign windows, classify, land and quarantine.

Landing keeps, for every window, the rows of its latest good response whose
block time lies inside the window ``(after, till]``. Everything else is set
aside with a reason, so landed plus quarantined rows always equal the input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardloom.config import DEFAULT, RewardConfig
from rewardloom.functions import columns as C
from rewardloom.operators.fetches import validate_fetches
from rewardloom.operators.joins import bounded_broadcast

# Nested leaf paths of an instruction record and their flat names.
LEAVES = (
    ("program.id", "program_id"),
    ("program.name", "program_name"),
    ("program.parsedName", "program_parsedName"),
    ("action.name", "action_name"),
    ("action.type", "action_type"),
    ("data.base58", "data_base58"),
    ("external", "external"),
    ("transaction.signature", "transaction_signature"),
    ("transaction.success", "transaction_success"),
    ("transaction.transactionIndex", "transaction_transactionIndex"),
    ("transaction.feePayer", "transaction_feePayer"),
    ("log.logs", "log_logs"),
    ("log.instruction", "log_instruction"),
    ("log.result", "log_result"),
    ("accountsCount", "accountsCount"),
    ("block.height", "block_height"),
    ("block.timestamp.iso8601", "block_timestamp_iso8601"),
)


def flatten_instructions(instructions: DataFrame) -> DataFrame:
    """One flat row per record: the fetch id and the 17 leaves, dots as underscores."""
    return instructions.select(
        F.col("fetch_id"), *[F.col(path).alias(name) for path, name in LEAVES])


def with_block_time(flat: DataFrame) -> DataFrame:
    """Add ``block_time``: the block timestamp text as a UTC timestamp (NULL if malformed)."""
    return flat.withColumn("block_time", C.parse_iso_second(F.col("block_timestamp_iso8601")))


def main_program_id(instructions: DataFrame) -> str | None:
    """The program id carried by the most rows (ties go to the smaller id).

    Pass the program id explicitly in production; this default costs one scan of
    a single nested column.
    """
    row = (instructions.groupBy(F.col("program.id").alias("id")).count()
           .where(F.col("id").isNotNull())
           .orderBy(F.desc("count"), "id").first())
    return None if row is None else row["id"]


def filter_program_success(flat: DataFrame, program_id: str) -> DataFrame:
    """Rows of successful transactions of one program; NULL success drops the row."""
    return flat.where(F.coalesce(F.col("transaction_success"), F.lit(False))
                      & (F.col("program_id") == F.lit(program_id)))


def window_filter(flat: DataFrame, after: dt.datetime, till: dt.datetime) -> DataFrame:
    """Rows whose block time lies in ``(after, till]``, from any response.

    The time's text sorts like the time, so a range of texts is tested first: that
    filter reaches the file scan.
    """
    text = F.col("block_timestamp_iso8601")
    first, last = (C.format_iso_second(F.lit(bound)) for bound in (after, till))
    return (flat.where((text > first) & (text <= last)).withColumn("block_time", C.parse_iso_second(text))
            .where((F.col("block_time") > F.lit(after)) & (F.col("block_time") <= F.lit(till))))


def assign_windows(flat: DataFrame, fetches: DataFrame, cfg: RewardConfig = DEFAULT,
                   side_rows: int | None = None) -> DataFrame:
    """Give each row the ingest window holding its block time, and say whether that
    is the window its response was requested for (NULL for an unknown fetch)."""
    f = validate_fetches(fetches).select("fetch_id", F.col("window_after").alias("_fetch_after"))
    rows = with_block_time(flat).withColumn("window_start", C.window_start(F.col("block_time"), cfg))
    return (rows.join(bounded_broadcast(f, side_rows), "fetch_id", "left")
            .select("fetch_id", "transaction_signature", "block_time", "window_start",
                    C.window_end(F.col("window_start"), cfg).alias("window_end"),
                    C.window_id(F.col("window_start")).alias("window_id"),
                    F.to_date("window_start").alias("window_date"),
                    F.to_date("block_time").alias("event_date"),
                    F.when(F.col("_fetch_after").isNotNull(),
                           F.coalesce(F.col("window_start") == F.col("_fetch_after"), F.lit(False)))
                    .alias("in_fetch_window")))


def classify(flat: DataFrame, cfg: RewardConfig = DEFAULT) -> DataFrame:
    """Add ``data_prefix``, ``instruction_type`` and ``is_keeper_type``."""
    prefix = C.data_prefix(F.col("data_base58"), cfg)
    return (flat.withColumn("data_prefix", prefix)
            .withColumn("instruction_type", C.instruction_type(F.col("data_prefix"), cfg))
            .withColumn("is_keeper_type", C.is_keeper_type(F.col("instruction_type"), cfg)))


def classify_instructions(flat: DataFrame, cfg: RewardConfig = DEFAULT) -> DataFrame:
    return classify(flat, cfg).select(
        "fetch_id", "transaction_signature", "data_prefix", "instruction_type", "is_keeper_type")


def _with_fetch_checks(flat: DataFrame, fetches: DataFrame, side_rows: int | None = None) -> DataFrame:
    f = (validate_fetches(fetches, full=True)
         .select("fetch_id", F.col("window_after").alias("_after"),
                 F.col("window_till").alias("_till"), F.col("good").alias("_good"),
                 F.col("is_latest_good").alias("_latest"),
                 F.lit(True).alias("_known")))
    return with_block_time(flat).join(bounded_broadcast(f, side_rows), "fetch_id", "left")


def quarantine_reason() -> F.Column:
    """The first check a row fails, in ingest order; NULL for a row that lands."""
    inside = (F.col("block_time") > F.col("_after")) & (F.col("block_time") <= F.col("_till"))
    return (F.when(F.col("_known").isNull(), F.lit("unknown_fetch"))
            .when(~F.col("_good"), F.lit("bad_fetch"))
            .when(~F.col("_latest"), F.lit("superseded"))
            .when(F.col("block_time").isNull(), F.lit("bad_time"))
            .when(~F.coalesce(inside, F.lit(False)), F.lit("outside_window")))


def with_landing(flat: DataFrame, fetches: DataFrame, side_rows: int | None = None) -> DataFrame:
    """Add ``block_time`` and ``reason`` (NULL when the row lands) to every row.

    ``side_rows`` (here and below) is a known upper bound on the request-log side
    of the join, which saves counting it before the broadcast."""
    return _with_fetch_checks(flat, fetches, side_rows).withColumn("reason", quarantine_reason())


def land(flat: DataFrame, fetches: DataFrame, side_rows: int | None = None) -> DataFrame:
    """Rows of each window's latest good response that lie inside that window.

    The request-log side has one row per window; it is broadcast after a row-count
    check, so the instruction rows are filtered in place without a shuffle.
    """
    good = (validate_fetches(fetches, full=True).where(F.col("is_latest_good"))
            .select("fetch_id", F.col("window_after").alias("_after"),
                    F.col("window_till").alias("_till")))
    return (with_block_time(flat).join(bounded_broadcast(good, side_rows), "fetch_id")
            .where((F.col("block_time") > F.col("_after")) & (F.col("block_time") <= F.col("_till")))
            .drop("_after", "_till"))


def land_from(flat: DataFrame, chosen_fetches: DataFrame, side_rows: int | None = None) -> DataFrame:
    """Rows of the given responses (``fetch_id``, ``window_after``, ``window_till``)
    that lie inside their window."""
    chosen = chosen_fetches.select("fetch_id", F.col("window_after").alias("_after"),
                                   F.col("window_till").alias("_till"))
    return (with_block_time(flat).join(bounded_broadcast(chosen, side_rows), "fetch_id")
            .where((F.col("block_time") > F.col("_after")) & (F.col("block_time") <= F.col("_till")))
            .drop("_after", "_till"))


def only_fetches(flat: DataFrame, chosen_fetches: DataFrame, most_ids: int = 10_000) -> DataFrame:
    """Rows of the chosen responses, by a filter that reaches the file scan.

    Up to ``most_ids`` responses (ten weeks of windows) are named one by one. For more, the
    filter keeps what lies between the first and the last id, and some other rows stay.
    """
    fetch_id = F.col("fetch_id")
    ids = [r.fetch_id for r in chosen_fetches.select("fetch_id").limit(most_ids + 1).collect()]
    if len(ids) <= most_ids:
        return flat.where(fetch_id.isin(ids))
    first, last = chosen_fetches.agg(F.min("fetch_id"), F.max("fetch_id")).first()
    return flat.where(fetch_id.between(first, last))


def quarantine_instructions(flat: DataFrame, fetches: DataFrame, side_rows: int | None = None) -> DataFrame:
    """Rows that cannot land, each with the first reason it fails."""
    return (with_landing(flat, fetches, side_rows).where(F.col("reason").isNotNull())
            .select("fetch_id", "transaction_signature", "block_timestamp_iso8601", "reason"))
