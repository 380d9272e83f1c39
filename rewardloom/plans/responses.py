"""Every response row accounted for: landed or set aside with a reason, in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardloom import schemas
from rewardloom.operators import instructions as ins
from rewardloom.plans.context import KeeperData
from rewardloom.session import fresh_folder
from rewardloom.sinks import writers as W

LANDED, QUARANTINED = "landed", "quarantined"


def run_split(data: KeeperData, path: str) -> None:
    """Write all response rows to two tables at ``path``, in one pass over them.

    The tables are two partitions of one snapshot, so a new run replaces both at once: a
    row that a later response supersedes moves from one to the other and is never in both.
    """
    rows = ins.with_landing(data.flat, data.fetches, data.fetch_rows)
    status = F.when(F.col("reason").isNull(), F.lit(LANDED)).otherwise(F.lit(QUARANTINED))
    W.write_snapshot(rows.select(*schemas.FLAT_INSTRUCTION_COLUMNS, "reason", status.alias("status")),
                     path, ("status",))


def read_split(spark: SparkSession, path: str, status: str) -> DataFrame:
    """The landed rows, or the quarantined rows with their ``reason``."""
    rows = W.read_snapshot(spark, path).where(F.col("status") == status).drop("status")
    return rows if status == QUARANTINED else rows.drop("reason")


def response_accounts(instructions: DataFrame, fetches: DataFrame, landed: DataFrame,
                      quarantined: DataFrame) -> DataFrame:
    """Per request, the rows received, landed and quarantined; all 0 for one without rows."""
    counted = fetches.select("fetch_id", *[F.lit(0).alias(n) for n in ("received", LANDED, QUARANTINED)])
    for name, rows in (("received", instructions), (LANDED, landed), (QUARANTINED, quarantined)):
        found = rows.groupBy("fetch_id").agg(F.count(F.lit(1)).alias(name))
        counted = counted.unionByName(found, allowMissingColumns=True)
    return counted.groupBy("fetch_id").agg(
        *[F.coalesce(F.sum(n), F.lit(0)).alias(f"{n}_rows") for n in ("received", LANDED, QUARANTINED)])


def ingest_with_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Split all responses into landed and quarantined rows, and account for every row."""
    out = fresh_folder(spark, "responses")
    data = KeeperData(spark, root)
    run_split(data, out)
    return response_accounts(data.instructions, data.fetches, read_split(spark, out, LANDED),
                             read_split(spark, out, QUARANTINED))


def quarantined_instructions(spark: SparkSession, root: str) -> DataFrame:
    """Write the rows that cannot land, each with the first reason it fails, and read them back."""
    out = fresh_folder(spark, "quarantine")
    data = KeeperData(spark, root)
    W.write_snapshot(ins.quarantine_instructions(data.flat, data.fetches, data.fetch_rows), out)
    return W.read_snapshot(spark, out)
