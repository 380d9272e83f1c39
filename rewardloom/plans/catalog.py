"""Publication as tables of Spark's catalog, which users query by name and day."""

from __future__ import annotations

from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardloom.operators import rewards as rew, stats as st
from rewardloom.plans.context import KeeperData
from rewardloom.session import fresh_folder

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
#: The column that holds each table's day, and the one whose sum the table is about.
TABLES = {
    "keeper_transactions": ("date", None),
    "rewards_daily": ("date", "daily_keeper_reward"),
    "rewards_total": ("as_of_date", "total_keeper_reward"),
    "keeper_stats": ("as_of_date", None),
}


@contextmanager
def _only_written_partitions(spark: SparkSession):
    """Overwriting replaces the partitions that are written, and leaves the others."""
    before = spark.conf.get(_OVERWRITE_MODE)
    spark.conf.set(_OVERWRITE_MODE, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(_OVERWRITE_MODE, before)


def save_days(df: DataFrame, table: str, day: str, append: bool = False, emptied: DataFrame | None = None) -> None:
    """Save ``df`` in the catalog table ``table``, partitioned by the column ``day``.

    The days that ``df`` has rows for are replaced, or added to with ``append``. ``emptied``
    (one column, ``day``) names days that lose their rows unless ``df`` has some for them.
    A day may go to several files, so a day with most of the rows does not wait for one task.
    """
    spark = df.sparkSession
    rows = df.select(*[c for c in df.columns if c != day], day).hint("rebalance", day)
    if not spark.catalog.tableExists(table):
        rows.write.format("parquet").partitionBy(day).saveAsTable(table)
        return
    with _only_written_partitions(spark):
        rows.write.mode("append" if append else "overwrite").insertInto(table)
    if emptied is not None and not append:
        stale = spark.table(table).select(day).distinct().join(emptied, day, "left_semi").join(
            df.select(day).distinct(), day, "left_anti")
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in rows.schema.fields[:-1])
        for row in stale.collect():  # calendar-sized
            spark.sql(f"INSERT OVERWRITE {table} PARTITION (`{day}` = DATE '{row[0]}') "
                      f"SELECT {nothing} WHERE false")


def run_publication(data: KeeperData, database: str, append: bool = False) -> None:
    """Publish keeper transactions, daily rewards, totals and the current statistics.

    ``database`` must exist. Totals are derived from the rewards as published.
    """
    spark, days = data.spark, data.completed_days
    save_days(data.stored_k, f"{database}.keeper_transactions", "date", append)
    save_days(data.r, f"{database}.rewards_daily", "date", append, emptied=days)
    as_of_days = days.select(F.col("date").alias("as_of_date"))
    rewards = spark.table(f"{database}.rewards_daily").join(days, "date", "left_semi")
    save_days(rew.total_rewards_backfill(rewards, days), f"{database}.rewards_total", "as_of_date", append,
              emptied=as_of_days)
    latest = data.latest_completed_day()
    profile = st.keeper_stats(st.keeper_txn_counts(data.lag, latest, data.cfg), st.keeper_reward_stats(rewards, latest))
    save_days(profile.withColumn("as_of_date", F.lit(latest).cast("date")), f"{database}.keeper_stats", "as_of_date",
              append)


def published_days(spark: SparkSession, database: str) -> DataFrame:
    """Per published table and day: its rows, keepers and summed reward."""
    parts = []
    for name, (day, reward) in TABLES.items():
        total = F.sum(reward) if reward else F.lit(None).cast("double")
        parts.append(spark.table(f"{database}.{name}").groupBy(F.col(day).alias("day")).agg(
            F.count(F.lit(1)).alias("row_count"), F.count_distinct("keeper_address").alias("keepers"),
            total.alias("reward")).select(F.lit(name).alias("table_name"), "day", "row_count", "keepers", "reward"))
    first, *others = parts
    for part in others:
        first = first.unionByName(part)
    return first


def publish_catalog_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publish into a new database under the shared folder, and say what each day holds."""
    database = f"keeper_rewards_{uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{fresh_folder(spark, 'catalog')}'")
    run_publication(KeeperData(spark, root), database)
    return published_days(spark, database)
