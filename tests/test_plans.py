"""What reaches the instruction files: pushed filters, and one scan for all that builds on keeper rows."""

import datetime as dt

from pyspark.sql import functions as F

from rewardloom.functions import columns as C
from rewardloom.operators import instructions as ins
from rewardloom.plans import reward_reports
from rewardloom.plans.context import KeeperData

AFTER = dt.datetime(2026, 3, 13, 12, 0, tzinfo=dt.timezone.utc)
TILL = AFTER + dt.timedelta(hours=6)


def test_window_filter_reaches_the_scan(spark, sf001):
    flat = KeeperData(spark, sf001).flat
    rows = ins.window_filter(flat, AFTER, TILL)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(block.timestamp.iso8601,2026-03-13T12:00:00Z)" in plan.split("PushedFilters: ")[1]
    time = C.parse_iso_second(F.col("block_timestamp_iso8601"))
    expected = flat.withColumn("t", time).where((F.col("t") > F.lit(AFTER)) & (F.col("t") <= F.lit(TILL)))
    assert rows.count() == expected.count() > 0


def test_statistics_do_not_scan_instructions_again(spark, sf001):
    for report in (reward_reports.txn_time_lag, reward_reports.keeper_stats):
        assert not [f for f in report(spark, sf001).inputFiles() if "instructions.parquet" in f]
