"""Publishing behaviour: reruns replace, snapshots are replaced whole, and the
manifest hides windows whose latest response became empty."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import data_dir, spark_rows
from rewardloom.plans import jobs, reward_reports as RR
from rewardloom.plans.context import KeeperData
from rewardloom.session import fresh_folder
from rewardloom.sinks import writers as W


def test_daily_job_rerun_leaves_one_copy(spark):
    root = data_dir("sf0.01")
    data = KeeperData(spark, root)
    out = fresh_folder(spark, "test-rerun")
    day = dt.date(2026, 3, 13)
    first = jobs.run_daily_rewards_job(data, f"{out}/t", f"{out}/d", day)
    before = spark_rows(first)
    jobs.run_daily_rewards_job(data, f"{out}/t", f"{out}/d", day)
    after = spark_rows(spark.read.parquet(f"{out}/t").where(F.col("date") == day)
                       .select(*first.columns))
    assert before == after == spark_rows(RR.daily_rewards(spark, root, day))
    dated = spark.read.parquet(f"{out}/d")
    assert dated.count() == len(before) and dated.select("month").distinct().first()[0] == "2026-03"


def test_days_that_became_empty_lose_their_rows(spark):
    out = fresh_folder(spark, "test-empty-day")
    days = spark.sql("SELECT explode(array(DATE '2026-03-12', DATE '2026-03-13')) AS date")
    rows = days.selectExpr("'k' AS keeper", "date_format(date, 'yyyy-MM') AS month", "date")
    W.write_days(rows, out, ["month", "date"], days)
    W.write_days(rows.where("date < '2026-03-13'"), out, ["month", "date"], days.where("date > '2026-03-12'"))
    assert [str(r.date) for r in spark.read.parquet(out).collect()] == ["2026-03-12"]


def test_snapshot_is_replaced_whole(spark):
    out = fresh_folder(spark, "test-snapshot")
    W.write_snapshot(spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double"), out)
    W.write_snapshot(spark.createDataFrame([("c", 3.0)], "k string, v double"), out)
    assert [tuple(r) for r in W.read_snapshot(spark, out).collect()] == [("c", 3.0)]


def test_manifest_hides_windows_that_became_empty(spark):
    out = fresh_folder(spark, "test-manifest")
    rows = spark.createDataFrame([("w1", 1), ("w2", 2)], "window_id string, x int")
    W.write_partitions(rows, f"{out}/t", ["window_id"])
    W.append_manifest(spark.createDataFrame([("w1", 1), ("w2", 1)], "window_id string, row_count bigint"),
                      f"{out}/m")
    # w2 is fetched again and is now empty: no partition is written for it.
    W.append_manifest(spark.createDataFrame([("w2", 0)], "window_id string, row_count bigint"), f"{out}/m")
    assert [r.window_id for r in W.read_ingest_table(spark, f"{out}/t", f"{out}/m").collect()] == ["w1"]


def test_backfill_is_idempotent_and_matches_keeper_transactions(spark):
    root = data_dir("sf0.01")
    data = KeeperData(spark, root)
    out = fresh_folder(spark, "test-backfill")
    start = dt.datetime(2026, 3, 12, tzinfo=dt.timezone.utc)
    end = dt.datetime(2026, 3, 13, tzinfo=dt.timezone.utc)
    once = spark_rows(jobs.run_ingest_backfill(data, start, end, f"{out}/i", f"{out}/m"))
    twice = spark_rows(jobs.run_ingest_backfill(data, start, end, f"{out}/i", f"{out}/m"))
    expected = spark_rows(data.k.where((F.col("window_id") >= "20260312T000000")
                                       & (F.col("window_id") < "20260313T000000")))
    assert once == twice == expected
    manifest = W.current_manifest(spark, f"{out}/m")
    assert manifest.count() == 144
    assert manifest.agg(F.sum("row_count")).first()[0] == len(expected)


def test_window_run_fails_without_a_good_response(spark):
    root = data_dir("sf0.01")
    data = KeeperData(spark, root)
    out = fresh_folder(spark, "test-window")
    with pytest.raises(RuntimeError, match="no good response"):
        jobs.run_ingest_window(data, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc),
                               f"{out}/i", f"{out}/m", now=dt.datetime(2031, 1, 1, tzinfo=dt.timezone.utc))
    with pytest.raises(ValueError, match="not closed"):
        jobs.run_ingest_window(data, dt.datetime(2026, 3, 13, 12, tzinfo=dt.timezone.utc), f"{out}/i",
                               f"{out}/m", now=dt.datetime(2026, 3, 13, 12, 5, tzinfo=dt.timezone.utc))


def test_totals_backfill_never_decreases(spark):
    rows = jobs.total_rewards_backfill(spark, data_dir("sf0.001")).collect()
    by_keeper = {}
    for r in sorted(rows, key=lambda r: r.as_of_date):
        prev = by_keeper.get(r.keeper_address)
        assert prev is None or r.total_keeper_reward >= prev - 1e-9
        by_keeper[r.keeper_address] = r.total_keeper_reward


def test_daily_rewards_from_ingest_table_equal_full_history_lag(spark):
    root = data_dir("sf0.01")
    data = KeeperData(spark, root)
    out = fresh_folder(spark, "test-daily-ingest")
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(2026, 3, 29, tzinfo=dt.timezone.utc)
    jobs.run_ingest_backfill(data, start, end, f"{out}/i", f"{out}/m")
    for day in (dt.date(2026, 3, 13), dt.date(2026, 3, 18), dt.date(2026, 3, 1)):
        got = jobs.run_daily_rewards_from_ingest(spark, f"{out}/i", data.rates, f"{out}/r", f"{out}/d", day,
                                                 manifest=f"{out}/m")
        assert spark_rows(got) == spark_rows(RR.daily_rewards(spark, root, day)), day
