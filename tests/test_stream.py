"""Live ingest over a small request log: rows land once across batches, late
responses merge, and a restart from the checkpoint changes nothing."""

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from compare import spark_rows
from rewardloom import schemas
from rewardloom.operators import instructions as ins
from rewardloom.session import fresh_folder
from rewardloom.streaming import ingest as live
from test_landing import FETCHES, INSTRUCTIONS, PROG

UTC = dt.timezone.utc
START = dt.datetime(2026, 3, 13, tzinfo=UTC)


def _stage(spark):
    log = fresh_folder(spark, "test-log")
    f = spark.createDataFrame(FETCHES, schemas.FETCHES)
    # Three arrivals in request order; the backfill response of the first window comes last.
    for i, ids in enumerate([(1, 2), (4, 5, 6), (3,)]):
        f.where(F.col("fetch_id").isin(*ids)).coalesce(1).write.parquet(f"{log}/arrival={i}")
    return f"{log}/arrival=*/*.parquet"


def test_stream_lands_each_row_once_and_survives_restart(spark):
    pattern = _stage(spark)
    responses = ins.flatten_instructions(spark.createDataFrame(INSTRUCTIONS, schemas.INSTRUCTIONS))
    out = fresh_folder(spark, "test-live")
    with pytest.raises(ValueError, match="explicit start"):
        live.start_ingest_stream(spark, pattern, lambda: responses, out, PROG)
    q = live.start_ingest_stream(spark, pattern, lambda: responses, out, PROG, start=START)
    q.awaitTermination()
    first = spark_rows(live.landed_rows(spark, out))
    # s1 came in fetch 2 and again in fetch 3: kept once. s2 is on the end boundary.
    assert [(r[4], r[3]) for r in first] == [("s1", "ConsumeEvents"), ("s2", "CachePrices")]
    manifest = {r.window_id: (r.good_fetches, r.row_count) for r in live.live_manifest(spark, out).collect()}
    assert manifest == {"20260313T120000": (2, 2), "20260313T122000": (1, 0), "20260314T000000": (1, 0)}
    counters = live.live_counters(spark, out).collect()
    assert [(r.keeper_address, r.total_transactions_confirmed) for r in counters] == [("keeperA", 2)]
    # Restarting from the checkpoint with no new input changes nothing.
    q = live.start_ingest_stream(spark, pattern, lambda: responses, out, PROG)
    q.awaitTermination()
    assert spark_rows(live.landed_rows(spark, out)) == first
    # So does reading the whole log again after the checkpoint was lost.
    counted = spark_rows(live.live_counters(spark, out))
    layout = live.IngestLayout(out)
    os.rename(layout.checkpoint.removeprefix("file:"), layout.checkpoint.removeprefix("file:") + "-lost")
    live.start_ingest_stream(spark, pattern, lambda: responses, out, PROG).awaitTermination()
    assert spark_rows(live.landed_rows(spark, out)) == first
    assert spark_rows(live.live_counters(spark, out)) == counted


def test_windows_before_the_start_are_left_out(spark):
    out = fresh_folder(spark, "test-live")
    responses = ins.flatten_instructions(spark.createDataFrame(INSTRUCTIONS, schemas.INSTRUCTIONS))
    for _ in range(2):
        live.start_ingest_stream(spark, _stage(spark), lambda: responses, out, PROG,
                                 start=dt.datetime(2026, 3, 13, 12, 20, tzinfo=UTC)).awaitTermination()
    assert sorted(r.window_id for r in live.live_manifest(spark, out).collect()) == ["20260313T122000", "20260314T000000"]


def test_an_interrupted_batch_is_applied_once(spark, monkeypatch):
    """The first batch dies after its rows are written and before its manifest entries are."""
    out, log = fresh_folder(spark, "test-live"), _stage(spark)
    responses = ins.flatten_instructions(spark.createDataFrame(INSTRUCTIONS, schemas.INSTRUCTIONS))

    def die(*_):
        raise OSError("lost")

    with monkeypatch.context() as broken:
        broken.setattr(live.IngestBatch, "_append_manifest", die)
        with pytest.raises(StreamingQueryException):
            live.start_ingest_stream(spark, log, lambda: responses, out, PROG, start=START).awaitTermination()
    live.start_ingest_stream(spark, log, lambda: responses, out, PROG).awaitTermination()
    whole = fresh_folder(spark, "test-live")
    live.start_ingest_stream(spark, log, lambda: responses, whole, PROG, start=START).awaitTermination()
    for read in (live.landed_rows, live.live_manifest, live.live_counters):
        assert spark_rows(read(spark, out)) == spark_rows(read(spark, whole))


def test_responses_stored_after_the_start_are_found(spark):
    """The first batch sees the store without fetch 4's rows; they are stored before the second."""
    log, store, out = _stage(spark), fresh_folder(spark, "test-store"), fresh_folder(spark, "test-live")
    rows = ins.flatten_instructions(spark.createDataFrame(INSTRUCTIONS, schemas.INSTRUCTIONS))
    late = {r[0] for r in rows.select("fetch_id").distinct().collect()} - {1, 2}
    rows.where(~F.col("fetch_id").isin(*late)).write.parquet(store)
    opened = []

    def responses():
        if len(opened) == 1:
            rows.where(F.col("fetch_id").isin(*late)).write.mode("append").parquet(store)
        opened.append(True)
        return spark.read.schema(rows.schema).parquet(store)

    live.start_ingest_stream(spark, log, responses, out, PROG, start=START).awaitTermination()
    whole = fresh_folder(spark, "test-live")
    live.start_ingest_stream(spark, log, lambda: rows, whole, PROG, start=START).awaitTermination()
    assert len(opened) > 1 and spark_rows(live.landed_rows(spark, out)) == spark_rows(live.landed_rows(spark, whole))


def test_type_counters_skip_transactions_counted_before(spark):
    columns = "keeper_address string, transaction_id string, instruction_type string"
    before = spark.createDataFrame([("k", "t1", "CachePrices")], columns)
    again = spark.createDataFrame([("k", "t1", "CachePrices"), ("k", "t1", "ConsumeEvents")], columns)
    row = live.counter_increments(again, before).first()
    assert (row.total_transactions_confirmed, row.CachePrices_txns, row.ConsumeEvents_txns) == (0, 0, 1)


def test_merged_windows_are_written_as_one_file_each(spark):
    rows = spark.range(4000, numPartitions=4).select(
        F.col("id").alias("block_height"), (F.col("id") % 5).cast("string").alias("window_id"))
    merged = live.merge_windows(rows.where("id < 1000"), rows.union(rows))
    assert merged.groupBy("is_new").count().orderBy("is_new").collect() == [(False, 1000), (True, 3000)]
    assert merged.select("window_id", F.spark_partition_id().alias("task")).distinct().count() == 5


def _arrivals(spark, batches):
    from rewardloom.streaming.watermark import ARRIVALS_SCHEMA

    folder = fresh_folder(spark, "test-arrivals")
    for batch_id, rows in enumerate(batches):
        data = [(1, ts, "k", "CachePrices", tx, dt.date(2026, 3, 13), "w", dt.date(2026, 3, 13),
                 dt.datetime(2026, 3, 13, 23, tzinfo=UTC), batch_id) for ts, tx in rows]
        (spark.createDataFrame(data, ARRIVALS_SCHEMA).drop("batch_id").coalesce(1)
         .write.parquet(f"{folder}/batch_id={batch_id}"))
    return folder


BATCHES = [
    [("2026-03-13T10:00:00Z", "a"), ("2026-03-13T10:00:00Z", "a")],
    [("2026-03-13T14:00:00Z", "b"), ("2026-03-13T10:00:00Z", "a")],
    [("2026-03-13T11:00:00Z", "c"), ("2026-03-13T13:30:00Z", "d"), ("2026-03-13T14:00:00Z", "b")],
    [("2026-03-13T09:00:00Z", "e"), ("2026-03-13T13:00:00Z", "f")],
]


def test_dedup_within_watermark_keeps_rows_once_and_drops_too_late_ones(spark):
    from rewardloom.streaming import watermark

    folder = _arrivals(spark, BATCHES)
    out = fresh_folder(spark, "test-dedup")
    q = watermark.start_dedup_within_watermark(spark, folder, f"{out}/rows", f"{out}/ckpt", delay="2 hours")
    q.awaitTermination()
    got = sorted(r.transaction_id for r in spark.read.parquet(f"{out}/rows").collect())
    # Spark decides lateness by the watermark of the previous batch: c (11:00) is
    # checked against 08:00 and kept; e (09:00) is checked against 12:00 and dropped.
    assert got == ["a", "b", "c", "d", "f"]


def test_late_rows_are_routed_not_dropped(spark):
    from rewardloom.streaming import watermark

    folder = _arrivals(spark, BATCHES)
    out = fresh_folder(spark, "test-route")
    q = watermark.start_late_row_routing(spark, folder, out, f"{out}/ckpt", delay_seconds=7200)
    q.awaitTermination()
    routed = sorted((r.transaction_id, r.route) for r in watermark.routed_rows(spark, out).collect())
    # Watermarks: none for batch 0, 08:00 for batch 1, 12:00 for batches 2 and 3.
    assert routed == sorted([("a", "on_time"), ("a", "on_time"), ("b", "on_time"), ("a", "on_time"),
                             ("c", "late"), ("d", "on_time"), ("b", "on_time"), ("e", "late"),
                             ("f", "on_time")])


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_watermarks_do_not_depend_on_the_files_of_a_batch(spark, files_per_batch):
    """Each ingest batch comes as one file per row, the newest block time first."""
    from rewardloom.streaming import watermark

    folder = fresh_folder(spark, "test-arrivals")
    for batch_id, rows in enumerate(BATCHES):
        for row in sorted(rows, reverse=True):
            one = spark.read.parquet(_arrivals(spark, [[row]])).drop("batch_id")
            one.coalesce(1).write.mode("append").parquet(f"{folder}/batch_id={batch_id}")
    out = fresh_folder(spark, "test-split")
    watermark.start_dedup_within_watermark(
        spark, folder, f"{out}/rows", f"{out}/ckpt", files_per_batch=files_per_batch).awaitTermination()
    assert sorted(r.transaction_id for r in watermark.recent_rows(spark, f"{out}/rows").collect()) == list("abcdf")
    watermark.start_late_row_routing(
        spark, folder, out, f"{out}/ckpt-routing", files_per_batch=files_per_batch).awaitTermination()
    routed = watermark.routed_rows(spark, out).collect()
    assert len(routed) == 9 and sorted(r.transaction_id for r in routed if r.route == "late") == ["c", "e"]
