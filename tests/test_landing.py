"""Request validation, landing and quarantine on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rewardloom import schemas
from rewardloom.operators import fetches as fo, instructions as ins, storage, transactions as txn

UTC = dt.timezone.utc
PROG = "PROGxMAIN"

FETCHES = [
    # fetch_id, after, till, attempt, requested_at, status, errors, run_kind
    (1, "2026-03-13T12:00:00Z", "2026-03-13T12:10:00Z", 1, dt.datetime(2026, 3, 13, 12, 11, tzinfo=UTC), 429, None, "live"),
    (2, "2026-03-13T12:00:00Z", "2026-03-13T12:10:00Z", 2, dt.datetime(2026, 3, 13, 12, 12, tzinfo=UTC), 200, None, "live"),
    (3, "2026-03-13T12:00:00Z", "2026-03-13T12:10:00Z", 1, dt.datetime(2026, 3, 14, 1, 0, tzinfo=UTC), 200, None, "backfill"),
    (4, "2026-03-13T12:10:00Z", "2026-03-13T12:20:00Z", 1, dt.datetime(2026, 3, 13, 12, 21, tzinfo=UTC), 200, "[]", "live"),
    (5, "2026-03-13T12:20:00Z", "2026-03-13T12:30:00Z", 1, dt.datetime(2026, 3, 13, 12, 31, tzinfo=UTC), 200, None, "live"),
    (6, "2026-03-14T00:00:00Z", "2026-03-14T00:10:00Z", 1, dt.datetime(2026, 3, 14, 0, 11, tzinfo=UTC), 200, None, "live"),
]


def _ins(fetch_id, sig, payload, ts, success=True, program=PROG, payer="keeperA", height=1):
    return (fetch_id, (program, None, None), (None, None), (payload,), False,
            (sig, success, 0, payer), (None, None, None), 1, (height, (ts,)))


INSTRUCTIONS = [
    _ins(2, "s1", "HRDyPaaa", "2026-03-13T12:05:00Z"),             # superseded by fetch 3
    _ins(3, "s1", "HRDyPaaa", "2026-03-13T12:05:00Z"),             # lands
    _ins(3, "s1", "HRDyPaaa", "2026-03-13T12:05:00Z"),             # repeated in one response
    _ins(3, "s2", "BNuyRbbb", "2026-03-13T12:10:00Z"),             # on the boundary: lands here
    _ins(3, "s3", "CruFmccc", "2026-03-13T12:00:00Z"),             # start boundary: outside
    _ins(3, "s4", "hrdypddd", "2026-03-13T12:06:00Z"),             # wrong case: lands, not keeper work
    _ins(3, "s5", "HRDyPeee", "2026-03-13T12:07:00Z", success=False),
    _ins(3, "s6", "HRDyPfff", "2026-03-13T12:07:00Z", program="OTHER"),
    _ins(3, "s7", "HRDyPggg", "2026-03-13 12:07:00"),               # malformed time
    _ins(4, "s8", "HRDyPhhh", "2026-03-13T12:15:00Z"),             # rejected response
    _ins(9, "s9", "HRDyPiii", "2026-03-13T12:25:00Z"),             # unknown fetch
    _ins(6, "s10", "SCnnsjjj", "2026-03-14T00:00:00Z"),            # midnight: previous window, outside
    _ins(3, "s11", None, "2026-03-13T12:08:00Z"),
]


@pytest.fixture(scope="module")
def frames(spark):
    f = spark.createDataFrame(FETCHES, schemas.FETCHES)
    i = spark.createDataFrame(INSTRUCTIONS, schemas.INSTRUCTIONS)
    return f, ins.flatten_instructions(i)


def test_validation_reasons_and_ranks(frames):
    f, _ = frames
    got = {r.fetch_id: (r.good, r.reason, r.good_rank) for r in fo.validate_fetches(f).collect()}
    assert got == {1: (False, "http_429", None), 2: (True, "ok", 1), 3: (True, "ok", 2),
                   4: (False, "errors", None), 5: (True, "ok", 1), 6: (True, "ok", 1)}


def test_landing_and_quarantine_partition_the_input(frames):
    f, flat = frames
    reasons = sorted((r.transaction_signature, r.reason) for r in ins.quarantine_instructions(flat, f).collect())
    assert reasons == sorted([("s1", "superseded"), ("s3", "outside_window"), ("s7", "bad_time"),
                              ("s8", "bad_fetch"), ("s9", "unknown_fetch"), ("s10", "outside_window")])
    landed = ins.land(flat, f)
    assert landed.count() + len(reasons) == len(INSTRUCTIONS)
    k = txn.keeper_transactions(landed, PROG)
    assert sorted((r.transaction_id, r.instruction_type, r.window_id) for r in k.collect()) == [
        ("s1", "ConsumeEvents", "20260313T120000"), ("s2", "CachePrices", "20260313T120000")]
    repeats = txn.keeper_transactions(landed, PROG, dedup=False)
    assert repeats.count() == 3 and repeats.distinct().count() == 2


def test_default_program_is_the_most_common(spark, frames):
    i = spark.createDataFrame(INSTRUCTIONS, schemas.INSTRUCTIONS)
    assert ins.main_program_id(i) == PROG


def test_gaps_manifest_and_completed_days(spark, frames):
    f, flat = frames
    gaps = sorted((r.window_start, r.failed_attempts, r.last_reason) for r in fo.ingest_gaps(f).collect())
    # 12:10 window: rejected; 12:30 .. 00:00 never requested.
    assert gaps[0] == (dt.datetime(2026, 3, 13, 12, 10), 1, "errors")
    assert len(gaps) == 1 + (24 * 6 - 12 * 6 - 3)
    k = txn.keeper_transactions(ins.land(flat, f), PROG)
    man = {r.window_id: (r.good_fetches, r.row_count) for r in storage.window_manifest(f, k).collect()}
    assert man["20260313T120000"] == (2, 2)
    assert man["20260313T121000"] == (0, None)
    assert man["20260313T122000"] == (1, 0)
    assert sum(v[1] or 0 for v in man.values()) == k.count()
    assert [r.date for r in fo.completed_days(f).collect()] == [dt.date(2026, 3, 13)]


def test_bucket_listing(spark):
    names = [("raw/", 0), ("raw/2026-03-05/", 0), ("raw/_SUCCESS", 0),
             ("raw/2026-03-05/2026-03-05T00:00:00Z-2026-03-05T00:10:00Z.parquet", 10),
             ("raw/2026-03-05/2026-03-05T00:10:00Z-2026-03-05T00:20:00Z.parquet (1)", 10),
             ("raw/2026-03-05/2026-03-05T00:10:00Z-2026-03-05T00:20:00Z.parquet.tmp", 10),
             ("raw/2026-03-04/2026-03-05T00:20:00Z-2026-03-05T00:30:00Z.parquet", 10),
             ("daily/2026-03-05/2026-03-05-daily-aggregation.parquet", 99)]
    objs = spark.createDataFrame(
        [(n, s, dt.datetime(2026, 3, 6, tzinfo=UTC), i, None) for i, (n, s) in enumerate(names)],
        schemas.RAW_OBJECTS)
    wins = {r.name: r.consistent for r in storage.raw_object_windows(objs).collect()}
    assert wins == {names[3][0]: True, names[6][0]: False}
    listing = {str(r.folder_day): (r.objects, r.window_files) for r in storage.raw_day_listing(objs).collect()}
    assert listing == {"2026-03-05": (3, 1), "2026-03-04": (1, 1)}
    cur = storage.resume_cursor(objs).first()
    assert cur.cursor == dt.datetime(2026, 3, 5, 0, 30) and cur.last_object == names[6][0]
    empty = objs.where(F.col("name") == "raw/")
    with pytest.raises(Exception, match="explicit start"):
        storage.resume_cursor(empty).collect()
    assert storage.resume_cursor(empty, dt.datetime(2026, 3, 1, tzinfo=UTC)).first().last_object is None
