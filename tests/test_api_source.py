"""The windowed API source with a file-backed transport of recorded responses
(made up for the test): empty windows, error responses and recovery on retry."""

import datetime as dt
import json

import pytest

from rewardloom import schemas
from rewardloom.plans import jobs
from rewardloom.plans.context import KeeperData
from rewardloom.session import fresh_folder
from rewardloom.sinks import writers as W

UTC = dt.timezone.utc
PROG = "PROGxMAIN"


def _record(sig, prefix, ts, payer="keeperA"):
    return {"program": {"id": PROG}, "action": {}, "data": {"base58": prefix + "xyz"}, "external": False,
            "transaction": {"signature": sig, "success": True, "transactionIndex": 1, "feePayer": payer},
            "log": {}, "accountsCount": 3, "block": {"height": 7, "timestamp": {"iso8601": ts}}}


def _ok(*records):
    return {"status": 200, "body": {"data": {"solana": {"instructions": list(records)}}}}


@pytest.fixture()
def recorded(tmp_path):
    lines = [
        {"after": "2026-03-13T12:00:00Z", "responses": [
            {"status": 429, "body": None},
            {"status": 200, "body": {"errors": [{"message": "Query timeout exceeded"}]}},
            _ok(_record("s1", "HRDyP", "2026-03-13T12:05:00Z"), _record("s1", "HRDyP", "2026-03-13T12:05:00Z"),
                _record("s2", "5QCjN", "2026-03-13T12:06:00Z"))]},
        {"after": "2026-03-13T12:10:00Z", "responses": [_ok()]},
        {"after": "2026-03-13T12:20:00Z", "responses": [
            _ok(_record("s3", "BNuyR", "2026-03-13T12:30:00Z", payer="keeperB"))]},
    ]
    path = tmp_path / "responses.jsonl"
    path.write_text("\n".join(json.dumps(x) for x in lines))
    return str(path)


def _options(path, **extra):
    return {"transport": "rewardloom.sources.keeper_api:file_transport", "responses_path": path,
            "backoff_seconds": "0", "windows_per_partition": "2", **extra}


def test_api_ingest_lands_rows_and_manifest(spark, recorded, sf001):
    data = KeeperData(spark, sf001, program_id=PROG)
    out = fresh_folder(spark, "test-api")
    start = dt.datetime(2026, 3, 13, 12, 0, tzinfo=UTC)
    end = dt.datetime(2026, 3, 13, 12, 30, tzinfo=UTC)
    got = jobs.run_api_ingest(data, start, end, f"{out}/responses", f"{out}/i", f"{out}/m",
                              **_options(recorded))
    assert sorted((r.transaction_id, r.instruction_type, r.window_id) for r in got.collect()) == [
        ("s1", "ConsumeEvents", "20260313T120000"), ("s3", "CachePrices", "20260313T122000")]
    manifest = {r.window_id: r.row_count for r in W.current_manifest(spark, f"{out}/m").collect()}
    assert manifest == {"20260313T120000": 1, "20260313T121000": 0, "20260313T122000": 1}


def test_consecutive_runs_keep_each_others_responses_and_log_them(spark, recorded, sf001):
    data, out = KeeperData(spark, sf001, program_id=PROG), fresh_folder(spark, "test-api")
    start, width = dt.datetime(2026, 3, 13, 12, 0, tzinfo=UTC), dt.timedelta(minutes=10)
    for i in range(3):
        jobs.run_api_ingest(data, start + i * width, start + (i + 1) * width, f"{out}/responses", f"{out}/i",
                            f"{out}/m", f"{out}/log", **_options(recorded))
    assert spark.read.parquet(f"{out}/responses").select("window_id").distinct().count() == 3
    logged = spark.read.schema(schemas.FETCHES).parquet(f"{out}/log").orderBy("window_after").collect()
    assert sorted((r.window_after, r.attempt, r.http_status, r.errors is None) for r in logged) == [
        ("2026-03-13T12:00:00Z", 1, 429, True), ("2026-03-13T12:00:00Z", 2, 200, False),
        ("2026-03-13T12:00:00Z", 3, 200, True), ("2026-03-13T12:10:00Z", 1, 200, True),
        ("2026-03-13T12:20:00Z", 1, 200, True)]


def test_windows_fetched_again_keep_both_responses(spark, recorded, sf001):
    data, out = KeeperData(spark, sf001, program_id=PROG), fresh_folder(spark, "test-api")
    start = dt.datetime(2026, 3, 13, 12, 20, tzinfo=UTC)
    for _ in range(2):
        got = jobs.run_api_ingest(data, start, start + dt.timedelta(minutes=10), f"{out}/responses", f"{out}/i",
                                  f"{out}/m", f"{out}/log", **_options(recorded))
    assert [r.transaction_id for r in got.collect()] == ["s3"]
    stored = jobs.read_responses(spark, f"{out}/responses")
    assert stored.select("fetch_id").distinct().count() == stored.count() == 2
    outcomes = jobs.request_outcomes(spark.read.parquet(f"{out}/log"), stored).collect()
    assert [(r.request_no, r.good, r.response_rows) for r in outcomes] == [(1, True, 1)] * 2


def test_windows_without_a_good_answer_can_be_reported(spark, recorded, sf001):
    out = fresh_folder(spark, "test-api")
    start = dt.datetime(2026, 3, 13, 12, tzinfo=UTC)
    jobs.run_api_requests(spark, PROG, start, start + dt.timedelta(minutes=20), f"{out}/responses", f"{out}/log",
                          **_options(recorded, max_tries="2", failed_windows="report"))
    outcomes = jobs.request_outcomes(spark.read.parquet(f"{out}/log"), jobs.read_responses(spark, f"{out}/responses"))
    assert sorted((r.window_after.minute, r.request_no, r.good, r.response_rows) for r in outcomes.collect()) == [
        (0, 1, False, None), (0, 2, False, None), (10, 1, True, 0)]
