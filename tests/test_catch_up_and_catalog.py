"""Ingest that resumes by itself, and tables published to the catalog, on made-up responses."""

import datetime as dt
from uuid import uuid4

import pytest

from rewardloom import schemas
from rewardloom.plans import catalog, catch_up, responses
from rewardloom.plans.context import KeeperData
from rewardloom.session import fresh_folder
from rewardloom.sinks import writers as W

START = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)


def minutes(n):
    return START + dt.timedelta(minutes=n)


def iso(t):
    return t.strftime("%Y-%m-%dT%H:%M:%SZ")


def landing(spark, answers):
    """A root whose log has one answer per (first minute of the window, status, block minutes)."""
    root = fresh_folder(spark, "test-landing")
    log, rows = [], []
    for i, (after, status, blocks) in enumerate(answers):
        log.append((i, iso(minutes(after)), iso(minutes(after + 10)), 1, minutes(after + 11), status, None, "live"))
        rows += [(i, ("P", None, None), (None, None), ("HRDyPxyz",), False, (f"t{b}", True, 1, "k"),
                  (None, None, None), 1, (b, (iso(minutes(b)),))) for b in blocks]
    spark.createDataFrame(log, schemas.FETCHES).write.parquet(f"{root}/fetches.parquet")
    spark.createDataFrame(rows, schemas.INSTRUCTIONS).write.parquet(f"{root}/instructions.parquet")
    return KeeperData(spark, root, program_id="P")


def transactions(df):
    return sorted(r.transaction_id for r in df.collect())


def test_catching_up_stops_at_a_hole_and_goes_on_from_there(spark):
    store = fresh_folder(spark, "test-store")
    table, manifest = f"{store}/i", f"{store}/m"
    answers = [(0, 200, [3, 10]), (10, 200, []), (20, 502, []), (30, 200, [35]), (40, 200, [44])]
    data = landing(spark, answers)
    with pytest.raises(ValueError, match="explicit start"):
        catch_up.run_catch_up(data, table, manifest, now=minutes(50))
    first = catch_up.run_catch_up(data, table, manifest, now=minutes(45), start=START)
    assert transactions(first) == ["t10", "t3"]
    assert catch_up.store_cursor(spark, manifest) == minutes(20)
    assert catch_up.run_catch_up(data, table, manifest, now=minutes(45)).count() == 0

    mended = landing(spark, answers + [(20, 200, [21, 30])])
    assert transactions(catch_up.run_catch_up(mended, table, manifest, now=minutes(45))) == ["t21", "t30", "t35"]
    assert catch_up.store_cursor(spark, manifest) == minutes(40)
    assert transactions(catch_up.run_next_window(mended, table, manifest, now=minutes(50))) == ["t44"]
    with pytest.raises(ValueError, match="not closed"):
        catch_up.run_next_window(mended, table, manifest, now=minutes(55))
    counts = {r.window_id[9:13]: r.row_count for r in W.current_manifest(spark, manifest).collect()}
    assert counts == {"0000": 2, "0010": 0, "0020": 2, "0030": 1, "0040": 1}


def test_a_superseded_response_moves_to_quarantine(spark):
    out = fresh_folder(spark, "test-split")
    responses.run_split(landing(spark, [(0, 200, [3, 15])]), out)
    assert responses.read_split(spark, out, responses.LANDED).count() == 1
    again = landing(spark, [(0, 200, [3, 15]), (0, 200, [3, 4])])
    for _ in range(2):
        responses.run_split(again, out)
        assert transactions(responses.read_split(spark, out, responses.LANDED).withColumnRenamed(
            "transaction_signature", "transaction_id")) == ["t3", "t4"]
        assert {r.reason for r in responses.read_split(spark, out, responses.QUARANTINED).collect()} == {"superseded"}


def test_published_days_are_replaced_added_to_or_emptied(spark):
    database = f"test_{uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{fresh_folder(spark, 'test-catalog')}'")
    table = f"{database}.daily"
    rows = lambda *pairs: spark.createDataFrame(
        [(dt.date(2026, 3, d), v) for d, v in pairs], "date date, value int")
    found = lambda: sorted((r.date.day, r.value) for r in spark.table(table).collect())
    catalog.save_days(rows((1, 10), (2, 20)), table, "date")
    catalog.save_days(rows((2, 21), (3, 30)), table, "date")
    assert found() == [(1, 10), (2, 21), (3, 30)]
    catalog.save_days(rows((3, 31)), table, "date", append=True)
    assert found() == [(1, 10), (2, 21), (3, 30), (3, 31)]
    catalog.save_days(rows((3, 32)), table, "date", emptied=rows((1, 0), (3, 0)).select("date"))
    assert found() == [(2, 21), (3, 32)]


def test_publishing_again_changes_nothing(spark, sf001):
    database = f"test_{uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{fresh_folder(spark, 'test-catalog')}'")
    data = KeeperData(spark, sf001)
    catalog.run_publication(data, database)
    once = sorted(map(str, catalog.published_days(spark, database).collect()))
    catalog.run_publication(data, database)
    assert sorted(map(str, catalog.published_days(spark, database).collect())) == once
