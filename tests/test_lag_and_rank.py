"""The stitched, partitioned lag and the distributed ranking against brute force."""

import datetime as dt
import random

from pyspark.sql import functions as F

from rewardloom.functions import columns as C
from rewardloom.operators import attribution, stats as st

TYPES = ["ConsumeEvents", "CachePrices", "UpdateFunding"]


def _k_rows(seed: int, n: int):
    rng = random.Random(seed)
    start = dt.datetime(2026, 3, 1, 23, 0, 0)
    rows = []
    for i in range(n):
        # Clustered times: many ties within a second, some long gaps across windows and midnight.
        t = start + dt.timedelta(seconds=rng.choice([0, 1, 1, 2, 600, 601, 3599, 3600, 7200]) * rng.randint(0, 3)
                                 + rng.randint(0, 2))
        rows.append((rng.randint(1, 5) + int(t.timestamp()) // 10, t.strftime("%Y-%m-%dT%H:%M:%SZ"),
                     f"k{rng.randint(0, 4)}", rng.choice(TYPES), f"tx{rng.randint(0, n * 2):06d}"))
    return list({r[4] + r[3]: r for r in rows}.values())


def _brute_force(rows):
    out = {}
    for itype in TYPES:
        seq = sorted((r for r in rows if r[3] == itype),
                     key=lambda r: (r[1], r[0], r[4]))
        prev = None
        for r in seq:
            t = dt.datetime.strptime(r[1], "%Y-%m-%dT%H:%M:%SZ")
            out[(r[4], itype)] = None if prev is None else int((t - prev).total_seconds())
            prev = t
    return out


def test_partitioned_lag_equals_global_lag(spark):
    rows = _k_rows(7, 400)
    k = (spark.createDataFrame(rows, "block_height bigint, block_timestamp_iso8601 string, "
                                     "keeper_address string, instruction_type string, transaction_id string")
         .withColumn("window_id", C.window_id(C.window_start(C.parse_iso_second(F.col("block_timestamp_iso8601"))))))
    got = {(r.transaction_id, r.instruction_type): r.seconds_since_last_txn
           for r in attribution.txn_time_lag(k).collect()}
    assert got == _brute_force(rows)
    assert min(v for v in got.values() if v is not None) >= 0


def test_zero_gap_rows_name_the_first_row_of_the_second(spark):
    rows = [(5, "2026-03-01T10:00:00Z", "a", "CachePrices", "tx3"),
            (4, "2026-03-01T10:00:00Z", "b", "CachePrices", "tx9"),
            (4, "2026-03-01T10:00:00Z", "c", "CachePrices", "tx5"),
            (1, "2026-03-01T09:59:00Z", "a", "CachePrices", "tx1")]
    k = (spark.createDataFrame(rows, "block_height bigint, block_timestamp_iso8601 string, "
                                     "keeper_address string, instruction_type string, transaction_id string")
         .withColumn("window_id", C.window_id(C.window_start(C.parse_iso_second(F.col("block_timestamp_iso8601"))))))
    got = sorted((r.transaction_id, r.winner_transaction_id) for r in attribution.zero_gap_rows(k).collect())
    assert got == [("tx3", "tx5"), ("tx9", "tx5")]


def test_ordinal_rank_matches_sorted_positions(spark):
    rng = random.Random(3)
    rows = [(f"w{i:04d}", rng.choice([None, 1.5, 2.0, 3.25, float(rng.randint(0, 50))])) for i in range(300)]
    df = spark.createDataFrame(rows, "keeper_address string, v double").repartition(7)
    ranked = st.ordinal_rank(df, [F.desc_nulls_last("v"), F.asc("keeper_address")], "r")
    got = {r.keeper_address: r.r for r in ranked.collect()}
    expected_order = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(expected_order)}


def test_ranks_have_no_gaps_or_repeats_over_many_partitions(spark):
    from rewardloom.operators.stats import ordinal_rank

    rows = spark.range(0, 1_200_000, 1, 16).selectExpr("pmod(xxhash64(id), 1000) AS points", "id")
    ranked = ordinal_rank(rows, [F.desc("points"), F.asc("id")], "rank")
    found = ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(found) == (1_200_000, 1, 1_200_000)
