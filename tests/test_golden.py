"""A hand-computed case: ties, multi-type transactions, midnight gaps and a day
without a rate."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rewardloom.operators import attribution, rewards as rew, stats as st

# time, keeper, type, transaction, expected gap
ROWS = [
    ("2022-05-04T00:00:10Z", "A", "ConsumeEvents", "t1", None),
    ("2022-05-04T00:00:40Z", "B", "ConsumeEvents", "t2", 30),
    ("2022-05-04T00:00:50Z", "A", "ConsumeEvents", "t3", 10),
    ("2022-05-04T00:00:20Z", "A", "CachePrices", "t4", None),
    ("2022-05-04T00:00:20Z", "A", "CacheRootBanks", "t4", None),
    ("2022-05-04T00:01:20Z", "B", "CachePrices", "t5", 60),
    ("2022-05-04T00:00:40Z", "A", "CacheRootBanks", "t6", 20),
    ("2022-05-04T00:01:20Z", "C", "CachePrices", "t7", 0),
    ("2022-05-05T00:00:50Z", "B", "ConsumeEvents", "t8", 86400),
    ("2022-05-06T00:00:00Z", "D", "UpdateFunding", "t9", None),
]

RATES = [("2022-05-04", 100.0, 400.0), ("2022-05-05", 200.0, 800.0)]


@pytest.fixture(scope="module")
def k(spark):
    rows = []
    for ts, keeper, itype, tx, _ in ROWS:
        t = dt.datetime.strptime(ts, "%Y-%m-%dT%H:%M:%SZ")
        height = int((t - dt.datetime(2022, 5, 4)).total_seconds())
        window = dt.datetime.fromtimestamp(((int(t.replace(tzinfo=dt.timezone.utc).timestamp()) - 1) // 600) * 600,
                                           dt.timezone.utc)
        rows.append((height, ts, keeper, itype, tx, t.date(), window.strftime("%Y%m%dT%H%M%S")))
    return spark.createDataFrame(rows, "block_height bigint, block_timestamp_iso8601 string, "
                                       "keeper_address string, instruction_type string, "
                                       "transaction_id string, date date, window_id string")


@pytest.fixture(scope="module")
def lag(k):
    return attribution.txn_time_lag(k)


@pytest.fixture(scope="module")
def rates(spark):
    return spark.createDataFrame(RATES, "date string, consume_events_reward double, other_events_reward double")


@pytest.fixture(scope="module")
def rewards(spark, lag, rates):
    days = spark.createDataFrame([(dt.date(2022, 5, 4),), (dt.date(2022, 5, 5),)], "date date")
    shares = attribution.daily_shares(lag).join(days, "date", "left_semi")
    return rew.price_shares(shares, rates)


def test_lag_matches_hand_computed_gaps(lag):
    got = {(r.transaction_id, r.instruction_type): r.seconds_since_last_txn for r in lag.collect()}
    assert got == {(tx, t): gap for _, _, t, tx, gap in ROWS}


def test_daily_rewards(rewards):
    got = sorted((str(r.date), r.keeper_address, r.instruction_type,
                  r.total_time_by_address_instruction_type, r.total_time_overall,
                  r.pct_of_time, r.daily_keeper_reward) for r in rewards.collect())
    assert got == sorted([
        ("2022-05-04", "A", "ConsumeEvents", 10, 40, 0.25, 25.0),
        ("2022-05-04", "B", "ConsumeEvents", 30, 40, 0.75, 75.0),
        ("2022-05-04", "A", "OtherEvents", 20, 80, 0.25, 100.0),
        ("2022-05-04", "B", "OtherEvents", 60, 80, 0.75, 300.0),
        ("2022-05-04", "C", "OtherEvents", 0, 80, 0.0, 0.0),
        ("2022-05-05", "B", "ConsumeEvents", 86400, 86400, 1.0, 200.0),
    ])


def test_missing_rate_fails_and_zero_total_gives_null_share(spark, lag, rates):
    shares = attribution.daily_time_share(lag, dt.date(2022, 5, 6))
    assert [(r.keeper_address, r.pct_of_time) for r in shares.collect()] == [("D", None)]
    priced = rew.price_shares(shares.withColumn("date", F.lit(dt.date(2022, 5, 6))), rates)
    with pytest.raises(Exception, match="no valid reward rate"):
        priced.collect()


def test_totals_carry_idle_keepers_forward(spark, rewards):
    days = spark.createDataFrame([(dt.date(2022, 5, 4),), (dt.date(2022, 5, 5),)], "date date")
    got = sorted((str(r.as_of_date), r.keeper_address, r.total_keeper_reward)
                 for r in rew.total_rewards_backfill(rewards, days).collect())
    assert got == sorted([("2022-05-04", "A", 125.0), ("2022-05-04", "B", 375.0), ("2022-05-04", "C", 0.0),
                          ("2022-05-05", "A", 125.0), ("2022-05-05", "B", 575.0), ("2022-05-05", "C", 0.0)])
    single = {r.keeper_address: r.total_keeper_reward
              for r in rew.total_rewards_as_of(rewards, dt.date(2022, 5, 5)).collect()}
    assert single == {"A": 125.0, "B": 575.0, "C": 0.0}


def test_keeper_stats(lag, rewards):
    as_of = dt.date(2022, 5, 6)
    stats = {r.keeper_address: r for r in
             st.keeper_stats(st.keeper_txn_counts(lag, as_of), st.keeper_reward_stats(rewards, as_of)).collect()}
    a, b, c, d = stats["A"], stats["B"], stats["C"], stats["D"]
    assert a.total_transactions_confirmed == 4
    assert sum(a[f"{t}_txns"] for t in ("CachePerpMarkets", "CachePrices", "CacheRootBanks",
                                         "UpdateRootBank", "UpdateFunding", "ConsumeEvents")) == 5
    assert a.total_sol_burn == pytest.approx(0.00002)
    assert (b.total_transactions_confirmed, b.number_of_days_keeping) == (3, 2)
    assert (b.avg_daily_consume_events_reward, b.best_consume_events_reward,
            b.worst_consume_events_reward) == (137.5, 200.0, 75.0)
    assert b.avg_daily_consume_events_pct_of_time == pytest.approx(0.875)
    assert (c.total_transactions_confirmed, c.number_of_days_keeping) == (1, 1)
    assert c.avg_daily_consume_events_reward is None
    assert d.keeper_address == "D" and d.first_keeper_day is None and d.avg_daily_other_events_reward is None
