"""Spark reports against their plain-SQL statements, on the small tables and on
the copy with nulls, repeated rows and repeated keys."""

import pytest

from compare import assert_same, data_dir, duck
from rewardloom.plans import equivalent_sql as Q, ingest_reports as IR, reward_reports as RR

ALWAYS = {
    "keeper_transactions": IR.keeper_transactions,
    "txn_time_lag": RR.txn_time_lag,
    "daily_time_share": RR.daily_time_share,
    "validated_fetches": IR.validated_fetches,
    "completed_days": IR.completed_days,
    "classified_instructions": IR.classified_instructions,
    "reward_rates_validated": RR.reward_rates_validated,
    "fetch_retry_summary": IR.fetch_retry_summary,
    "window_manifest": IR.window_manifest,
    "unclassified_prefixes": IR.unclassified_prefixes,
    "daily_class_totals": RR.daily_class_totals,
}
# These price days and so need a valid rate for every completed day.
PRICED = {
    "daily_rewards": RR.daily_rewards,
    "daily_rewards_all_days": RR.daily_rewards_all_days,
    "total_rewards_as_of": RR.total_rewards_as_of,
    "keeper_share_concentration": RR.keeper_share_concentration,
}


@pytest.mark.parametrize("name", sorted(ALWAYS) + sorted(PRICED))
def test_small_tables(spark, name):
    root = data_dir("sf0.001")
    fn = {**ALWAYS, **PRICED}[name]
    assert_same(fn(spark, root), duck(root), Q.BY_REPORT[name])


@pytest.mark.parametrize("name", sorted(ALWAYS))
def test_odd_tables(spark, name):
    root = data_dir("odd")
    assert_same(ALWAYS[name](spark, root), duck(root), Q.BY_REPORT[name])


def test_odd_rates_fail_the_backfill(spark):
    """The odd copy repeats a rate date inside the priced range, so pricing it fails."""
    with pytest.raises(Exception, match="no valid reward rate"):
        RR.daily_rewards_all_days(spark, data_dir("odd")).collect()
