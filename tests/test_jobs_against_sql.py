"""Jobs that write and read back against plain-SQL statements of their result."""

import pytest

from compare import assert_same, data_dir, duck
from rewardloom.plans import catalog, catch_up, job_sql as Q, payouts, responses, reward_reports as RR

JOBS = {
    "catch_up_ingest": (catch_up.catch_up_ingest, Q.CAUGHT_UP_ROWS),
    "ingest_with_quarantine": (responses.ingest_with_quarantine, Q.RESPONSE_ACCOUNTS),
    "publish_catalog_tables": (catalog.publish_catalog_tables, Q.PUBLISHED_DAYS),
    "replies_as_asked": (RR.replies_as_asked, Q.REPLIES_AS_ASKED),
    "payout_run": (payouts.payout_run, Q.PAYOUT),
    "gap_rule_impact": (payouts.gap_rule_impact, Q.GAP_RULE_IMPACT),
    "reward_statement": (payouts.reward_statement, Q.REWARD_STATEMENT),
    "upkeep_delays": (payouts.upkeep_delays, Q.UPKEEP_DELAYS),
}


@pytest.mark.parametrize("name", JOBS)
def test_jobs_return_what_the_statements_say(spark, name):
    job, statement = JOBS[name]
    root = data_dir("sf0.01")
    assert_same(job(spark, root), duck(root), statement)


@pytest.mark.parametrize("name", ["catch_up_ingest", "ingest_with_quarantine", "upkeep_delays"])
def test_odd_tables(spark, name):
    """The copy with nulls and repeated rows; the other jobs need a valid rate for every day."""
    job, statement = JOBS[name]
    root = data_dir("odd")
    assert_same(job(spark, root), duck(root), statement)
