"""The shared chain every report builds on, assembled lazily from one landing root.

    instructions + fetches -> flat -> landed -> K (keeper transactions)
    K -> L (time lag) -> daily shares -> R (daily rewards of completed days)

The time lag reads the keeper rows twice, and rewards and statistics both read the
lag, so the first use of the lag writes K to the shared folder: the instructions are
scanned once however many results follow. The only other jobs run here are three
small scalar look-ups, each done at most once per instance: the request-log row count (the broadcast bound of every
join against the log), the two latest landed days, and the default program id.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardloom.config import DEFAULT, RewardConfig
from rewardloom.operators import attribution, fetches as fetch_ops, instructions as ins
from rewardloom.operators import rewards as rew, transactions as txn
from rewardloom.session import use_utc, written_once
from rewardloom.sources import tables

UTC = dt.timezone.utc

# Parameters of the bundled reports. Production runs pass their own; these are
# the days the reports default to over the March 2026 landing period.
REPORT_DAY = dt.date(2026, 3, 13)
AS_OF_DAY = dt.date(2026, 3, 20)
INGEST_WINDOW_AFTER = dt.datetime(2026, 3, 13, 12, 0, tzinfo=UTC)
OUTAGE_END = dt.datetime(2026, 3, 8, 9, 30, tzinfo=UTC)
PAYOUT_MADE_AT = dt.datetime(2026, 3, 15, 12, 0, tzinfo=UTC)
PAID_THROUGH, PAYOUT_DAY = dt.date(2026, 3, 14), dt.date(2026, 3, 21)
BACKFILL_START = dt.datetime(2026, 3, 12, 0, 0, tzinfo=UTC)
BACKFILL_END = dt.datetime(2026, 3, 15, 0, 0, tzinfo=UTC)


def yesterday_utc() -> dt.date:
    """The day before today on the UTC calendar (never the host's local clock)."""
    return dt.datetime.now(UTC).date() - dt.timedelta(days=1)


class KeeperData:
    """Lazily built frames of one landing root."""

    def __init__(self, spark: SparkSession, root: str, program_id: str | None = None,
                 cfg: RewardConfig = DEFAULT):
        use_utc(spark)
        self.spark = spark
        self.root = root
        self.cfg = cfg
        self._program_id = program_id

    def known_at(self, moment: dt.datetime) -> KeeperData:
        """The same root with only the responses that had been requested before ``moment``."""
        earlier = KeeperData(self.spark, self.root, self.program_id, self.cfg)
        earlier.fetches = self.fetches.where(F.col("requested_at") < F.lit(moment))
        return earlier

    @cached_property
    def instructions(self) -> DataFrame:
        return tables.instructions(self.spark, self.root)

    @cached_property
    def fetches(self) -> DataFrame:
        return tables.fetches(self.spark, self.root)

    @cached_property
    def rates(self) -> DataFrame:
        return tables.reward_rates(self.spark, self.root)

    @cached_property
    def raw_objects(self) -> DataFrame:
        return tables.raw_objects(self.spark, self.root)

    @cached_property
    def wallet_queries(self) -> DataFrame:
        return tables.wallet_queries(self.spark, self.root)

    @cached_property
    def program_id(self) -> str:
        return self._program_id or ins.main_program_id(self.instructions)

    @cached_property
    def fetch_rows(self) -> int:
        """Rows of the request log: an upper bound of every side derived from it."""
        return self.fetches.count()

    @cached_property
    def flat(self) -> DataFrame:
        return ins.flatten_instructions(self.instructions)

    @cached_property
    def landed(self) -> DataFrame:
        return ins.land(self.flat, self.fetches, self.fetch_rows)

    @cached_property
    def k(self) -> DataFrame:
        return txn.keeper_transactions(self.landed, self.program_id, cfg=self.cfg)

    @cached_property
    def stored_k(self) -> DataFrame:
        """K, computed once and read back."""
        return written_once(self.k, "keeper-transactions")

    @cached_property
    def lag(self) -> DataFrame:
        return attribution.txn_time_lag(self.stored_k)

    @cached_property
    def _latest_days(self) -> tuple:
        """The latest landed day and the latest completed day (the one before it)."""
        top = (fetch_ops.landed_days(self.fetches).orderBy(F.desc("date")).limit(2).collect())
        days = [r.date for r in top] + [None, None]
        return days[0], days[1]

    @cached_property
    def completed_days(self) -> DataFrame:
        latest = self._latest_days[0]
        days = fetch_ops.landed_days(self.fetches)
        if latest is None:
            return days.where(F.lit(False))
        return days.where(F.col("date") < F.lit(latest))

    def shares_of_completed_days(self, lag: DataFrame | None = None) -> DataFrame:
        shares = attribution.daily_shares(self.lag if lag is None else lag)
        return shares.join(self.completed_days, "date", "left_semi")

    def rewards(self, *, strict: bool = True, lag: DataFrame | None = None) -> DataFrame:
        """R: daily rewards of every completed day."""
        return rew.price_shares(self.shares_of_completed_days(lag), self.rates, strict=strict)

    @cached_property
    def r(self) -> DataFrame:
        return self.rewards()

    def latest_completed_day(self) -> dt.date | None:
        return self._latest_days[1]

    def daily_rewards(self, day) -> DataFrame:
        shares = attribution.daily_time_share(self.lag, day).withColumn(
            "date", F.lit(day).cast("date"))
        return rew.price_shares(shares, self.rates, strict=True)
