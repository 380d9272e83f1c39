"""rewardloom: keeper-reward analytics on Spark.

Turns on-chain instruction records fetched in 10-minute windows into keeper
transactions, credits each keeper with time, splits the daily reward pools by
that time, and publishes totals, statistics and wallet reports.
"""

__version__ = "0.1.0"
