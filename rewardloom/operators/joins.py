"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One row per ingest window (144 a day) fits this bound for decades of history;
# a side this size is a few tens of MB when broadcast.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(side: DataFrame, known_rows: int | None = None,
                      max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``side`` for broadcast after checking it has at most ``max_rows`` rows.

    ``known_rows`` is an upper bound already known to the caller (such as the
    row count of the table the side is derived from); without it the side is
    counted. Above the bound the side is returned unmarked and the planner falls
    back to a shuffle join. Only the small side is ever counted, so the large side
    of the join is never shuffled because of a pessimistic size estimate.
    """
    n = side.count() if known_rows is None else known_rows
    return F.broadcast(side) if n <= max_rows else side
