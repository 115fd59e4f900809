"""Size checks that decide when a lookup side may be broadcast.

A side is broadcast only after its row count is known to be under a limit;
beyond it the join stays a shuffle join, so nothing unbounded is ever copied
to every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup lists (ZIP codes, feed-to-account maps) up to this many rows are
# broadcast; each row is a few short strings, so the copy stays well under
# Spark's 8 GB broadcast ceiling and under executor memory.
DEFAULT_BROADCAST_ROWS = 2_000_000


def maybe_broadcast(df: DataFrame, rows: int, limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when its known row count is within ``limit``, else ``df`` unchanged."""
    return F.broadcast(df) if rows <= limit else df


def bounded_count(df: DataFrame, limit: int) -> int:
    """Row count of ``df`` capped at ``limit + 1``: enough to decide, without counting a huge side fully."""
    return df.limit(limit + 1).count()
