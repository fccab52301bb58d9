"""Join helpers: broadcast a side only after its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast to every executor by default.
DEFAULT_BROADCAST_ROWS = 200_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than that plus one."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint for a side proven to be small; otherwise the side is left to
    a shuffle join, where adaptive execution splits skewed keys."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df
