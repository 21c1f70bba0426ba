"""Joining a large table with a small per-partition or per-group table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast a side only when its row count is known to be at most this.
BROADCAST_ROWS = 1_000_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", *, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``small`` after checking its row count; beyond the bound, a shuffle join
    (AQE splits skewed keys of the large side)."""
    n = small.count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on, how)
