"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side larger than this many rows is joined with a shuffle instead of a broadcast.
MAX_BROADCAST_ROWS = 100_000


def broadcast_bounded(side: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint ``side`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check is a ``limit(max_rows + 1)`` count, so it stops early on a large
    table.  A side over the bound is returned unhinted and joins with a
    shuffle (adaptive execution may still broadcast it from runtime sizes).
    Streaming sides are returned as they are.
    """
    if side.isStreaming:
        return side
    n = side.limit(max_rows + 1).count()
    return F.broadcast(side) if n <= max_rows else side
