"""Join helpers: broadcast only behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side (rows) a job broadcasts explicitly; beyond it Spark's own
# size-based planning (shuffle join, or adaptive conversion) decides.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_bounded(side: DataFrame, bound_source: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint ``side`` for broadcast when ``bound_source`` — a table whose row
    count bounds the side's (e.g. the config table it is aggregated from) —
    has at most ``max_rows`` rows.  The check reads Parquet row counts only."""
    n = bound_source.limit(max_rows + 1).count()
    return F.broadcast(side) if n <= max_rows else side
