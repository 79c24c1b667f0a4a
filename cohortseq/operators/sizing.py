"""Size checks before a broadcast.

A side is broadcast only after counting it against a bound; above the bound
the join is left to a shuffle, which adaptive execution may still turn into a
broadcast at run time when the measured side is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bound for per-sample and per-case tables (sheets, roles, per-sample figures).
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    return F.broadcast(df) if df.count() <= max_rows else df
