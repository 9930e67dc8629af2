"""Joins of large tables with small ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def small_side(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of short rows for broadcast if it has at most ``rows`` rows.

    The rows are counted first. A larger table is left as it is, so the join shuffles; either
    way the result is the same, but a broadcast saves moving the rows on the other side.
    """
    return F.broadcast(table) if table.count() <= rows else table
