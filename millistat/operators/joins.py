"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a parameter table may have and still be broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000
# Its size, measured as the length of its rows written as JSON, which is
# close to (and for numbers and dates above) their size in memory.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                   max_bytes: int = BROADCAST_BYTE_LIMIT) -> bool:
    """Whether ``df`` is small enough to be copied to every task.

    One cheap job reads at most ``max_rows + 1`` rows of the parameter table
    and measures their number and size.
    """
    probe = df.limit(max_rows + 1).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.length(F.to_json(F.struct(*df.columns)))), F.lit(0)).alias("bytes"),
    ).first()
    return probe["rows"] <= max_rows and probe["bytes"] <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                       max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast after checking it really is small.

    Beyond either limit the table is returned unmarked and Spark plans a
    shuffle join instead, with adaptive execution free to split skewed keys.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df
