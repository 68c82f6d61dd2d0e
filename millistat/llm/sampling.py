"""Samples of bounded size that do not depend on how rows are dealt over partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 1 << 30


def held_out(id_col: str | Column, parts: int, part: int) -> Column:
    """Whether a row is kept from training: one of ``parts`` shares, by the CRC-32 of its id as text."""
    key = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts == part, F.lit(False))


def bounded_sample(rows: DataFrame, id_col: str, max_rows: int, by: str | None = None) -> DataFrame:
    """About ``max_rows`` of ``rows``, or as many for each value of ``by``; all rows if there are fewer.

    Rows are chosen by a hash of their id, so that the same rows always give the same sample.
    """
    share = F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(STEPS))
    if by is None:
        n = rows.count()
        return rows.where(share < int(STEPS * min(1.0, max_rows / max(n, 1))))
    counts = rows.groupBy(by).count()
    bounds = counts.select(F.col(by).alias("__by"), (F.lit(STEPS) * F.least(
        F.lit(1.0), F.lit(float(max_rows)) / F.col("count"))).cast("long").alias("__bound"))
    return rows.join(F.broadcast(bounds), F.col(by) == F.col("__by")).where(share < F.col("__bound")) \
        .drop("__by", "__bound")
