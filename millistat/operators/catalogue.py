"""Catalogues, the dataset summary and the date spine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millistat.functions.labels import count_label, day_label, range_label, span_label

# Colour slots: series colours repeat after this many APIs or years.
API_SLOTS = 12
YEAR_SLOTS = 8


def ordinals(keys: DataFrame, key: str, slots: int) -> DataFrame:
    # One ordered window over the distinct keys only: a small, bounded table.
    w = Window.orderBy(F.col(key))
    ordinal = (F.row_number().over(w) - 1).cast("int")
    return keys.select(key, ordinal.alias("ordinal")).withColumn(
        "slot", F.pmod(F.col("ordinal"), F.lit(slots)).cast("int")
    )


def api_catalogue(calls: DataFrame) -> DataFrame:
    """Distinct API keys in code-point order, with zero-based ordinal and colour slot."""
    return ordinals(calls.select("api_type").distinct(), "api_type", API_SLOTS)


def year_catalogue(calls: DataFrame) -> DataFrame:
    """Distinct wall-clock years, ascending, with ordinal and colour slot."""
    years = calls.select(F.year("event_ts").alias("year")).distinct()
    return ordinals(years, "year", YEAR_SLOTS)


def dataset_summary(calls: DataFrame) -> DataFrame:
    """Exactly one row: counts, first and last date, span and display labels.

    With no calls the counts are 0 and ``records_label`` is ``0``; the other
    fields are null.
    """
    d = F.col("event_ts").cast("date")
    s = calls.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("api_type").alias("apis"),
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
    )
    return summary_labels(s)


def summary_labels(s: DataFrame) -> DataFrame:
    """Add span and labels to ``records, apis, first_date, last_date``."""
    span = F.datediff(F.col("last_date"), F.col("first_date")).cast("int")
    return s.select(
        F.col("records").cast("bigint").alias("records"),
        F.col("apis").cast("bigint").alias("apis"),
        "first_date",
        "last_date",
        span.alias("span_days"),
        count_label(F.col("records")).alias("records_label"),
        span_label(span).alias("span_label"),
        range_label(F.col("first_date"), F.col("last_date")).alias("range_label"),
    )


def date_bounds(days: DataFrame, column: str = "event_date"):
    """``(first, last)`` of ``days`` as literal date columns (null when empty).

    One small job computes both; a plan that uses the bounds several times
    then carries constants instead of a scalar subquery per use, each of
    which would recompute ``days`` from its sources.  Callers pass a
    checkpointed or otherwise cheap ``days``.
    """
    row = days.agg(F.min(column).alias("first"), F.max(column).alias("last")).first()
    return F.lit(row["first"]).cast("date"), F.lit(row["last"]).cast("date")


def date_spine(calls: DataFrame) -> DataFrame:
    """Every day from the first call's date to the last, inclusive, with its label.

    The bounds are two scalar subqueries; the days are generated by
    ``sequence`` on the executors.  No calls: no rows.
    """
    b = calls.agg(
        F.min(F.col("event_ts").cast("date")).alias("first"),
        F.max(F.col("event_ts").cast("date")).alias("last"),
    ).where(F.col("first").isNotNull())
    spine = b.select(F.explode(F.sequence("first", "last")).alias("event_date"))
    return spine.select("event_date", day_label("event_date").alias("day_label"))
