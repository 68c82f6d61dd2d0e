"""Statistics jobs over the structured call feed (``service_calls``).

Calls are feed rows with a time, a key and a duration; redelivered copies
of a call count once.  Keys are verbatim and times are wall clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millistat.functions.calendar import month_name, with_calendar
from millistat.functions.labels import duration_label
from millistat.operators import catalogue, grids, topk
from millistat.operators.stats import latency_stats
from millistat.sources.tables import read_feed_calls, read_feed_rows


def daily_stats(calls: DataFrame) -> DataFrame:
    """Exact median, minimum and maximum per (day, API)."""
    return latency_stats(with_calendar(calls), ["event_date", "api_type"]).select(
        "event_date", "api_type", "median_ms", "min_ms", "max_ms"
    )


def monthly_stats(calls: DataFrame, stats=("median",)) -> DataFrame:
    """Statistics per (first day of month, API), from raw calls."""
    return latency_stats(with_calendar(calls), ["month_start", "api_type"], stats)


def daily_latency_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median, minimum and maximum duration per API and calendar day."""
    return daily_stats(read_feed_calls(spark, tables_dir))


def monthly_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median per API and calendar month (never a median of daily medians)."""
    return monthly_stats(read_feed_calls(spark, tables_dir)).select("month_start", "api_type", "median_ms")


def monthly_min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum and maximum per API and calendar month.

    Extremes ignore repeated copies, so the feed is not de-duplicated here.
    """
    calls = read_feed_rows(spark, tables_dir)
    return monthly_stats(calls, ("min", "max")).select("month_start", "api_type", "min_ms", "max_ms")


def yoy_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median per API, year and month number, with the English month name."""
    yoy = grids.yoy_medians(read_feed_calls(spark, tables_dir))
    return yoy.select(
        "api_type", "year", "month_num", month_name("month_num").alias("month_name"), "median_ms"
    )


def timeframe_daily_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median per day, six-hour frame and API, observed groups only."""
    return grids.timeframe_medians(read_feed_calls(spark, tables_dir))


def hourly_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median per day, hour of day and API."""
    calls = with_calendar(read_feed_calls(spark, tables_dir))
    return latency_stats(calls, ["event_date", "hour", "api_type"], ["median"])


def slowest_days(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per API, the k days with the largest daily maximum, ranked and numbered overall.

    Daily maxima ignore repeated copies, so the feed is not de-duplicated.
    """
    ranked = topk.slowest_days(read_feed_rows(spark, tables_dir), k)
    return topk.with_position(ranked).select("position", "event_date", "api_type", "max_ms", "day_rank")


def api_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct API keys in code-point order with ordinal and colour slot."""
    return catalogue.api_catalogue(read_feed_rows(spark, tables_dir))


def year_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct years holding calls, ascending, with ordinal and colour slot."""
    return catalogue.year_catalogue(read_feed_rows(spark, tables_dir))


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of the valid calls."""
    return catalogue.dataset_summary(read_feed_calls(spark, tables_dir))


def date_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day from the first call's date to the last, with its label."""
    return catalogue.date_spine(read_feed_rows(spark, tables_dir))


def calendar_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar and time-of-day columns of each call."""
    return with_calendar(read_feed_calls(spark, tables_dir)).select(
        "call_id", "event_date", "month_start", "month_num", "month_name", "year", "hour",
        "frame_idx", "timeframe",
    )


def duration_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily medians per API with a human-readable label."""
    daily = latency_stats(with_calendar(read_feed_calls(spark, tables_dir)), ["event_date", "api_type"], ["median"])
    return daily.select("event_date", "api_type", "median_ms", duration_label("median_ms").alias("median_label"))


def in_window(start: str | None, end: str | None):
    """Predicate for a half-open wall-clock window ``[start, end)``."""
    cond = F.lit(True)
    if start:
        cond = cond & (F.col("event_ts") >= F.lit(start).cast("timestamp_ntz"))
    if end:
        cond = cond & (F.col("event_ts") < F.lit(end).cast("timestamp_ntz"))
    return cond
