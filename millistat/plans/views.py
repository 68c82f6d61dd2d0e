"""Chart-ready views over the call feed: grids, aligned series, pivots, the report document."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millistat.functions.calendar import CLOCK_FRAME_LABELS, frame_label, month_label, with_calendar
from millistat.functions.labels import day_label
from millistat.operators import grids, series
from millistat.operators.catalogue import YEAR_SLOTS, api_catalogue, date_bounds, ordinals
from millistat.operators.pivot import to_wide
from millistat.operators.stats import histogram_stats, latency_histogram, rollup_histogram
from millistat.plans.latency import in_window
from millistat.session import materialize
from millistat.sources.tables import read_feed_calls, read_feed_rows

HIST_KEYS = ["event_date", "frame_idx", "api_type"]

#: Whole months of the service's history, which leave out rows with broken clocks.
REPORTING_PERIOD = ("2022-07-01", "2025-12-01")


def timeframe_grid(spark: SparkSession, tables_dir: str, start: str | None = None,
                   end: str | None = None) -> DataFrame:
    """Every day from the first call to the last × four frames × every API, median or null.

    One stray clock value decades away adds tens of thousands of days to every
    API; ``start`` and ``end`` bound the calls by a half-open window.
    """
    return grids.timeframe_grid(read_feed_calls(spark, tables_dir, in_window(start, end)))


def timeframe_series(spark: SparkSession, tables_dir: str, start: str | None = None,
                     end: str | None = None) -> DataFrame:
    """Per frame and API, a daily median series over every day from the first call to the last."""
    calls = read_feed_calls(spark, tables_dir, in_window(start, end))
    return series.timeframe_series(grids.timeframe_medians(calls))


def reporting_period_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time-frame grid of the calls in ``REPORTING_PERIOD``."""
    return timeframe_grid(spark, tables_dir, *REPORTING_PERIOD)


def reporting_period_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time-frame series of the calls in ``REPORTING_PERIOD``."""
    return timeframe_series(spark, tables_dir, *REPORTING_PERIOD)


def yoy_grid_observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve months per (API, year) with calls; empty months null."""
    return grids.yoy_grid_observed(read_feed_calls(spark, tables_dir))


def yoy_grid_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every API × every observed year × twelve months."""
    return grids.yoy_grid_all_years(read_feed_calls(spark, tables_dir))


def yoy_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A twelve-slot array of monthly medians per (API, observed year)."""
    return series.yoy_matrix(grids.yoy_medians(read_feed_calls(spark, tables_dir)))


def _daily(calls: DataFrame, stats=("median", "min", "max")) -> DataFrame:
    hist = latency_histogram(with_calendar(calls), ["event_date", "api_type"])
    return histogram_stats(hist, ["event_date", "api_type"], stats)


def daily_aligned_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily median series per API on the shared axis of days with any call."""
    daily = _daily(read_feed_calls(spark, tables_dir), ("median",))
    return series.daily_series(daily, {"values": "median_ms"})


def daily_extreme_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily minimum and maximum series per API on the shared axis."""
    daily = _daily(read_feed_rows(spark, tables_dir), ("min", "max"))
    return series.daily_series(daily, {"min_values": "min_ms", "max_values": "max_ms"})


def monthly_aligned_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly median series per API on the months holding any call."""
    monthly = grids.latency_stats(with_calendar(read_feed_calls(spark, tables_dir)),
                                  ["month_start", "api_type"], ["median"])
    return series.monthly_series(monthly)


def monthly_extreme_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly minimum and maximum series per API on the months holding any call.

    The monthly twin of the daily extremes; extremes ignore repeated copies
    of a call, so the feed is read without de-duplication.
    """
    monthly = grids.latency_stats(with_calendar(read_feed_rows(spark, tables_dir)),
                                  ["month_start", "api_type"], ["min", "max"])
    return series.monthly_series(monthly, {"min_values": "min_ms", "max_values": "max_ms"})


def daily_pivot(spark: SparkSession, tables_dir: str, stat: str = "median") -> DataFrame:
    """One daily statistic as a wide table: a row per observed day, a column per API."""
    daily = _daily(read_feed_calls(spark, tables_dir), (stat,))
    value = {"median": "median_ms", "min": "min_ms", "max": "max_ms"}[stat]
    return to_wide(daily, "event_date", value)


def monthly_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly median as a wide table: a row per observed month start, a column per API."""
    monthly = grids.latency_stats(with_calendar(read_feed_calls(spark, tables_dir)),
                                  ["month_start", "api_type"], ["median"])
    return to_wide(monthly, "month_start", "median_ms")


def report_document(calls: DataFrame) -> DataFrame:
    """All first-report results as one document in small rows, each a JSON object.

    Rows are ``(section, api_type, part, content)``; ``part`` is the year of a
    ``yoy`` row and the frame of a ``timeframe`` row, else null.

    * ``axes``: the labels that all series share: days and months with any
      call, and the first and last day of the time-frame section;
    * ``years`` and ``apis``: ordinal and colour slot of each year and API;
    * ``daily``: median, min and max for each day label, null where no call;
    * ``monthly``: median for each month label;
    * ``yoy``: twelve monthly medians;
    * ``timeframe``: medians of one frame with their day numbers, counted from
      the first day; other days have no call.

    Every section is rolled up from one value histogram of all calls.
    """
    hist = materialize(latency_histogram(with_calendar(calls), HIST_KEYS))
    hist = hist.withColumn("month_start", F.trunc("event_date", "month")).withColumn(
        "year", F.year("event_date")
    ).withColumn("month_num", F.month("event_date"))

    def stats(keys, which=("median",)):
        return histogram_stats(rollup_histogram(hist, keys), keys, which)

    def section(name: str, rows: DataFrame, content: list, part: str | None = None, api: bool = True) -> DataFrame:
        return rows.select(
            F.lit(name).alias("section"),
            (F.col("api_type") if api else F.lit(None).cast("string")).alias("api_type"),
            (F.col(part) if part else F.lit(None)).cast("int").alias("part"),
            F.to_json(F.struct(*content), {"ignoreNullFields": "false"}).alias("content"))

    def labels(column: str, label) -> Column:
        return F.transform(F.array_sort(F.collect_set(column)), label)

    axes = hist.agg(labels("event_date", day_label).alias("days"), labels("month_start", month_label).alias("months"),
                    F.min("event_date").alias("first_day"), F.max("event_date").alias("last_day"))
    years = ordinals(hist.select("year").distinct(), "year", YEAR_SLOTS)
    daily = series.daily_series(stats(["event_date", "api_type"], ("median", "min", "max")),
                                {"median": "median_ms", "min": "min_ms", "max": "max_ms"})
    first_day, _ = date_bounds(hist)
    point = F.struct(F.date_diff("event_date", first_day).alias("day"), "median_ms")
    frames = stats(HIST_KEYS).groupBy("api_type", "frame_idx").agg(F.array_sort(F.collect_list(point)).alias("p"))
    sections = [
        section("axes", axes.where("first_day is not null"), axes.columns, api=False),
        section("years", years, ["year", "ordinal", "slot"], api=False),
        section("apis", api_catalogue(hist), ["ordinal", "slot"]),
        section("daily", daily, ["median", "min", "max"]),
        section("monthly", series.monthly_series(stats(["month_start", "api_type"])), ["values"]),
        section("yoy", series.yoy_matrix(stats(["api_type", "year", "month_num"])), ["months"], "year"),
        section("timeframe", frames, [
            frame_label("frame_idx", CLOCK_FRAME_LABELS).alias("timeframe"), F.col("p.day").alias("days"),
            F.col("p.median_ms").alias("values")], "frame_idx"),
    ]
    return functools.reduce(DataFrame.union, sections)


def report_document_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first-report document over the whole call feed."""
    return report_document(read_feed_calls(spark, tables_dir))
