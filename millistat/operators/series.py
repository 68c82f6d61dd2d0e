"""Aligned series: one row per series, with values in the order of a shared axis.

The axis is a sorted array bounded by the number of distinct days or
months, not by the number of calls.  Observed values find their axis
position through an equi-join with a broadcast index of the axis; each
value then carries the nulls up to the next observed position of its
series, and each series gathers and flattens these chunks in order.
Missing points become null in place and never shift later values, only
observed rows are shuffled, and no step looks values up one by one, so the
cost stays linear in the axis length.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millistat.functions.calendar import CLOCK_FRAME_LABELS, frame_label, month_label
from millistat.functions.labels import day_label
from millistat.operators.catalogue import date_bounds
from millistat.operators.joins import broadcast_if_small
from millistat.session import materialize

FRAMES = 4


def expand_and_align(series: DataFrame, series_keys: Sequence[str], axis: Column, axis_column: str,
                     stats: DataFrame, value_columns: dict[str, str], cast: str | None = "double") -> DataFrame:
    """Per series row, one aligned array per value column over ``axis``.

    ``series`` has one row per series (its keys); ``stats`` is long, keyed by
    the series keys and ``axis_column``.  ``axis`` is an array column whose
    length is bounded by the calendar (distinct days or months).

    Empty slots are never materialised as rows.  Each observed value learns
    its position from a broadcast index of the axis, then becomes a chunk:
    itself followed by nulls up to the next observed position of its series
    (the first chunk also carries the nulls before it).  The chunks of a
    series are gathered in position order and flattened, so only observed
    rows are shuffled, once; a series without any value gets all nulls.
    """
    spark = stats.sparkSession
    index = broadcast_if_small(spark.range(1).select(F.posexplode(axis).alias("_pos", axis_column)))
    length = F.size(axis)
    vals = [(F.col(c).cast(cast) if cast else F.col(c)).alias(out) for out, c in value_columns.items()]
    observed = stats.join(index, axis_column).select(*series_keys, "_pos", *vals)
    in_series = Window.partitionBy(*series_keys).orderBy("_pos")
    lead_gap = F.coalesce(F.lag("_pos").over(in_series).isNull().cast("int") * F.col("_pos"), F.lit(0))
    tail_gap = F.coalesce(F.lead("_pos").over(in_series), length) - F.col("_pos") - 1
    null_type = cast or "double"

    def gap(k: Column) -> Column:
        return F.array_repeat(F.lit(None).cast(null_type), k)

    def chunk(name: str) -> Column:
        return F.concat(gap(lead_gap), F.array(F.col(name)), gap(tail_gap)).alias(name)

    chunks = observed.select(*series_keys, "_pos", *[chunk(name) for name in value_columns])
    grouped = chunks.groupBy(*series_keys).agg(
        F.array_sort(F.collect_list(F.struct("_pos", *value_columns))).alias("_e")
    )
    aligned = grouped.select(*series_keys, *[F.flatten(F.transform("_e", _field(name))).alias(name)
                                             for name in value_columns])
    empty = gap(length)
    return series.select(*series_keys).join(aligned, list(series_keys), "left").select(
        *series_keys, *[F.coalesce(F.col(name), empty).alias(name) for name in value_columns]
    )


def _field(name: str):
    return lambda e: e[name]


def align_series(stats: DataFrame, series_keys: Sequence[str], axis_column: str,
                 value_columns: dict[str, str], label: Callable[[Column], Column],
                 cast: str | None = "double") -> DataFrame:
    """One row per series key with ``labels`` and one aligned array per value column.

    ``stats`` is long: one row per (series key, axis value) with values.  The
    axis is every distinct axis value of ``stats``, ascending.
    """
    stats = materialize(stats.select(*series_keys, axis_column, *value_columns.values()))
    axis = stats.agg(F.array_sort(F.collect_set(axis_column))).scalar()
    labels = stats.agg(F.transform(F.array_sort(F.collect_set(axis_column)), label)).scalar()
    series = stats.select(*series_keys).distinct()
    aligned = expand_and_align(series, series_keys, axis, axis_column, stats, value_columns, cast)
    return aligned.select(*series_keys, labels.alias("labels"), *value_columns)


def daily_series(daily: DataFrame, value_columns: dict[str, str]) -> DataFrame:
    """Per API, values on every day on which any API has calls, labelled ``yyyy-MM-dd``."""
    return align_series(daily, ["api_type"], "event_date", value_columns, day_label)


def monthly_series(monthly: DataFrame, value_columns: str | dict[str, str] = "median_ms") -> DataFrame:
    """Per API, values on every month holding a call, in time order, labelled ``Jan 2024``.

    ``value_columns`` is one statistic column (output ``values``) or a map
    from output array name to statistic column.
    """
    if isinstance(value_columns, str):
        value_columns = {"values": value_columns}
    return align_series(monthly, ["api_type"], "month_start", value_columns, month_label)


def _lookup(axis: Column, mapping: Column) -> Column:
    return F.transform(axis, lambda x: F.try_element_at(mapping, x))


def yoy_matrix(yoy: DataFrame) -> DataFrame:
    """Per (API, observed year), a twelve-slot array of monthly medians, January first.

    Each row reads at most twelve months from its own small map.
    """
    grouped = yoy.groupBy("api_type", "year").agg(
        F.map_from_entries(F.collect_list(F.struct("month_num", F.col("median_ms").cast("double")))).alias("m")
    )
    return grouped.select(
        "api_type", "year", _lookup(F.sequence(F.lit(1), F.lit(12)), F.col("m")).alias("months")
    )


def timeframe_series(medians: DataFrame, labels: list[str] = CLOCK_FRAME_LABELS) -> DataFrame:
    """Per (frame, API), daily medians over the full date spine of ``medians``.

    Every API gets all four frames, including frames where it has no call
    (an all-null series).
    """
    medians = materialize(medians.select("event_date", "frame_idx", "api_type", "median_ms"))
    first, last = date_bounds(medians)
    day_labels = medians.agg(
        F.transform(F.sequence(F.min("event_date"), F.max("event_date")), day_label)
    ).scalar()
    cells = medians.select("api_type").distinct().select(
        "api_type", F.explode(F.sequence(F.lit(0), F.lit(FRAMES - 1))).alias("frame_idx")
    )
    aligned = expand_and_align(cells, ["frame_idx", "api_type"], F.sequence(first, last), "event_date",
                               medians, {"values": "median_ms"})
    return aligned.select(
        "frame_idx",
        frame_label("frame_idx", labels).alias("timeframe"),
        "api_type",
        day_labels.alias("labels"),
        "values",
    )
