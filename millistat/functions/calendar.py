"""Calendar and time-of-day columns derived from a wall-clock timestamp.

All parts come from a ``TIMESTAMP_NTZ`` with no zone shift, so the result
never depends on the session time zone.  Month and frame labels are built
from literal arrays rather than locale-dependent formatting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# English three-letter month abbreviations, January first.
MONTH_ABBREVIATIONS = [
    "Jan", "Feb", "Mar", "Apr", "May", "Jun",
    "Jul", "Aug", "Sep", "Oct", "Nov", "Dec",
]

# Labels of the four six-hour frames [0,6), [6,12), [12,18), [18,24) used by
# the first report ("clock" labels) and by the second report ("named" labels).
CLOCK_FRAME_LABELS = ["12AM-6AM", "6AM-12PM", "12PM-6PM", "6PM-12AM"]
NAMED_FRAME_LABELS = [
    "00:00-06:00 (Night)",
    "06:00-12:00 (Morning)",
    "12:00-18:00 (Afternoon)",
    "18:00-24:00 (Evening)",
]

FRAME_HOURS = 6


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _pick(labels: list[str], one_based_index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in labels]), one_based_index)


def month_name(month_num: Column | str) -> Column:
    """English month name for a month number 1 to 12."""
    return _pick(MONTH_NAMES, _col(month_num))


def month_abbreviation(month_num: Column | str) -> Column:
    """English three-letter abbreviation for a month number 1 to 12."""
    return _pick(MONTH_ABBREVIATIONS, _col(month_num))


def month_label(day: Column | str) -> Column:
    """``MMM yyyy`` label of a date's month, e.g. ``Jan 2024``."""
    d = _col(day)
    return F.concat(
        month_abbreviation(F.month(d)),
        F.lit(" "),
        F.lpad(F.year(d).cast("string"), 4, "0"),
    )


def frame_index(hour: Column | str) -> Column:
    """Zero-based six-hour frame of an hour 0 to 23."""
    return (_col(hour) / F.lit(FRAME_HOURS)).cast("int")


def frame_label(idx: Column | str, labels: list[str] = CLOCK_FRAME_LABELS) -> Column:
    """Label of a zero-based six-hour frame."""
    return _pick(labels, _col(idx) + 1)


def with_calendar(df: DataFrame, ts: str = "event_ts") -> DataFrame:
    """Add the calendar columns every grain groups by.

    ``event_date``, ``month_start`` (first day of the month), ``month_num``,
    ``month_name``, ``year``, ``hour``, ``frame_idx`` (hour div 6) and
    ``timeframe`` (its clock label).
    """
    t = F.col(ts)
    return (
        df.withColumn("event_date", t.cast("date"))
        .withColumn("month_start", F.trunc(F.col("event_date"), "month"))
        .withColumn("month_num", F.month(t))
        .withColumn("month_name", month_name(F.col("month_num")))
        .withColumn("year", F.year(t))
        .withColumn("hour", F.hour(t))
        .withColumn("frame_idx", frame_index(F.col("hour")))
        .withColumn("timeframe", frame_label(F.col("frame_idx")))
    )
