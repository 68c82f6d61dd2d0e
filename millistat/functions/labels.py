"""Display labels for durations, counts, spans and date ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millistat.functions.calendar import month_label


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_label(ms: Column | str) -> Column:
    """Human-readable duration.

    Below 1000 ms: the value in decimal without a trailing ``.0`` and ``ms``
    (``842ms``, ``150.5ms``).  From 1000 ms: seconds rounded half up in
    decimal to two places and ``s`` (``1.00s``, ``1.01s`` for 1005 ms).
    Null gives ``N/A``.
    """
    v = _col(ms).cast("double")
    millis_text = F.when(v == F.floor(v), F.floor(v).cast("string")).otherwise(
        v.cast("string")
    )
    seconds = F.round(v.cast("decimal(38,6)") / F.lit(1000), 2).cast("decimal(38,2)")
    return (
        F.when(v.isNull(), F.lit("N/A"))
        .when(v < 1000, F.concat(millis_text, F.lit("ms")))
        .otherwise(F.concat(seconds.cast("string"), F.lit("s")))
    )


def count_label(n: Column | str) -> Column:
    """Whole number with comma thousands separators, e.g. ``12,847``."""
    return F.format_number(_col(n), 0)


def span_label(days: Column | str) -> Column:
    """``<d>d`` below 365 days, else ``<y>y <m>m`` with 365-day years and 30-day months."""
    d = _col(days)
    years = (d / 365).cast("int")
    months = ((d % 365) / 30).cast("int")
    return F.when(d < 365, F.concat(d.cast("string"), F.lit("d"))).when(
        d.isNotNull(),
        F.concat(years.cast("string"), F.lit("y "), months.cast("string"), F.lit("m")),
    )


def range_label(first: Column | str, last: Column | str) -> Column:
    """``MMM yyyy – MMM yyyy`` (en dash) of two dates."""
    return F.concat(month_label(_col(first)), F.lit(" – "), month_label(_col(last)))


def day_label(day: Column | str) -> Column:
    """``yyyy-MM-dd`` label of a date."""
    return F.date_format(_col(day), "yyyy-MM-dd")
