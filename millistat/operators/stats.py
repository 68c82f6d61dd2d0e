"""Exact latency statistics at any grain.

Medians are exact: for an even count they are the mean of the two middle
values.  They are computed in two aggregation steps over a *value histogram*
``(keys..., millis, n)``:

1. count calls per grain key **and** duration.  This is a code-generated hash
   aggregate whose shuffle is keyed by the duration too, so one very hot
   group (one API on one day carrying a third of all calls) is spread over
   many reducers instead of landing in one task;
2. bring the histogram rows of each grain key together and take
   ``percentile(millis, 0.5, n)``.  A group has at most one row per distinct
   duration, so its buffer stays small whatever the number of calls, and it is
   built once instead of being merged from a part in every task.

Durations are whole milliseconds, so a group has few distinct values and the
histogram is much smaller than the calls.  Minima and maxima come from the
same histogram; a coarser grain can be rolled up from a finer histogram
without touching the calls again (the report jobs do this).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEDIAN, MIN, MAX, COUNT = "median", "min", "max", "count"
DEFAULT_STATS = (MEDIAN, MIN, MAX)

STAT_COLUMNS = {MEDIAN: "median_ms", MIN: "min_ms", MAX: "max_ms", COUNT: "calls"}


def latency_histogram(calls: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number of calls ``n`` per grain key and duration."""
    return calls.groupBy(*keys, "millis").agg(F.count(F.lit(1)).alias("n"))


def rollup_histogram(hist: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A histogram at a coarser grain, summed from a finer one."""
    return hist.groupBy(*keys, "millis").agg(F.sum("n").alias("n"))


def _stat_expr(stat: str):
    if stat == MEDIAN:
        return F.percentile(F.col("millis"), F.lit(0.5), F.col("n")).alias("median_ms")
    if stat == MIN:
        return F.min("millis").alias("min_ms")
    if stat == MAX:
        return F.max("millis").alias("max_ms")
    if stat == COUNT:
        return F.sum("n").alias("calls")
    raise ValueError(f"unknown statistic {stat!r}")


def histogram_stats(hist: DataFrame, keys: Sequence[str],
                    stats: Sequence[str] = DEFAULT_STATS, together: Sequence[str] | None = None) -> DataFrame:
    """Statistics per grain key from a histogram at exactly that grain.

    ``together`` names the keys by which ``hist`` is partitioned already, if not by all of them: it isn't shuffled then.
    """
    return hist.repartition(*(together or keys)).groupBy(*keys).agg(*[_stat_expr(s) for s in stats])


def latency_stats(calls: DataFrame, keys: Sequence[str],
                  stats: Sequence[str] = DEFAULT_STATS) -> DataFrame:
    """Exact statistics of ``millis`` per grain key.

    ``stats`` picks from ``median`` (``median_ms``, double), ``min``
    (``min_ms``), ``max`` (``max_ms``) and ``count`` (``calls``).  Only groups
    holding at least one call get a row.
    """
    return histogram_stats(latency_histogram(calls, keys), keys, stats)
