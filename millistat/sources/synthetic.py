"""Reproducible synthetic call logs for load tests, with planted patterns.

Rows come from ``spark.range(n)``; every random draw is a hash of
``(seed, draw name, row id)``, so the same seed and ``n`` give the same rows
however the work is partitioned.

* Event time: uniform over the whole seconds of ``[start, end)``.
* API: drawn with probability proportional to a profile's ``weight``.  The
  cumulative weights split ``[0, 1)`` into intervals; the draw finds its
  interval by an equi-join on a coarse bucket of ``[0, 1)`` and a range
  check, so there is no range join.
* Duration: ``floor(exp(m + sigma * z))`` with ``z`` standard normal
  (Box-Muller) and ``m = mu`` plus ``morning_shift`` for hours 6 to 11 plus
  ``december_shift`` in December.

``latency_profiles`` holds one row per API with ``weight``, ``mu``,
``sigma``, ``morning_shift`` and ``december_shift``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millistat.operators.joins import broadcast_if_small
from millistat.sources.csv_files import render_log_lines

DEFAULT_START = dt.datetime(2023, 1, 1)
DEFAULT_END = dt.datetime(2026, 3, 1)

# Buckets of [0, 1) used to find a draw's weight interval by equi-join.
WEIGHT_BUCKETS = 4096
_MASK_53 = (1 << 53) - 1


def uniform(seed: int, name: str, row_id: Column) -> Column:
    """A uniform draw in (0, 1) from the hash of (seed, name, row id)."""
    h = F.xxhash64(F.lit(seed), F.lit(name), row_id).bitwiseAND(F.lit(_MASK_53))
    return (h.cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))


def standard_normal(seed: int, name: str, row_id: Column) -> Column:
    """A standard normal draw by the Box-Muller transform."""
    u1 = uniform(seed, name + ".1", row_id)
    u2 = uniform(seed, name + ".2", row_id)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * 3.141592653589793) * u2)


def weight_intervals(profiles: DataFrame) -> DataFrame:
    """``(bucket, lo, hi, profile columns)``: each profile's share of [0, 1), per overlapped bucket."""
    p = profiles.where(F.col("weight") > 0)
    w = Window.orderBy("api_type").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = p.agg(F.sum("weight")).scalar()
    cum = p.withColumn("_hi", F.sum("weight").over(w) / total).withColumn(
        "_lo", F.col("_hi") - F.col("weight") / total
    )
    b = F.lit(WEIGHT_BUCKETS)
    return cum.withColumn(
        "bucket",
        F.explode(F.sequence(F.floor(F.col("_lo") * b).cast("int"),
                             F.least(F.ceil(F.col("_hi") * b).cast("int") - 1, b - 1))),
    )


def synthetic_calls(spark: SparkSession, profiles: DataFrame, n: int, seed: int = 42,
                    start: dt.datetime = DEFAULT_START, end: dt.datetime = DEFAULT_END,
                    partitions: int | None = None) -> DataFrame:
    """``(call_id, event_ts, api_type, millis)`` drawn from ``profiles``.

    Profiles are a small parameter table (one row per API); the interval
    table is at most ``WEIGHT_BUCKETS + rows`` rows and broadcast after a size
    check.
    """
    seconds = int((end - start).total_seconds())
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)
    rid = F.col("id")
    base = ids.select(
        rid.alias("call_id"),
        F.timestamp_add(
            "SECOND",
            F.floor(uniform(seed, "time", rid) * F.lit(seconds)).cast("bigint"),
            F.lit(start).cast("timestamp_ntz"),
        ).alias("event_ts"),
        uniform(seed, "api", rid).alias("_u"),
        standard_normal(seed, "millis", rid).alias("_z"),
    ).withColumn("bucket", F.floor(F.col("_u") * F.lit(WEIGHT_BUCKETS)).cast("int"))
    intervals = broadcast_if_small(
        weight_intervals(profiles).select(
            "bucket", "_lo", "_hi", "api_type", "mu", "sigma", "morning_shift", "december_shift"
        )
    )
    # The last interval is closed at 1 so that rounding of the cumulative sum loses no draw.
    picked = base.join(intervals, "bucket").where(
        (F.col("_u") >= F.col("_lo")) & ((F.col("_u") < F.col("_hi")) | (F.col("_hi") >= 1.0 - 1e-12))
    )
    hour = F.hour("event_ts")
    m = (
        F.col("mu")
        + F.when((hour >= 6) & (hour < 12), F.col("morning_shift")).otherwise(F.lit(0.0))
        + F.when(F.month("event_ts") == 12, F.col("december_shift")).otherwise(F.lit(0.0))
    )
    return picked.select(
        "call_id", "event_ts", "api_type",
        F.floor(F.exp(m + F.col("sigma") * F.col("_z"))).cast("bigint").alias("millis"),
        m.alias("expected_log_ms"),
    )


def synthetic_log(spark: SparkSession, profiles: DataFrame, n: int, seed: int = 42,
                  start: dt.datetime = DEFAULT_START, end: dt.datetime = DEFAULT_END) -> DataFrame:
    """Synthetic raw log lines ``(event_ts, EventDate, EventComments)``."""
    calls = synthetic_calls(spark, profiles, n, seed, start, end)
    return render_log_lines(calls).select("event_ts", "EventDate", "EventComments")


def planted_pattern_check(calls: DataFrame) -> DataFrame:
    """Per (API, December?, morning?) cell: calls, exact median and the planted ``exp(m)``."""
    hour = F.hour("event_ts")
    cells = calls.select(
        "api_type",
        (F.month("event_ts") == 12).alias("december"),
        ((hour >= 6) & (hour < 12)).alias("morning"),
        "millis", "expected_log_ms",
    )
    hist = cells.groupBy("api_type", "december", "morning", "millis").agg(
        F.count(F.lit(1)).alias("n"), F.max("expected_log_ms").alias("m")
    )
    return hist.groupBy("api_type", "december", "morning").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.percentile(F.col("millis"), F.lit(0.5), F.col("n")).alias("median_ms"),
        F.exp(F.max("m")).alias("expected_ms"),
    )
