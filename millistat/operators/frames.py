"""Caller-defined time-of-day frame schemes.

A scheme is a set of half-open hour ranges ``[start_hour, end_hour)`` that
cover the day once.  Rather than a range join, each scheme is expanded to
its 24 ``(hour -> frame)`` rows, so assigning calls to frames is an
equi-join on the hour against a table of at most 24 rows per scheme.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millistat.operators.joins import broadcast_if_small
from millistat.operators.stats import histogram_stats, latency_histogram, rollup_histogram


def hour_map(schemes: DataFrame) -> DataFrame:
    """``(scheme, hour, frame_idx, label)``: the frame of every hour, per scheme.

    A frame whose end is before its start runs past midnight.
    """
    s = schemes.select("scheme", "frame_idx", "start_hour", "end_hour", "label").distinct()
    s = s.where(F.col("end_hour") != F.col("start_hour"))
    end = F.col("end_hour") + F.when(F.col("end_hour") < F.col("start_hour"), 24).otherwise(0)
    return s.select(
        "scheme", "frame_idx", "label",
        F.explode(F.sequence(F.col("start_hour"), end - 1)).alias("hour"),
    ).withColumn("hour", F.pmod("hour", F.lit(24)))


def assign_frames(calls: DataFrame, schemes: DataFrame) -> DataFrame:
    """Each call once per scheme, with the frame holding its wall-clock hour."""
    hours = broadcast_if_small(hour_map(schemes))
    return calls.withColumn("hour", F.hour("event_ts")).join(hours, "hour")


def custom_frame_medians(calls: DataFrame, schemes: DataFrame) -> DataFrame:
    """Median per (scheme, day, frame, API) for every scheme, observed groups only.

    The calls are reduced once to an hourly value histogram; each scheme then
    rolls its frames up from that histogram, so extra schemes cost histogram
    rows, not call rows.
    """
    hist = latency_histogram(
        calls.select(F.col("event_ts").cast("date").alias("event_date"),
                     F.hour("event_ts").alias("hour"), "api_type", "millis"),
        ["event_date", "hour", "api_type"],
    )
    hours = broadcast_if_small(hour_map(schemes))
    framed = hist.join(hours, "hour")
    keys = ["scheme", "event_date", "frame_idx", "label", "api_type"]
    stats = histogram_stats(rollup_histogram(framed, keys), keys, ["median"])
    return stats.select("scheme", "event_date", "frame_idx", "label", "api_type", "median_ms")
