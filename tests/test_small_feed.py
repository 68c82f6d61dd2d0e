"""Jobs over a feed of a few calls, with results worked out by hand."""

import datetime as dt

import pytest

from millistat.operators import frames
from millistat.plans import latency, views

from helpers import calls_df

CALLS = [
    ("2024-01-31 23:30:00", "API 1", 10), ("2024-01-31 23:59:59", "API 1", 30), ("2024-01-01 00:00:00", "API 1", 40),
    ("2024-02-01 00:00:00", "API 1", 7), ("2024-02-29 05:00:00", "API 2", 100), ("2024-02-29 05:59:00", "API 2", 201),
]


@pytest.fixture()
def feed(spark, scratch):
    calls = calls_df(spark, CALLS)
    calls.union(calls.limit(2)).write.parquet(f"{scratch}/service_calls.parquet")  # two calls are delivered twice
    return scratch


def test_monthly_pivot(spark, feed):
    wide = views.monthly_pivot(spark, feed)
    assert wide.columns == ["month_start", "API 1", "API 2"]
    assert [tuple(r) for r in wide.collect()] == [(dt.date(2024, 1, 1), 30.0, None), (dt.date(2024, 2, 1), 7.0, 150.5)]


def test_monthly_extremes(spark, feed):
    got = {(r.month_start.month, r.api_type): (r.min_ms, r.max_ms) for r in latency.monthly_min_max(spark, feed).collect()}
    assert got == {(1, "API 1"): (10, 40), (2, "API 1"): (7, 7), (2, "API 2"): (100, 201)}


def test_hourly_median(spark, feed):
    got = {(r.event_date.isoformat(), r.hour, r.api_type): r.median_ms for r in latency.hourly_median(spark, feed).collect()}
    assert got == {("2024-01-31", 23, "API 1"): 20.0, ("2024-01-01", 0, "API 1"): 40.0,
                   ("2024-02-01", 0, "API 1"): 7.0, ("2024-02-29", 5, "API 2"): 150.5}


def test_frames_past_midnight(spark):
    schemes = spark.createDataFrame(
        [("shifts", 0, 6, 22, "day"), ("shifts", 1, 22, 6, "night")],
        "scheme string, frame_idx int, start_hour int, end_hour int, label string")
    hours = {r.hour: r.label for r in frames.hour_map(schemes).collect()}
    assert hours == {h: "day" if 6 <= h < 22 else "night" for h in range(24)}
    got = {(r.event_date.isoformat(), r.label, r.api_type): r.median_ms
           for r in frames.custom_frame_medians(calls_df(spark, CALLS), schemes).collect()}
    assert got == {("2024-01-31", "night", "API 1"): 20.0, ("2024-01-01", "night", "API 1"): 40.0,
                   ("2024-02-01", "night", "API 1"): 7.0, ("2024-02-29", "night", "API 2"): 150.5}
