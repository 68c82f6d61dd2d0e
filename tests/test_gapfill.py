"""Gap-filling against brute force on hand-built sparse inputs."""

import datetime as dt

from pyspark.sql import functions as F

from millistat.operators import series

D0 = dt.date(2024, 2, 27)


def _day(i):
    return D0 + dt.timedelta(days=i)


# Observed (day offset, frame, API, median): values on the first and last day
# of the span, on adjacent days, a lone day, an API seen in one frame only.
OBSERVED = [
    (0, 0, "API 1", 10.0), (1, 0, "API 1", 11.0), (2, 0, "API 1", 12.5),
    (5, 0, "API 1", 15.0), (3, 2, "API 1", 7.0),
    (4, 3, "API 2", 40.0), (0, 1, "API 3", 1.0), (5, 1, "API 3", 2.0),
]


def _medians(spark, rows):
    data = [(_day(d), f, a, m) for d, f, a, m in rows]
    return spark.createDataFrame(data, "event_date date, frame_idx int, api_type string, median_ms double")


def test_aligned_series_matches_brute_force(spark):
    stats = _medians(spark, OBSERVED).select("api_type", "event_date", "median_ms")
    axis_days = sorted({_day(d) for d, _, _, _ in OBSERVED})
    got = series.align_series(stats, ["api_type"], "event_date", {"values": "median_ms"},
                              lambda c: F.date_format(c, "yyyy-MM-dd"))
    by_api = {r.api_type: r for r in got.collect()}
    assert set(by_api) == {"API 1", "API 2", "API 3"}
    for api, row in by_api.items():
        # Each API has at most one observed value per day in OBSERVED.
        seen = {_day(d): m for d, _, a, m in OBSERVED if a == api}
        assert row.labels == [d.isoformat() for d in axis_days]
        assert row["values"] == [seen.get(d) for d in axis_days]


def test_series_without_values_is_all_null(spark):
    cells = spark.createDataFrame([(0, "API 1"), (1, "API 1"), (0, "API 2")], "frame_idx int, api_type string")
    stats = _medians(spark, [(1, 0, "API 1", 5.0), (3, 0, "API 1", 6.0)])
    axis = F.sequence(F.lit(_day(0)), F.lit(_day(3)))
    got = series.expand_and_align(cells, ["frame_idx", "api_type"], axis, "event_date", stats,
                                  {"values": "median_ms"})
    rows = {(r.frame_idx, r.api_type): r["values"] for r in got.collect()}
    assert rows == {
        (0, "API 1"): [None, 5.0, None, 6.0],
        (1, "API 1"): [None, None, None, None],
        (0, "API 2"): [None, None, None, None],
    }
