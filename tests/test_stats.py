import datetime as dt
from millistat.operators.pivot import to_wide
from millistat.operators.stats import latency_stats
from millistat.plans.latency import daily_stats

from helpers import calls_df

d = dt.date

# Every bucket edge, an even-sized group, a duplicate, an empty day, a year
# boundary, text ordering of keys and both reject reasons.
BUCKET_LOG = [
    ("2023-12-30 00:00:00", "API 1 time taken millis = 100"),
    ("2023-12-30 05:59:59", "API 1 time taken millis = 201"),
    ("2023-12-30 06:00:00", "API 1 time taken millis = 900"),
    ("2023-12-31 11:59:59", "API 1 time taken millis = 50"),
    ("2023-12-31 12:00:00", "API 2 time taken millis = 1000"),
    ("2024-01-02 17:59:59", "API 1 time taken millis = 300"),
    ("2024-01-02 18:00:00", "API 10 time taken millis = 70"),
    ("2024-01-02 18:00:00", "API 10 time taken millis = 70"),
    ("2024-01-02 23:59:59", "API 10 time taken millis = 10"),
    ("not-a-date", "API 1 time taken millis = 5"),
    ("2024-02-01 10:00:00", "heartbeat"),
]


def test_keys_stay_verbatim(spark):
    rows = [("2024-01-01 00:00:00", k, 1) for k in ["API 3", "api 3", "API 3 ", "API 03", "API  3"]]
    assert daily_stats(calls_df(spark, rows)).count() == 5
    wide = to_wide(daily_stats(calls_df(spark, rows)), "event_date", "median_ms")
    assert len(wide.columns) == 6
