import datetime as dt
import os

from pyspark.sql import functions as F

from millistat.plans import sql
from millistat.plans.nightly import nightly_report_runs, publish_nights, running_medians

from helpers import duck, plan_of, same_as_sql, shuffles

DAY, OLD = "2024-03-01 10:00:00", "2024-02-20"


def _lines(spark, rows):
    data = [(i, dt.datetime.fromisoformat(t), d, c) for i, (t, d, c) in enumerate(rows)]
    return spark.createDataFrame(data, "line_id bigint, ingest_ts timestamp_ntz, EventDate string, EventComments string")


def _call(api, millis):
    return f"API {api} time taken millis = {millis}"


NIGHTS = [
    ("2024-03-01 11:00:00", DAY, _call(1, 100)),
    ("2024-03-01 12:00:00", DAY, _call(1, 300)),
    ("2024-03-01 12:00:00", DAY, _call(2, 5)),
    ("2024-03-01 12:00:00", DAY, "no call"),
    ("2024-03-02 00:00:00", DAY, _call(1, 100)),  # a replay counts again
    ("2024-03-04 09:00:00", OLD, _call(1, 7)),
    ("2024-03-04 09:00:00", DAY, _call(1, 900)),
]


def _report(df):
    return sorted((str(r.run_date), str(r.event_date), r.api_type, r.calls, r.median_ms) for r in df.collect())


EXPECTED = [
    ("2024-03-01", "2024-03-01", "API 1", 2, 200.0),
    ("2024-03-01", "2024-03-01", "API 2", 1, 5.0),
    ("2024-03-02", "2024-03-01", "API 1", 3, 100.0),
    ("2024-03-04", "2024-02-20", "API 1", 1, 7.0),
    ("2024-03-04", "2024-03-01", "API 1", 4, 200.0),
]


def test_nights_one_by_one_or_together(spark, scratch):
    lines = _lines(spark, NIGHTS)
    assert _report(publish_nights(lines, os.path.join(scratch, "together"))) == EXPECTED
    folder = os.path.join(scratch, "single")
    for night in ("2024-03-01", "2024-03-02", "2024-03-02", "2024-03-03", "2024-03-04", "2024-03-01"):  # two of them again
        report = publish_nights(lines.where(F.to_date("ingest_ts") == night), folder)
    assert _report(report) == EXPECTED


def test_matches_the_whole_log_each_night(spark, scratch, sf001):
    got = nightly_report_runs(spark, sf001)
    same_as_sql(got, duck(sf001), sql.NIGHTLY_REPORT_RUNS_SQL)
    assert _report(nightly_report_runs(spark, sf001)) == _report(got)


def test_counts_are_not_repeated_for_every_night_in_a_shuffle(spark):
    counts = spark.createDataFrame([(1, dt.date(2024, 3, 1), "API 1", 5, 2), (2, dt.date(2024, 3, 1), "API 1", 8, 2)],
                                   "run bigint, event_date date, api_type string, millis bigint, n bigint")
    found = running_medians(counts, counts.select(F.col("run").alias("night"), "event_date", "api_type"))
    assert sorted((r.night, r.calls, r.median_ms) for r in found.collect()) == [(1, 2, 5.0), (2, 4, 6.5)]
    plan = plan_of(running_medians(counts, counts.select(F.col("run").alias("night"), "event_date", "api_type")))
    nights = next(i for i, line in enumerate(plan) if "Generate explode(nights" in line)
    assert shuffles(plan[:nights]) == 0 < shuffles(plan[nights:])
