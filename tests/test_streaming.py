"""Streaming jobs: files land in batches, the job stops and restarts, nothing is lost or repeated."""

import datetime as dt
import os
from millistat.plans.latency import daily_stats
from millistat.streaming import jobs


def _land(df, folder, name):
    """Land one batch of files as its own folder under ``folder``."""
    df.write.parquet(os.path.join(folder, name))


def _landed(folder):
    """The stream source over every landed batch."""
    return os.path.join(folder, "*", "*.parquet")


def _lines(spark, rows):
    data = [(i, dt.datetime(2025, 1, 1) + dt.timedelta(minutes=i), d, c) for i, (d, c) in rows]
    return spark.createDataFrame(data, "line_id bigint, ingest_ts timestamp_ntz, EventDate string, EventComments string")


BATCH_1 = [(1, ("2024-01-01 10:00:00", "API 1 time taken millis = 100")),
           (2, ("2024-01-01 11:00:00", "API 1 time taken millis = 300")),
           (3, ("junk", "API 1 time taken millis = 5"))]
# Arrives later: a line three weeks late for 2024-01-01, and a replay of line 1.
BATCH_2 = [(4, ("2024-01-01 12:00:00", "API 1 time taken millis = 200")),
           (5, ("2024-01-01 10:00:00", "API 1 time taken millis = 100")),
           (6, ("2024-01-22 09:00:00", "api 2 Time Taken Millis = 7"))]


def test_log_ingest_restart(spark, scratch):
    src, out = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    os.makedirs(src)
    _land(_lines(spark, BATCH_1), src, "b1")
    first = jobs.log_ingest(spark, _landed(src), out)
    assert sorted(r.line_id for r in first.collect()) == [1, 2]
    _land(_lines(spark, BATCH_2), src, "b2")
    jobs.log_ingest(spark, _landed(src), out)
    again = jobs.log_ingest(spark, _landed(src), out)  # a rerun with nothing new
    assert sorted(r.line_id for r in again.collect()) == [1, 2, 4, 5, 6]


def test_daily_stats_count_late_lines(spark, scratch):
    src, out = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    os.makedirs(src)
    _land(_lines(spark, BATCH_1), src, "b1")
    s1 = {(r.event_date, r.api_type): r.median_ms for r in jobs.daily_stats(spark, _landed(src), out).collect()}
    assert s1 == {(dt.date(2024, 1, 1), "API 1"): 200.0}
    _land(_lines(spark, BATCH_2), src, "b2")
    jobs.daily_stats(spark, _landed(src), out)
    s2 = {(r.event_date, r.api_type): (r.median_ms, r.min_ms, r.max_ms)
          for r in jobs.daily_stats(spark, _landed(src), out).collect()}
    # 100, 300, 200 and the replayed 100: the replay counts again.
    assert s2 == {(dt.date(2024, 1, 1), "API 1"): (150.0, 100, 300),
                  (dt.date(2024, 1, 22), "api 2"): (7.0, 7, 7)}


def test_daily_stats_rewrite_only_touched_days(spark, scratch):
    src, out = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    os.makedirs(src)
    _land(_lines(spark, [*BATCH_1, BATCH_2[2]]), src, "b1")
    jobs.daily_stats(spark, _landed(src), out)
    _land(_lines(spark, BATCH_2[:1]), src, "b2")
    assert jobs.daily_stats(spark, _landed(src), out).count() == 2
    written = spark.read.parquet(os.path.join(out, "table")).where("run = 1")
    assert [(r.event_date, r.median_ms) for r in written.collect()] == [(dt.date(2024, 1, 1), 200.0)]


def test_csv_file_ingest_once(spark, scratch):
    src, out = os.path.join(scratch, "files"), os.path.join(scratch, "job")
    os.makedirs(src)
    text = "EventDate,EventComments\n2024-01-01 00:00:00,API 1 time taken millis = 5\n"
    files = spark.createDataFrame([(1, "logs/a.csv", text)], "file_id bigint, path string, csv_text string")
    _land(files, src, "f1")
    jobs.csv_file_ingest(spark, _landed(src), out)
    jobs.csv_file_ingest(spark, _landed(src), out)
    files2 = spark.createDataFrame([(2, "logs/b.csv", text)], "file_id bigint, path string, csv_text string")
    _land(files2, src, "f2")
    got = jobs.csv_file_ingest(spark, _landed(src), out)
    assert sorted((r.file_id, r.line_no, r.millis) for r in got.collect()) == [(1, 1, 5), (2, 1, 5)]
