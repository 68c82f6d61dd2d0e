import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from millistat.plans import reports
from millistat.plans.views import report_document

from helpers import calls_df, lines_df
from test_stats import BUCKET_LOG


def test_report_document(spark):
    rows = [("1970-01-05 01:00:00", "API 1", 7), ("2024-02-01 13:00:00", "API 1", 10), ("2024-02-01 14:00:00", "API 1", 20),
            ("2026-03-02 00:00:00", "API 2", 5)]
    doc = {(r.section, r.api_type, r.part): json.loads(r.content) for r in report_document(calls_df(spark, rows)).collect()}
    assert doc["axes", None, None] == {
        "days": ["1970-01-05", "2024-02-01", "2026-03-02"], "months": ["Jan 1970", "Feb 2024", "Mar 2026"],
        "first_day": "1970-01-05", "last_day": "2026-03-02"}
    assert doc["daily", "API 1", None] == {"median": [7.0, 15.0, None], "min": [7.0, 10.0, None], "max": [7.0, 20.0, None]}
    assert doc["monthly", "API 2", None] == {"values": [None, None, 5.0]}
    assert doc["yoy", "API 1", 1970]["months"][0] == 7.0 and doc["yoy", "API 1", 2024]["months"][1] == 15.0
    day = (dt.date(2024, 2, 1) - dt.date(1970, 1, 5)).days
    assert doc["timeframe", "API 1", 2] == {"timeframe": "12PM-6PM", "days": [day], "values": [15.0]}
    assert doc["apis", "API 2", None] == {"ordinal": 1, "slot": 1}
    years = sorted((json.loads(r.content)["year"], json.loads(r.content)["ordinal"])
                   for r in report_document(calls_df(spark, rows)).where("section = 'years'").collect())
    assert years == [(1970, 0), (2024, 1), (2026, 2)]


def test_latest_report_is_a_whole_run(spark, scratch, monkeypatch):
    lines_df(spark, BUCKET_LOG).withColumn("ingest_ts", F.lit("2024-01-05").cast("timestamp_ntz")).write.parquet(f"{scratch}/latency_log.parquet")
    assert reports.latest_report(spark, scratch, "report_b") is None
    reports.report_b_job(spark, scratch)
    run = reports.latest_report(spark, scratch, "report_b")
    assert [r.value for r in spark.read.text(run).orderBy("value").collect()] == [
        "daily_median", "frame_medians", "slowest_days", "yoy_median"]

    def stop(df, run, name, fmt, write=reports._write):
        if name == "yoy_median":
            raise RuntimeError("stopped")
        write(df, run, name, fmt)

    monkeypatch.setattr(reports, "_write", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        reports.report_b_job(spark, scratch)
    assert reports.latest_report(spark, scratch, "report_b") == run
