"""The daily report, updated each night with the lines that arrived since.

Lines keep arriving for weeks after their calls.  Each night adds the
durations that arrived to a table of counts and publishes new medians for the
days and APIs they belong to, and for no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millistat.functions.calendar import with_calendar
from millistat.functions.grammar import PHRASE
from millistat.operators.calls import parse_log_lines
from millistat.operators.stats import latency_histogram
from millistat.session import job_dir, materialize
from millistat.sources.appended import add_counts, append
from millistat.sources.tables import read_log_lines

REPORT_SCHEMA = "run_date date, event_date date, api_type string, calls bigint, median_ms double, run_month date"
DAY = ["event_date", "api_type"]


def running_medians(counts: DataFrame, nights: DataFrame) -> DataFrame:
    """Exact medians as they stood after each night.

    ``counts(run, event_date, api_type, millis, n)`` says what arrived in each
    run, ``nights(night, event_date, api_type)`` which medians to compute; each
    covers the runs up to its night.  The counts of a day and API are sorted by
    duration once, and each night reads its median from them, so they are not
    repeated for every night.
    """
    seen = counts.groupBy(*DAY).agg(F.sort_array(F.collect_list(F.struct("millis", "run", "n"))).alias("seen"))
    asked = nights.groupBy(*DAY).agg(F.collect_set("night").alias("nights"))

    def known(x: Column) -> Column:
        return F.when(x["run"] <= F.col("night"), x["n"]).otherwise(0)

    def duration_at(place: Column) -> Column:
        start = F.struct(place.alias("left"), F.lit(None).cast("bigint").alias("millis"))
        return F.aggregate("seen", start, lambda s, x: F.when(s["left"] < 0, s).otherwise(
            F.struct((s["left"] - known(x)).alias("left"), x["millis"].alias("millis"))))["millis"].cast("double")

    calls = F.aggregate("seen", F.lit(0).cast("bigint"), lambda total, x: total + known(x))
    middle = duration_at(F.expr("(calls - 1) div 2")) * 0.5 + duration_at(F.expr("calls div 2")) * 0.5
    return seen.join(asked, DAY).select(*DAY, "seen", F.explode("nights").alias("night")).withColumn("calls", calls) \
        .select("night", *DAY, "calls", middle.alias("median_ms"))


def publish_nights(lines: DataFrame, folder: str) -> DataFrame:
    """Add the nights in ``lines`` to the report kept in ``folder``; return the whole report.

    ``lines`` holds everything that was delivered on one or more dates of
    ``ingest_ts``.  Nights are published in order, several at once if several are
    given.  Publishing a night again changes nothing.
    """
    spark = lines.sparkSession
    calls = with_calendar(parse_log_lines(lines, PHRASE, keep=["ingest_ts"])) \
        .withColumn("run", F.unix_date(F.to_date("ingest_ts")).cast("bigint"))
    arrived = materialize(latency_histogram(calls, ["run", *DAY]))
    nights = arrived.select(F.col("run").alias("night"), *DAY).distinct()
    found = running_medians(add_counts(arrived, f"{folder}/counts"), nights)
    run_date = F.date_from_unix_date(F.col("night").cast("int"))
    append(found.select(run_date.alias("run_date"), *DAY, "calls", "median_ms", F.trunc(run_date, "month").alias("run_month")),
           f"{folder}/report", "run_month")
    report = spark.read.schema(REPORT_SCHEMA).parquet(f"{folder}/report")
    last = F.max(F.struct("calls", "median_ms")).alias("row")
    return report.groupBy("run_date", *DAY).agg(last).select("run_date", *DAY, "row.calls", "row.median_ms")


def nightly_report_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every night's update of the daily report over ``latency_log``.

    One row per night, day and API with newly arrived calls: the calls known by
    then and their exact median.
    """
    return publish_nights(read_log_lines(spark, tables_dir), job_dir(spark, "nightly_report", tables_dir))
