"""Readers for the tables the jobs run on.

Tables live as ``<folder>/<name>.parquet``.  Only the needed columns are
selected, so the parquet scan reads just those (and filters reach it as
pushed predicates).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_COLUMNS = ("line_id", "ingest_ts", "EventDate", "EventComments")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def as_wall_clock(df: DataFrame, column: str) -> DataFrame:
    """Make ``column`` a ``TIMESTAMP_NTZ``; zone-less values are kept as written."""
    if dict(df.dtypes).get(column) == "timestamp":
        return df.withColumn(column, F.col(column).cast("timestamp_ntz"))
    return df


def valid_feed_rows(service_calls: DataFrame, where=None) -> DataFrame:
    """Feed rows with ``event_ts``, ``api_type`` and ``millis`` all non-null.

    Copies are kept.  ``where`` is an optional extra predicate (a time range,
    say); it is applied here, at the scan, where parquet can use it.
    """
    calls = as_wall_clock(service_calls, "event_ts").select(
        "call_id", "event_ts", "api_type", "millis"
    )
    cond = F.col("event_ts").isNotNull() & F.col("api_type").isNotNull() & F.col("millis").isNotNull()
    if where is not None:
        cond = cond & where
    return calls.where(cond)


def feed_calls(service_calls: DataFrame, where=None) -> DataFrame:
    """Valid calls of the structured feed, one row per call id.

    A row is a call when ``event_ts``, ``api_type`` and ``millis`` are all
    non-null.  Rows sharing a ``call_id`` are redeliveries of one call.  The
    de-duplication is keyed by the id alone (cheaper to hash and shuffle than
    whole rows) and aggregates map-side first, so copies collapse before the
    shuffle even when one call is repeated very many times.
    """
    return valid_feed_rows(service_calls, where).dropDuplicates(["call_id"])


def read_feed_calls(spark: SparkSession, folder: str, where=None) -> DataFrame:
    """``feed_calls`` of ``<folder>/service_calls.parquet``."""
    return feed_calls(read_table(spark, folder, "service_calls"), where)


def read_feed_rows(spark: SparkSession, folder: str, where=None) -> DataFrame:
    """``valid_feed_rows`` of ``<folder>/service_calls.parquet`` (copies kept)."""
    return valid_feed_rows(read_table(spark, folder, "service_calls"), where)


def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw log lines ``(line_id, ingest_ts, EventDate, EventComments)``."""
    return read_table(spark, folder, "latency_log", LOG_COLUMNS)
