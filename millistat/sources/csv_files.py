"""CSV log files on storage: read and write.

Reading uses Spark's CSV source with a header and no schema, and doubled
quotes as the escape (the CSV convention).  Header names are trimmed and the
two log columns bound by name, so padded names, swapped columns and extra
columns all work.  Files read together must then share one header; Spark
raises an error otherwise.  With ``whole_files`` each file is parsed as one
document and bound by its own header, and quoted fields may span lines; a file
is then never split, so this is opt-in.

Writing produces a folder of part files with a header, the two log columns
and no index, each part sorted and the parts in event-time order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millistat.sources.csv_text import LOG_FIELDS, csv_records


def read_log_files(spark: SparkSession, paths: str | Sequence[str], whole_files: bool = False) -> DataFrame:
    """Raw log lines ``(EventDate, EventComments)`` from CSV files."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    if whole_files:
        files = spark.read.text(paths, wholetext=True).select(F.col("_metadata.file_path").alias("path"), "value")
        return csv_records(files, "path", "value").select(*LOG_FIELDS)
    raw = spark.read.csv(
        paths, header=True, escape='"', quote='"', enforceSchema=False,
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )
    trimmed = raw.toDF(*[c.strip().lstrip("﻿").strip() for c in raw.columns])
    missing = [f for f in LOG_FIELDS if f not in trimmed.columns]
    if missing:
        raise ValueError(f"log files lack the column(s) {missing}; found {raw.columns}")
    return trimmed.select(*LOG_FIELDS)


def write_log_csv(lines: DataFrame, path: str, order_by: str = "event_ts") -> None:
    """Write ``(EventDate, EventComments)`` as a CSV log folder in ``order_by`` order.

    ``orderBy`` range-partitions the rows, so part ``i`` holds earlier events
    than part ``i + 1`` and no single task sorts everything.
    """
    write_sorted_csv(lines.orderBy(order_by), path)


def write_sorted_csv(lines: DataFrame, path: str) -> None:
    """Write the two log columns in the order the rows have, with outer spaces kept."""
    lines.select(*LOG_FIELDS).write.csv(
        path, mode="errorifexists", header=True, escape='"',
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def render_log_lines(calls: DataFrame) -> DataFrame:
    """Typed calls back to log text: the inverse of parsing by the phrase grammar.

    ``EventDate`` is ``yyyy-MM-dd HH:mm:ss`` (the fraction of a second is
    dropped) in wall-clock time whatever the session's time zone, and
    ``EventComments`` is ``<api_type> time taken millis = <millis>``.
    """
    return calls.select(
        "*",
        F.substring(F.col("event_ts").cast("timestamp_ntz").cast("string"), 1, 19).alias("EventDate"),
        F.format_string("%s time taken millis = %d", F.col("api_type"), F.col("millis")).alias("EventComments"),
    )
