"""Export jobs: calls and raw lines to CSV logs, and the year-over-year grid as JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millistat.operators import grids
from millistat.session import checkpoint_dir, job_dir
from millistat.sources.csv_blocks import read_large_log_files
from millistat.sources.csv_files import render_log_lines, write_sorted_csv
from millistat.sources.csv_text import LOG_FIELDS
from millistat.sources.tables import read_feed_calls, read_log_lines
from millistat.sources.versioned import new_snapshot_path


def number_sorted(df: DataFrame, order_by: str) -> DataFrame:
    """Sort by ``order_by`` and number the rows 1..n as ``position``, without one big task.

    ``orderBy`` range-partitions the rows; each row gets its partition id and
    index within the partition, the per-partition counts (one row per
    partition) give each partition's offset, and the result is checkpointed
    so that writing and numbering see the very same order.
    """
    checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(order_by).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint()
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    numbered = tagged.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
    pos = (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint")
    return numbered.withColumn("position", pos).drop("_part", "_mid", "_offset", "_first")


def export_calls_csv(calls: DataFrame, path: str) -> DataFrame:
    """Write calls as a CSV log at ``path`` in event-time order; return the numbered lines."""
    lines = render_log_lines(calls).select("event_ts", "EventDate", "EventComments")
    numbered = number_sorted(lines, "event_ts")
    write_sorted_csv(numbered.sortWithinPartitions("position"), path)
    return numbered.select("position", "EventDate", "EventComments")


def csv_log_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render the call feed as a CSV log, written in event-time order."""
    path = new_snapshot_path(spark, job_dir(spark, "csv_export", tables_dir))
    return export_calls_csv(read_feed_calls(spark, tables_dir), path)


#: Lines exactly as delivered, with an empty text as null, as a CSV file cannot tell them apart.
LOG_ARCHIVE_SQL = """
SELECT nullif(EventDate, '') AS EventDate, nullif(EventComments, '') AS EventComments FROM latency_log
"""


def log_archive_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the raw log as CSV files, stack traces over many lines included, and load the archive again.

    Every line comes back as it was delivered, so a log can move between
    systems as plain files and be reported on there.
    """
    path = new_snapshot_path(spark, job_dir(spark, "log_archive", tables_dir))
    write_sorted_csv(read_log_lines(spark, tables_dir), path)
    return read_large_log_files(spark, path).select(*LOG_FIELDS)


def grid_json(grid: DataFrame) -> DataFrame:
    """One JSON object per grid row, keys in order, a missing median written as null."""
    body = F.struct("api_type", "year", "month_num", "median_ms")
    return grid.select(
        "api_type", "year", "month_num",
        F.to_json(body, {"ignoreNullFields": "false"}).alias("json"),
    )


def grid_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the observed year-over-year grid as JSON lines and return them."""
    out = grid_json(grids.yoy_grid_observed(read_feed_calls(spark, tables_dir)))
    path = new_snapshot_path(spark, job_dir(spark, "grid_json", tables_dir))
    out.select("json").write.mode("errorifexists").text(path)
    written = spark.read.text(path).withColumnRenamed("value", "json")
    key = F.from_json("json", "api_type string, year int, month_num int")
    return written.select(key["api_type"].alias("api_type"), key["year"].alias("year"),
                          key["month_num"].alias("month_num"), "json")
