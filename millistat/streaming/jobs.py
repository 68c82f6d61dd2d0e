"""Streaming versions of the ingest, upsert and statistics jobs.

Every job function takes the location of its source and returns the final
result read back from its sink, after processing everything available
(``availableNow``).  Run again, a job resumes from its checkpoint: files
already processed are never read twice, and state (de-duplicated call ids,
running aggregates) survives the restart.  To run continuously instead,
pass ``trigger={"processingTime": "1 minute"}`` and keep the returned query.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millistat.functions.calendar import with_calendar
from millistat.functions.grammar import PHRASE
from millistat.operators.calls import parse_log_lines
from millistat.operators.stats import histogram_stats, latency_histogram, rollup_histogram
from millistat.operators.topk import top_days
from millistat.plans.ingest import CALLS_COLUMNS, CALLS_SCHEMA, csv_calls, upsert_calls
from millistat.session import job_dir, materialize
from millistat.sources import appended
from millistat.sources.appended import add_counts, append, newest_calls
from millistat.sources.csv_text import csv_records
from millistat.sources.tables import as_wall_clock, table_path, valid_feed_rows
from millistat.sources.versioned import read_latest, write_snapshot

DAILY_SCHEMA = "run bigint, event_date date, api_type string, median_ms double, min_ms bigint, max_ms bigint, month date"


def stream_parquet(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A file stream over parquet at ``path`` (a folder, a glob or a single file).

    The file source treats a plain path as its partition root, which must be
    a folder; a single file is therefore given as a glob matching just it.
    """
    schema = spark.read.parquet(path).schema
    r = spark.readStream.schema(schema)
    if os.path.isfile(path):
        path = f"{path[:-1]}[{path[-1]}]"
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(path)


def _run(writer, trigger: dict | None):
    t = trigger or {"availableNow": True}
    q = writer.trigger(**t).start()
    if "availableNow" in t or "once" in t:
        q.awaitTermination()
    return q


def append_stream(df: DataFrame, table: str, checkpoint: str, trigger=None):
    """Append a stream to a parquet table through the exactly-once file sink."""
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _run(w.option("path", table), trigger)


def snapshot_stream(df: DataFrame, table: str, checkpoint: str, transform=None, trigger=None,
                    mode: str = "complete"):
    """Write each micro-batch's complete result as a new snapshot of ``table``.

    ``transform`` (a DataFrame function) runs on the batch first, e.g. a
    ranking that streaming cannot express.  Replaying a batch after a
    failure writes the same content again, so the table stays correct.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        write_snapshot(out, table)

    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    return _run(w, trigger)


def log_ingest(spark: SparkSession, source: str, folder: str, trigger=None) -> DataFrame:
    """Stream raw log lines into the calls table (phrase grammar).

    The table is not split by date: late lines would make every micro-batch
    write a small file for each of many dates.
    """
    lines = stream_parquet(spark, source).select("line_id", "EventDate", "EventComments")
    calls = parse_log_lines(lines, PHRASE, keep=["line_id"]).select(*CALLS_COLUMNS)
    append_stream(calls, f"{folder}/table", f"{folder}/_checkpoint", trigger=trigger)
    return spark.read.schema(CALLS_SCHEMA).parquet(f"{folder}/table")


def daily_stats(spark: SparkSession, source: str, folder: str, trigger=None) -> DataFrame:
    """Keep exact daily median, minimum and maximum per API current as lines arrive.

    There is no watermark: a line arriving weeks late still updates its day.
    Each micro-batch adds how often every duration occurred per day and API,
    then computes and appends the days it touched.  Counts carry the number of
    their batch, so a batch replayed after a restart counts once.
    """
    counts, table, keys = f"{folder}/counts", f"{folder}/table", ["event_date", "api_type"]

    def update(batch: DataFrame, batch_id: int) -> None:
        run = F.lit(batch_id).cast("bigint").alias("run")
        known = add_counts(materialize(latency_histogram(batch, keys).select(run, "*")), counts)
        stats = histogram_stats(rollup_histogram(known, keys), keys, ["median", "min", "max"])
        append(stats.select(run, "*", F.trunc("event_date", "month").alias("month")), table, "month")

    lines = stream_parquet(spark, source).select("EventDate", "EventComments")
    calls = with_calendar(parse_log_lines(lines, PHRASE)).select(*keys, "millis")
    _run(calls.writeStream.option("checkpointLocation", f"{folder}/_checkpoint").foreachBatch(update), trigger)
    last = F.max(F.struct("run", "median_ms", "min_ms", "max_ms")).alias("row")
    return spark.read.schema(DAILY_SCHEMA).parquet(table).groupBy(*keys).agg(last).select(
        *keys, "row.median_ms", "row.min_ms", "row.max_ms")


def csv_file_ingest(spark: SparkSession, source: str, folder: str, trigger=None) -> DataFrame:
    """Append the calls of whole CSV files as they land; each file is processed once."""
    files = stream_parquet(spark, source).select("file_id", "csv_text")
    calls = csv_calls(csv_records(files))
    append_stream(calls, f"{folder}/table", f"{folder}/_checkpoint", trigger=trigger)
    return spark.read.parquet(f"{folder}/table")


def feed_upsert(spark: SparkSession, source: str, folder: str, trigger=None) -> DataFrame:
    """Merge the call feed into the calls table continuously, one row per call id.

    Each micro-batch appends only its new and changed calls and keeps no state,
    so a batch replayed after a restart changes nothing.
    """
    table = f"{folder}/table"

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_calls(batch, table)

    rows = as_wall_clock(stream_parquet(spark, source), "event_ts")
    _run(rows.writeStream.option("checkpointLocation", f"{folder}/_checkpoint").foreachBatch(merge), trigger)
    return newest_calls(spark.read.schema(appended.CALLS_SCHEMA).parquet(table))


def slowest_days(spark: SparkSession, source: str, folder: str, k: int = 5, trigger=None) -> DataFrame:
    """Keep each API's k slowest days current as call records stream in.

    The running daily maximum per (API, day) is the streaming state; a
    maximum ignores redelivered copies.  Each batch ranks the current maxima.
    """
    rows = valid_feed_rows(as_wall_clock(stream_parquet(spark, source), "event_ts"))
    day_max = rows.groupBy("api_type", F.col("event_ts").cast("date").alias("event_date")).agg(
        F.max("millis").alias("max_ms")
    )

    def rank(batch: DataFrame) -> DataFrame:
        return top_days(batch, k).select("event_date", "api_type", "max_ms", "day_rank")

    snapshot_stream(day_max, f"{folder}/table", f"{folder}/_checkpoint", rank, trigger)
    return read_latest(spark, f"{folder}/table")


# Jobs over a folder of tables: the stream source is the named table.

def streaming_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``latency_log`` into the typed calls table (phrase grammar), resuming from its checkpoint."""
    src = table_path(tables_dir, "latency_log")
    return log_ingest(spark, src, job_dir(spark, "stream_log_ingest", src))


def streaming_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep daily median, minimum and maximum per API current while ``latency_log`` lines arrive."""
    src = table_path(tables_dir, "latency_log")
    return daily_stats(spark, src, job_dir(spark, "stream_daily_stats", src))


def streaming_csv_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the calls of each ``raw_csv_files`` file once, as files arrive."""
    src = table_path(tables_dir, "raw_csv_files")
    return csv_file_ingest(spark, src, job_dir(spark, "stream_csv_ingest", src))


def streaming_feed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge ``service_calls`` into the calls table continuously, one row per call id."""
    src = table_path(tables_dir, "service_calls")
    return feed_upsert(spark, src, job_dir(spark, "stream_feed_upsert", src))


def streaming_slowest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep each API's five slowest days current as ``service_calls`` records arrive."""
    src = table_path(tables_dir, "service_calls")
    return slowest_days(spark, src, job_dir(spark, "stream_slowest_days", src))
