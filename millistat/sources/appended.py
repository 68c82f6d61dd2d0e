"""Parquet tables that only ever grow, partitioned so that a batch touches few folders.

Rows are appended and never rewritten, so nothing is deleted and a job that
stopped can simply run again.  Readers resolve what was appended more than
once: each kind of table below states its rule.

* **Calls by id** (``call_id, event_ts, api_type, millis, version``), in blocks of
  neighbouring ids: the row with the largest version counts.  A batch reads only
  the blocks of its ids and appends only rows that differ from the table.
* **Counts by day** (``run, event_date, api_type, millis, n``), in months: how many
  calls each run of a job added.  A run that is repeated appends the same
  counts again, and one of them counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millistat.session import materialize

#: Ids in one folder of a calls table; a batch of new calls touches the last few folders.
IDS_PER_BLOCK = 50_000_000

CALL_COLUMNS = ["call_id", "event_ts", "api_type", "millis"]
CALLS_SCHEMA = "call_id bigint, event_ts timestamp_ntz, api_type string, millis bigint, version bigint, block bigint"
COUNTS_SCHEMA = "run bigint, event_date date, api_type string, millis bigint, n bigint, month date"


def append(rows: DataFrame, table: str, folder: str) -> None:
    """Append ``rows`` to ``table`` with a subfolder for each value of the column ``folder``."""
    rows.hint("rebalance", folder).write.mode("append").partitionBy(folder).parquet(table)


def touched(rows: DataFrame, column: str) -> list:
    """The distinct values of a partitioning column; as many as there are folders to read."""
    return [r[0] for r in rows.select(column).distinct().collect()]


def newest_calls(calls: DataFrame) -> DataFrame:
    """The row with the largest version of each call id."""
    latest = F.max(F.struct("version", "event_ts", "api_type", "millis")).alias("row")
    return calls.groupBy("call_id").agg(latest).select("call_id", *(F.col("row")[c].alias(c) for c in CALL_COLUMNS[1:]))


def merge_calls(calls: DataFrame, table: str, ids_per_block: int = IDS_PER_BLOCK) -> DataFrame:
    """Merge ``calls``, one row per id, into the table and return the whole table.

    Calls with a new id are added, those with a known id replace it.  Merging the
    same calls again appends nothing.
    """
    spark = calls.sparkSession
    new = materialize(calls.select(*CALL_COLUMNS, F.floor(F.col("call_id") / ids_per_block).alias("block")))
    append(new.withColumn("version", F.lit(0).cast("bigint")).limit(0), table, "block")  # so that a first merge finds a table
    blocks = spark.read.schema(CALLS_SCHEMA).parquet(table).where(F.col("block").isin(touched(new, "block")))
    version = (blocks.agg(F.max("version")).first()[0] or 0) + 1
    known = newest_calls(blocks.join(new.select("call_id"), "call_id", "left_semi"))
    changed = materialize(new.join(known, CALL_COLUMNS, "left_anti"))  # read before the table grows
    append(changed.withColumn("version", F.lit(version).cast("bigint")), table, "block")
    return newest_calls(spark.read.schema(CALLS_SCHEMA).parquet(table))


def add_counts(counts: DataFrame, table: str) -> DataFrame:
    """Append ``counts(run, event_date, api_type, millis, n)``; return the counts of all runs for the same days.

    Only the months of those days are read.
    """
    new = counts.select("run", "event_date", "api_type", "millis", "n", F.trunc("event_date", "month").alias("month"))
    append(new, table, "month")
    days = touched(new, "event_date")
    known = counts.sparkSession.read.schema(COUNTS_SCHEMA).parquet(table).where(
        F.col("month").isin(sorted({d.replace(day=1) for d in days})) & F.col("event_date").isin(days))
    return known.groupBy("run", "event_date", "api_type", "millis").agg(F.max("n").alias("n"))
