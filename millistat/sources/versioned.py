"""Versioned tables: every write is a new folder, numbered after those before it.

A table folder holds ``snapshot-<number>-<id>`` subfolders, each a complete
table.  A folder counts once Spark's job commit has written its
``_SUCCESS`` marker.  A job stopped half-way leaves an uncommitted folder that
readers never see, and its rerun writes a fresh one, so reruns never duplicate
or lose rows.  Nothing is deleted: superseded folders stay until their owner
removes them.
"""

from __future__ import annotations

import uuid
from pyspark.sql import DataFrame, SparkSession

PREFIX = "snapshot-"
MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _number(path: str) -> int:
    return int(path.rpartition("/")[2].split("-")[1])


def _folders(spark: SparkSession, table_dir: str, committed: bool = True) -> list[str]:
    """Snapshot folders of a table in the order of their numbers."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(PREFIX):
            if not committed or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)):
                found.append(f"{table_dir.rstrip('/')}/{name}")
    return sorted(found, key=lambda path: (_number(path), path))


def committed_snapshots(spark: SparkSession, table_dir: str) -> list[str]:
    """Committed snapshot folders of a table, oldest first."""
    return _folders(spark, table_dir)


def latest_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    snaps = committed_snapshots(spark, table_dir)
    return snaps[-1] if snaps else None


def new_snapshot_path(spark: SparkSession, table_dir: str) -> str:
    """The next folder of a table; numbers do not depend on any machine's clock."""
    last = max(map(_number, _folders(spark, table_dir, committed=False)), default=0)
    return f"{table_dir.rstrip('/')}/{PREFIX}{last + 1:015d}-{uuid.uuid4().hex[:12]}"


def write_snapshot(df: DataFrame, table_dir: str, partition_by=(), fmt: str = "parquet",
                   options: dict | None = None) -> str:
    """Write ``df`` as a new snapshot of ``table_dir``; return its folder."""
    path = new_snapshot_path(df.sparkSession, table_dir)
    w = df.write.mode("errorifexists").format(fmt)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return path


LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_latest(spark: SparkSession, table_dir: str, fmt: str = "parquet", schema=None) -> DataFrame | None:
    """The newest committed snapshot of a table, or ``None`` if it has none.

    Partition folders are listed with one listing task per task slot rather
    than one per folder (a date-partitioned table has thousands).
    """
    path = latest_snapshot(spark, table_dir)
    if path is None:
        return None
    r = spark.read.format(fmt)
    if schema is not None:
        r = r.schema(schema)
    before = spark.conf.get(LISTING_PARALLELISM, None)
    spark.conf.set(LISTING_PARALLELISM, str(spark.sparkContext.defaultParallelism))
    try:
        return r.load(path)
    finally:
        if before is None:
            spark.conf.unset(LISTING_PARALLELISM)
        else:
            spark.conf.set(LISTING_PARALLELISM, before)
