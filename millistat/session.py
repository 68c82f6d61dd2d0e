"""Session helpers: building a session and locating the shared work folder.

Jobs that write tables or keep streaming checkpoints put them under one
shared folder.  It is read from the session, in this order:

1. ``spark.millistat.workDir`` if set;
2. ``<spark.checkpoint.dir>/millistat`` (the folder the cluster names for
   reliable checkpoints), which must be on shared storage on a cluster.

When neither is set and Spark runs in local mode, a fresh local folder is
created and registered as the checkpoint folder.  On a cluster with neither
setting a clear error is raised instead, because a machine-local folder
would not survive the loss of an executor.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.millistat.workDir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "millistat", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    Adaptive execution re-plans joins, coalesces small shuffle partitions and
    splits skewed ones at run time; the UI is off for batch use.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder, registering one for local runs if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or _conf(spark, CHECKPOINT_CONF)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} (or {WORK_DIR_CONF}) to a shared folder; "
            "a machine-local folder does not survive executor loss"
        )
    local = tempfile.mkdtemp(prefix="millistat-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_dir(spark: SparkSession) -> str:
    """Root of the shared folder where jobs keep tables and checkpoints."""
    explicit = _conf(spark, WORK_DIR_CONF)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/millistat"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Folder of one job over one input.

    Runs over the same input share it (so a rerun resumes or supersedes the
    last one); different inputs never mix.
    """
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/{job}/{tag}"


def materialize(df):
    """Compute ``df`` once into the reliable checkpoint folder and return it.

    Used for small intermediate results (observed statistics per day, frame
    and API) that a plan reads several times, such as its bounds, its keys
    and its values.  Without this, every use would repeat the scan and
    shuffles of the raw calls.  The checkpoint also cuts the lineage, so a
    lost executor does not force that work again.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
