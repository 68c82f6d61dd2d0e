"""Synthetic load jobs: generate a reproducible raw log from latency profiles.

``synthetic_log_generation`` writes a CSV log (header ``EventDate,
EventComments``) in event-time order and returns its lines;
``synthetic_planted_patterns`` generates calls and measures, per (API,
December?, morning?) cell, whether the planted medians are recovered.
Both read ``latency_profiles`` from the table folder; ``n`` sets the size,
so the same jobs serve a smoke test and a load test of any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millistat.plans.export import number_sorted
from millistat.session import job_dir
from millistat.sources.synthetic import DEFAULT_END, DEFAULT_START, planted_pattern_check, synthetic_calls, synthetic_log
from millistat.sources.tables import read_table
from millistat.sources.versioned import new_snapshot_path


def synthetic_log_generation(spark: SparkSession, tables_dir: str, n: int = 1_000_000, seed: int = 42,
                             start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Write ``n`` synthetic log lines as a CSV log in event-time order; return them numbered."""
    profiles = read_table(spark, tables_dir, "latency_profiles")
    numbered = number_sorted(synthetic_log(spark, profiles, n, seed, start, end), "event_ts")
    path = new_snapshot_path(spark, job_dir(spark, "synthetic_log", tables_dir))
    (
        numbered.sortWithinPartitions("position").select("EventDate", "EventComments")
        .write.mode("errorifexists").option("header", True).option("escape", '"').csv(path)
    )
    return numbered.select("position", "EventDate", "EventComments")


def synthetic_planted_patterns(spark: SparkSession, tables_dir: str, n: int = 1_000_000,
                               seed: int = 42) -> DataFrame:
    """Per (API, December?, morning?) cell: calls, exact median and the planted ``exp(m)``."""
    profiles = read_table(spark, tables_dir, "latency_profiles")
    return planted_pattern_check(synthetic_calls(spark, profiles, n, seed))
