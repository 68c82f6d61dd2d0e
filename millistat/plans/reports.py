"""The two report jobs over raw log lines.

Both parse the log once and reduce it to one *value histogram*
``(event_date, frame_idx, api_type, millis, n)``, which is checkpointed to
the shared checkpoint folder.  Every section is then rolled up from that
histogram, so the raw lines are read and parsed a single time however many
sections are written, and a lost executor never forces a re-parse.

First report (phrase grammar): daily median, minimum and maximum per API;
monthly median; the year-over-year grid over observed years and the year
list; the clock time-frame grid over the full date spine; the API list with
ordinals.  Returns the dataset summary.

Second report (tokens grammar): daily median per API over observed days;
year-over-year median with month names; median per day, named frame and
API; the slowest-days table.  Returns the five slowest days per API.

Sections are written as parquet (nulls stay nulls) under one new run folder
per run; ``fmt="json"`` writes JSON lines with null fields kept instead.  A run
counts once its folder lists its sections, which is written last:
:func:`latest_report` never returns a run that was stopped half-way.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millistat.functions.calendar import NAMED_FRAME_LABELS, frame_label, month_name, with_calendar
from millistat.functions.grammar import PHRASE, TOKENS
from millistat.operators import grids, topk
from millistat.operators.calls import parse_log_lines
from millistat.operators.catalogue import ordinals, summary_labels
from millistat.operators.stats import histogram_stats, latency_histogram, rollup_histogram
from millistat.session import checkpoint_dir, job_dir
from millistat.sources.tables import read_log_lines
from millistat.sources.versioned import latest_snapshot, new_snapshot_path

HIST_KEYS = ["event_date", "frame_idx", "api_type"]


def log_histogram(lines: DataFrame, grammar: str) -> DataFrame:
    """Parse log lines once into a checkpointed value histogram by (day, frame, API)."""
    checkpoint_dir(lines.sparkSession)
    calls = with_calendar(parse_log_lines(lines, grammar))
    return latency_histogram(calls, HIST_KEYS).checkpoint()


def _stats(hist: DataFrame, keys, which=("median",)) -> DataFrame:
    if "month_start" in keys or "year" in keys:
        hist = hist.withColumn("month_start", F.trunc("event_date", "month")).withColumn(
            "year", F.year("event_date")
        ).withColumn("month_num", F.month("event_date"))
    return histogram_stats(rollup_histogram(hist, keys), keys, which)


def _write(df: DataFrame, run: str, name: str, fmt: str = "parquet") -> None:
    w = df.write.mode("errorifexists").format(fmt)
    if fmt == "json":
        w = w.option("ignoreNullFields", "false")
    w.save(f"{run}/{name}")


def _write_all(sections: dict[str, DataFrame], run: str, fmt: str) -> None:
    """Write sections concurrently, each a small job over the same checkpointed histogram, and then their list."""
    with ThreadPoolExecutor(max_workers=max(1, len(sections))) as pool:
        for f in [pool.submit(_write, df, run, name, fmt) for name, df in sections.items()]:
            f.result()
    spark = next(iter(sections.values())).sparkSession
    spark.createDataFrame([(name,) for name in sorted(sections)], "section string").coalesce(1).write.mode("append").text(run)


def latest_report(spark: SparkSession, tables_dir: str, report: str) -> str | None:
    """Folder of the newest whole run of ``report_a`` or ``report_b`` over these tables, if there is one."""
    return latest_snapshot(spark, job_dir(spark, report, tables_dir))


def histogram_summary(hist: DataFrame) -> DataFrame:
    s = hist.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("records"),
        F.count_distinct("api_type").alias("apis"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
    return summary_labels(s)


def report_a_sections(hist: DataFrame) -> dict[str, DataFrame]:
    """All first-report sections from a (day, frame, API) value histogram."""
    daily = _stats(hist, ["event_date", "api_type"], ("median", "min", "max"))
    monthly = _stats(hist, ["month_start", "api_type"])
    yoy = _stats(hist, ["api_type", "year", "month_num"])
    frames = _stats(hist, HIST_KEYS)
    years = hist.select(F.year("event_date").alias("year")).distinct()
    return {
        "daily": daily,
        "monthly": monthly,
        "yoy": grids.fill_months_observed(yoy).select("api_type", "year", "month_num", "median_ms"),
        "yoy_years": ordinals(years, "year", 8),
        "timeframe": grids.fill_timeframes(frames),
        "apis": ordinals(hist.select("api_type").distinct(), "api_type", 12),
    }


def report_a_job(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Run the first report over ``latency_log``; write its sections; return the summary."""
    hist = log_histogram(read_log_lines(spark, tables_dir), PHRASE)
    run = new_snapshot_path(spark, job_dir(spark, "report_a", tables_dir))
    summary = histogram_summary(hist)
    _write_all({**report_a_sections(hist), "summary": summary}, run, fmt)
    return spark.read.schema(summary.schema).format(fmt).load(f"{run}/summary")


def report_b_sections(hist: DataFrame) -> dict[str, DataFrame]:
    """All second-report sections from a (day, frame, API) value histogram."""
    daily = _stats(hist, ["event_date", "api_type"], ("median", "max"))
    yoy = _stats(hist, ["api_type", "year", "month_num"]).select(
        "api_type", "year", "month_num", month_name("month_num").alias("month_name"), "median_ms"
    )
    frames = _stats(hist, HIST_KEYS).select(
        "event_date", "frame_idx", frame_label("frame_idx", NAMED_FRAME_LABELS).alias("time_window"),
        "api_type", "median_ms",
    )
    slowest = topk.with_position(topk.top_days(daily.select("event_date", "api_type", "max_ms"), 5))
    return {
        "daily_median": daily.select("event_date", "api_type", "median_ms"),
        "yoy_median": yoy,
        "frame_medians": frames,
        "slowest_days": slowest.select("position", "event_date", "api_type", "max_ms", "day_rank"),
    }


def report_b_job(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Run the second report over ``latency_log``; write its sections; return the slowest days."""
    hist = log_histogram(read_log_lines(spark, tables_dir), TOKENS)
    run = new_snapshot_path(spark, job_dir(spark, "report_b", tables_dir))
    sections = report_b_sections(hist)
    ordered = {name: df.orderBy("position") if name == "slowest_days" else df for name, df in sections.items()}
    _write_all(ordered, run, fmt)
    written = spark.read.schema(sections["slowest_days"].schema).format(fmt).load(f"{run}/slowest_days")
    return written.select("event_date", "api_type", "max_ms", "day_rank")


def _tokens_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_calendar(parse_log_lines(read_log_lines(spark, tables_dir), TOKENS))


def report_b_daily_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second report's daily view: exact median per API and observed day."""
    calls = _tokens_calls(spark, tables_dir)
    return histogram_stats(latency_histogram(calls, ["event_date", "api_type"]),
                           ["event_date", "api_type"], ["median"])


def report_b_yoy_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second report's year-over-year view with English month names."""
    keys = ["api_type", "year", "month_num"]
    stats = histogram_stats(latency_histogram(_tokens_calls(spark, tables_dir), keys), keys, ["median"])
    return stats.select("api_type", "year", "month_num", month_name("month_num").alias("month_name"), "median_ms")


def report_b_frame_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second report's time-of-day view: named six-hour frames, observed groups only."""
    stats = histogram_stats(latency_histogram(_tokens_calls(spark, tables_dir), HIST_KEYS), HIST_KEYS, ["median"])
    return stats.select(
        "event_date", "frame_idx", frame_label("frame_idx", NAMED_FRAME_LABELS).alias("time_window"),
        "api_type", "median_ms",
    )
