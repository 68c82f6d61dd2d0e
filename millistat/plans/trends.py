"""Is an API slower than usual, since when, and is load the reason?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millistat.functions.calendar import frame_index
from millistat.operators.joins import broadcast_if_small
from millistat.operators.stats import COUNT, MEDIAN, histogram_stats, latency_histogram, latency_stats, rollup_histogram
from millistat.session import materialize
from millistat.sources.tables import read_feed_calls

MINUTE = 60_000_000
DAY = ["event_date", "api_type"]


def _daily_histogram(calls: DataFrame) -> DataFrame:
    return materialize(latency_histogram(calls.withColumn("event_date", F.col("event_ts").cast("date")), DAY))


def baseline_check(calls: DataFrame, days: int = 28) -> DataFrame:
    """Each API's daily median against the median of all its calls of the ``days`` calendar days before.

    ``ratio`` above 1 means slower than usual.  Every day's durations are counted
    once and shuffled to the one or two periods of ``days`` days that hold the
    following days.  Only there are they handed on to each of those days on which
    the API has calls.
    """
    hist = _daily_histogram(calls)
    own = materialize(histogram_stats(hist, DAY, [MEDIAN]))

    def period(day: Column) -> Column:
        return F.floor(F.unix_date(day) / days)

    near, keys = ["api_type", "period"], [*DAY, "period"]
    periods = F.sequence(period(F.date_add("event_date", 1)), period(F.date_add("event_date", days)))
    earlier = hist.select("api_type", "millis", "n", F.col("event_date").alias("counted"), F.explode(periods).alias("period"))
    asked = own.select(*DAY, period(F.col("event_date")).alias("period"))
    # A fixed number of partitions isn't merged by adaptive execution, which doesn't see how many rows these become.
    partitions = int(hist.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    before = earlier.repartition(partitions, *near).join(asked, near).where(F.datediff("event_date", "counted").between(1, days))
    usual = histogram_stats(rollup_histogram(before, keys), keys, [COUNT, MEDIAN], together=near).select(
        *DAY, F.col("calls").alias("usual_calls"), F.col("median_ms").alias("usual_ms"))
    return own.join(usual, DAY, "left").select(
        *DAY, "median_ms", F.coalesce("usual_calls", F.lit(0).cast("bigint")).alias("usual_calls"), "usual_ms",
        (F.col("median_ms") / F.nullif("usual_ms", F.lit(0.0))).alias("ratio"))


def level_shifts(calls: DataFrame) -> DataFrame:
    """The day from which each API became slower or faster for good, by Pettitt's test on its daily medians.

    A day's score counts the pairs of an earlier and a later day in which the
    later one is slower, minus those in which it is faster.  Pairs within either
    side cancel out, so the score is a running sum over each day's standing
    among all days, and no pairs are made.  APIs with a single day have no row.
    """
    hist = _daily_histogram(calls)
    of_api = Window.partitionBy("api_type")
    slower = of_api.orderBy("median_ms")
    n, ties = F.count("*").over(of_api), F.count("*").over(Window.partitionBy("api_type", "median_ms"))
    standing = 2 * (F.rank().over(slower) - 1) + ties - n  # days that are faster minus days that are slower
    earlier = of_api.orderBy("event_date").rowsBetween(Window.unboundedPreceding, -1)
    scored = histogram_stats(hist, DAY, [MEDIAN]).select(*DAY, n.alias("days"), standing.alias("standing")) \
        .withColumn("score", -F.sum("standing").over(earlier)).where("score is not null")
    best = F.max_by(F.struct("event_date", "score", "days"), F.struct(F.abs("score"), -F.unix_date("event_date")))
    shifts = materialize(scored.groupBy("api_type").agg(best.alias("best")).select(
        "api_type", F.col("best.event_date").alias("shift_date"), "best.score", "best.days"))
    sides = hist.join(broadcast_if_small(shifts.select("api_type", "shift_date")), "api_type") \
        .withColumn("after", F.col("event_date") >= F.col("shift_date"))
    levels = histogram_stats(rollup_histogram(sides, ["api_type", "after"]), ["api_type", "after"], [MEDIAN]) \
        .groupBy("api_type").agg(F.max(F.when(~F.col("after"), F.col("median_ms"))).alias("before_ms"),
                                 F.max(F.when(F.col("after"), F.col("median_ms"))).alias("after_ms"))
    score, days = F.col("score").cast("double"), F.col("days").cast("double")
    p_value = F.least(F.lit(1.0), 2 * F.exp(-6 * score * score / (days * days * days + days * days)))
    return shifts.join(levels, "api_type").select(
        "api_type", "shift_date", "score", p_value.alias("p_value"), "before_ms", "after_ms")


def _micros(ts: str) -> Column:
    """A wall-clock time as microseconds, without any time zone."""
    seconds = F.unix_date(F.col(ts).cast("date")).cast("bigint") * 86_400 + F.hour(ts) * 3600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")


def medians_by_load(calls: DataFrame) -> DataFrame:
    """Median duration per API, six-hour frame and load: the calls of all APIs in the hour before a call.

    The hour before is 60 whole minutes, plus the calls earlier in the call's own
    minute, minus those of the first of the 60 minutes that are more than an hour
    back.  So calls only meet those of two minutes, and minutes are summed up from
    their counts.
    """
    calls = materialize(calls.select("api_type", "millis", frame_index(F.hour("event_ts")).alias("frame_idx"),
                                     _micros("event_ts").alias("at")))
    moments = materialize(calls.groupBy("at").agg(F.count("*").alias("n")))
    minute = F.floor(F.col("at") / MINUTE)
    minutes = moments.groupBy(minute.alias("minute")).agg(F.sum("n").alias("n"))
    hour = minutes.select(F.explode(F.sequence(F.col("minute") + 1, F.col("minute") + 60)).alias("minute"), "n") \
        .join(minutes.select("minute"), "minute", "left_semi").groupBy("minute").agg(F.sum("n").alias("hour"))
    events = moments.select("at", "n", F.lit(True).alias("own")).union(
        moments.select(F.col("at") + 60 * MINUTE, -F.col("n"), F.lit(False))).withColumn("minute", minute)
    earlier = Window.partitionBy("minute").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    near = events.withColumn("near", F.coalesce(F.sum("n").over(earlier), F.lit(0))).where("own")
    load = near.join(hour, "minute", "left").select("at", (F.coalesce("hour", F.lit(0)) + F.col("near")).alias("load"))
    return latency_stats(calls.join(load, "at"), ["api_type", "frame_idx", "load"], [COUNT, MEDIAN])


def traffic_profile(calls: DataFrame) -> DataFrame:
    """Each API's share of all calls and the log-normal model of its durations, as load generators take it.

    ``mu`` and the shifts for hours 6 to 11 and for December are the least-squares
    fit of ln(millis) over calls above 0 ms, ``sigma`` the spread around it.  Two
    yes-or-no variables need only their covariances, so one aggregation is
    enough.  If the calls can't tell the shifts apart, both are 0.
    """
    above = F.col("millis") > 0
    y = F.when(above, F.ln("millis"))
    m = F.when(above, F.hour("event_ts").between(6, 11).cast("double"))
    d = F.when(above, (F.month("event_ts") == 12).cast("double"))
    found = materialize(calls.select("api_type", y.alias("y"), m.alias("m"), d.alias("d")).groupBy("api_type").agg(
        F.count("*").alias("calls"), F.size(F.collect_set(2 * F.col("m") + F.col("d"))).alias("cells"),
        F.avg("y").alias("y"), F.avg("m").alias("m"), F.avg("d").alias("d"), F.var_pop("y").alias("yy"),
        F.var_pop("m").alias("mm"), F.var_pop("d").alias("dd"), F.covar_pop("m", "d").alias("md"),
        F.covar_pop("m", "y").alias("my"), F.covar_pop("d", "y").alias("dy")))
    total = found.agg(F.sum("calls")).first()[0] or 1
    fitted = found.withColumn("det", F.when(F.col("cells") > 2, F.expr("mm * dd - md * md"))) \
        .withColumn("a", F.expr("if(y is null, null, coalesce((my * dd - dy * md) / det, 0))")) \
        .withColumn("b", F.expr("if(y is null, null, coalesce((dy * mm - my * md) / det, 0))"))

    def rounded(value: str, name: str) -> Column:
        return F.round(F.expr(value), 4).alias(name)

    return fitted.select(
        "api_type", (F.col("calls") / total).alias("weight"), rounded("y - a * m - b * d", "mu"),
        rounded("if(yy is null, null, sqrt(greatest(yy - a * my - b * dy, 0)))", "sigma"),
        rounded("a", "morning_shift"), rounded("b", "december_shift"))


def daily_baseline_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each API's median of the day against its calls of the four weeks before."""
    return baseline_check(read_feed_calls(spark, tables_dir))


def latency_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day from which each API's latency changed most lastingly, with its level before and after."""
    return level_shifts(read_feed_calls(spark, tables_dir))


def capacity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each API's median duration by the load of the whole system in the hour before the call."""
    return medians_by_load(read_feed_calls(spark, tables_dir))


def traffic_profile_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each API's share of traffic, log-normal level and spread, and morning and December penalties."""
    return traffic_profile(read_feed_calls(spark, tables_dir))
