"""API and time-range selection, for one selection or a table of saved requests.

A saved request keeps a call when its API is selected (``include_apis``
null means every API, an empty list none; ``exclude_apis`` hides keys; keys
match as exact text) and its event time lies in ``[range_start,
range_end)``, a null bound being open.

Answering many requests at once uses only equi-joins:

* Days strictly inside a request's range keep *all* that day's calls, so
  they are answered from a request-independent pre-aggregate keyed by
  (day, API, ...) that is computed once for all requests.  The join key
  includes the calendar month, and each request lists the months its range
  covers (within the data's span), so a pre-aggregate row meets only the
  requests that can keep it.
* Only the (at most two) boundary days of a request need raw calls, and the
  join key includes that day, so no other call is ever paired with the
  request.
* Counts and slowest days are also kept for many days at once, so that a long
  range costs a request no more than a few rows per API.
* The API match is an equi-join on a ``(wildcard, api)`` key: every row
  offers its own key and the wildcard; a request lists its included keys, or
  only the wildcard when it includes every API.

The request side is small and broadcast behind a size check.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millistat.operators.catalogue import date_bounds
from millistat.operators.joins import broadcast_if_small, fits_broadcast
from millistat.operators.stats import latency_stats
from millistat.session import materialize

REQUEST_COLUMNS = ("request_id", "include_apis", "exclude_apis", "range_start", "range_end")


def is_selected(api: Column, include: Column | None = None, exclude: Column | None = None) -> Column:
    """True when ``api`` is kept by an include list (null: all) and an exclude list (null: none)."""
    cond = F.lit(True)
    if include is not None:
        cond = cond & (include.isNull() | F.coalesce(F.array_contains(include, api), F.lit(False)))
    if exclude is not None:
        cond = cond & ~F.coalesce(F.array_contains(exclude, api), F.lit(False))
    return cond


def in_range(ts: Column, start: Column, end: Column) -> Column:
    """Half-open ``[start, end)``; a null bound is open."""
    return (start.isNull() | (ts >= start)) & (end.isNull() | (ts < end))


def select_apis(df: DataFrame, include: Sequence[str] | None = None,
                exclude: Sequence[str] | None = None) -> DataFrame:
    """Keep rows whose ``api_type`` is included (``None``: all) and not excluded."""
    cond = F.lit(True)
    if include is not None:
        cond = cond & (F.col("api_type").isin(list(include)) if include else F.lit(False))
    if exclude:
        cond = cond & ~F.col("api_type").isin(list(exclude))
    return df.where(cond)


def select_range(df: DataFrame, start=None, end=None, column: str = "event_ts") -> DataFrame:
    """Keep rows with ``start <= column < end``; ``None`` is an open bound."""
    c = F.col(column)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (c < F.lit(end).cast("timestamp_ntz"))
    return df.where(cond)


def _row_keys(api: Column) -> Column:
    return F.array(
        F.struct(F.lit(False).alias("w"), api.alias("a")),
        F.struct(F.lit(True).alias("w"), F.lit("").alias("a")),
    )


def _request_keys(include: Column) -> Column:
    wildcard = F.array(F.struct(F.lit(True).alias("w"), F.lit("").alias("a")))
    listed = F.transform(
        F.array_distinct(F.filter(include, lambda x: x.isNotNull())),
        lambda x: F.struct(F.lit(False).alias("w"), x.alias("a")),
    )
    return F.when(include.isNull(), wildcard).otherwise(listed)


Measure = Callable[[DataFrame, Sequence[str]], DataFrame]


def _keyed(requests: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each request once per key that it lists."""
    return requests.select(*REQUEST_COLUMNS, *columns).withColumn("k", F.explode(_request_keys(F.col("include_apis"))))


def _edge_calls(calls: DataFrame, req_k: DataFrame, match: Sequence[str], dedup_by: str | None,
                unit: str = "day") -> DataFrame:
    """The calls that a request keeps on the first and last day (or month) of its range.

    ``calls`` carry their day or month as ``event_date``.
    """
    bounds = F.array_distinct(F.filter(F.array(_unit_of("range_start", unit), _unit_of("range_end", unit)), lambda d: d.isNotNull()))
    edges = req_k.withColumn("event_date", F.explode(bounds))
    small = fits_broadcast(edges)
    if dedup_by:
        # A projection of the checked request rows; a semi-join needs no
        # distinct days on its build side.
        days = edges.select("event_date")
        calls = calls.join(F.broadcast(days) if small else days, "event_date", "left_semi").dropDuplicates([dedup_by])
    return (
        calls.withColumn("k", F.explode(_row_keys(F.col("api_type"))))
        .join(F.broadcast(edges) if small else edges, ["k", "event_date", *match])
        .where(
            is_selected(F.col("api_type"), exclude=F.col("exclude_apis"))
            & in_range(F.col("event_ts"), F.col("range_start"), F.col("range_end"))
        )
    )


def _unit_of(ts: str, unit: str = "day") -> Column:
    """The day, or first day of the month, that a time lies in."""
    day = F.col(ts).cast("date")
    return day if unit == "day" else F.trunc(day, unit)


def per_request(calls: DataFrame, requests: DataFrame, measure: Measure,
                keys: Sequence[str] = (), match: Sequence[str] = (),
                carry: Sequence[str] = (), dedup_by: str | None = None, unit: str = "day",
                finish: Measure | None = None) -> DataFrame:
    """Measures per (request, day, API, keys) over the calls each request keeps.

    ``calls`` has ``event_ts``, ``api_type``, ``millis`` and the ``keys`` and
    ``match`` columns.  ``requests`` has the selection columns, ``match``
    columns (equi-joined to the calls, such as ``grammar``) and ``carry``
    columns copied to the output.  ``measure(df, group_columns)`` aggregates
    raw calls; it runs once on all calls for the inside days and once on the
    boundary-day calls.  Output: ``request_id, *carry, event_date,
    api_type, *keys`` and the measure columns.

    With ``unit`` "month", everything above goes by months instead of days, and
    ``event_date`` is the first day of the month.

    With ``dedup_by``, ``calls`` may hold copies of a call (rows equal in
    that column, and then in every column) and each call counts once.  The
    whole feed is de-duplicated once, for the pre-aggregate; the boundary
    days are first cut from the raw rows (copies share their day) and only
    that small remainder is de-duplicated again.

    ``finish(measures, group_columns)`` turns the measures of each group into its
    final rows, such as a histogram into medians; the ``keys`` are not part of the
    group.  For inside days that is done once for all requests that are equal in
    ``carry``, and not at all for days and APIs that no request keeps.
    """
    calls = calls.withColumn("event_date", _unit_of("event_ts", unit))
    req_k = _keyed(requests, [*match, *carry])
    out_cols = ["request_id", *carry, "event_date", "api_type", *keys]

    distinct_calls = calls.dropDuplicates([dedup_by]) if dedup_by else calls
    pre = measure(distinct_calls, ["event_date", "api_type", *match, *keys])
    measure_cols = [c for c in pre.columns if c not in {"event_date", "api_type", *match, *keys}]
    start_day, end_day = _unit_of("range_start", unit), _unit_of("range_end", unit)
    inside = (start_day.isNull() | (F.col("event_date") > start_day)) & (
        end_day.isNull() | (F.col("event_date") < end_day)
    )
    # The pre-aggregate is read by the join and for the data's first and
    # last day; it is checkpointed once so neither repeats the scan and
    # de-duplication of the calls.
    pre = materialize(pre)
    first, last = date_bounds(pre)
    lo = F.trunc(F.greatest(F.coalesce(start_day, first), first), "month")
    hi = F.trunc(F.least(F.coalesce(end_day, last), last), "month")
    # Up to a row per request and month of the data's span, so its own size is checked.
    req_m = broadcast_if_small(req_k.withColumn(
        "_month", F.explode(F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))))))

    def kept(days: DataFrame) -> DataFrame:
        return (
            days.withColumn("k", F.explode(_row_keys(F.col("api_type"))))
            .withColumn("_month", F.trunc("event_date", "month"))
            .join(req_m, ["k", "_month", *match])
            .where(is_selected(F.col("api_type"), exclude=F.col("exclude_apis")) & inside)
        )

    boundary = measure(_edge_calls(calls, req_k, match, dedup_by, unit), out_cols).select(*out_cols, *measure_cols)
    if not finish:
        return kept(pre).select(*out_cols, *measure_cols).unionByName(boundary)
    day = ["event_date", "api_type", *match]
    # Each row can become one for every value of ``carry``, so there are as many more partitions, which hold less each.
    # Their number is fixed, as adaptive execution would merge them by their size before that.
    partitions = int(pre.sparkSession.conf.get("spark.sql.shuffle.partitions")) * max(1, requests.select(*carry).distinct().count())
    asked = kept(pre.select(*day).distinct().repartition(partitions, *day)).select("request_id", *day, *carry)
    shared = pre.repartition(partitions, *day).join(asked.select(*day, *carry).distinct(), day)
    interior = asked.join(finish(shared, [*day, *carry]), [*day, *carry])
    return interior.unionByName(finish(boundary, ["request_id", *day, *carry]))


def _inside(requests: DataFrame, first: Column, last: Column) -> DataFrame:
    """Add the whole days of each range as day numbers from ``first``: ``_lo`` up to but without ``_hi``."""
    span = F.datediff(last, first) + 1
    lo = F.coalesce(F.datediff(_unit_of("range_start"), first) + 1, F.lit(0))
    hi = F.coalesce(F.datediff(_unit_of("range_end"), first), span)
    return requests.withColumn("_lo", F.greatest(lo, F.lit(0))).withColumn("_hi", F.greatest(F.least(hi, span), "_lo"))


def counts_per_request(calls: DataFrame, requests: DataFrame, dedup_by: str) -> DataFrame:
    """``(request_id, api_type, n)``: how many calls of each API a request keeps.

    Calls are counted per API and day, and summed up over the days.  A request
    looks up two of these totals for each API it selects, however long its range
    is; only the calls of its first and last day are counted by themselves.
    """
    calls = calls.withColumn("event_date", F.col("event_ts").cast("date"))
    daily = materialize(calls.dropDuplicates([dedup_by]).groupBy("api_type", "event_date").agg(F.count("*").alias("n")))
    first, last = date_bounds(daily)
    req_k = _keyed(requests, [])
    apis = daily.select("api_type").distinct().withColumn("k", F.explode(_row_keys(F.col("api_type"))))
    asked = apis.join(broadcast_if_small(_inside(req_k, first, last)), "k").where(
        is_selected(F.col("api_type"), exclude=F.col("exclude_apis")))
    ends = asked.select("api_type", "request_id", F.inline(F.array(
        F.struct(F.col("_lo").alias("day"), F.lit(-1).alias("sign")),
        F.struct(F.col("_hi").alias("day"), F.lit(1).alias("sign")))))
    days = daily.select("api_type", F.datediff("event_date", first).alias("day"), "n")
    before = Window.partitionBy("api_type").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    inside = days.unionByName(ends, allowMissingColumns=True).withColumn("total", F.sum("n").over(before)) \
        .where("request_id is not null").select("request_id", "api_type", (F.col("sign") * F.coalesce("total", F.lit(0))).alias("n"))
    edge = _edge_calls(calls, req_k, [], dedup_by).select("request_id", "api_type", F.lit(1).cast("bigint").alias("n"))
    return inside.unionByName(edge).groupBy("request_id", "api_type").agg(F.sum("n").alias("n")).where("n > 0")


#: The blocks of 1, 2, 4, ... days that together are the days from _lo to before _hi: at most two of each size.
_COVER = """
    transform(sequence(0, {levels}), x -> named_struct('level', x,
        'l', (_lo + shiftleft(1, x) - 1) div shiftleft(1, x), 'r', _hi div shiftleft(1, x)))"""
_BLOCKS = """
    concat(transform(filter(_sizes, s -> s.l < s.r and s.l % 2 = 1), s -> named_struct('level', s.level, 'block', s.l)),
           transform(filter(_sizes, s -> s.l < s.r and s.r % 2 = 1), s -> named_struct('level', s.level, 'block', s.r - 1)))"""


def slow_days_per_request(calls: DataFrame, requests: DataFrame, match: Sequence[str] = (),
                          carry: Sequence[str] = ()) -> DataFrame:
    """``(request_id, *match, *carry, event_date, api_type, max_ms)`` holding each request's ``top_k`` slowest days per API.

    The slowest days of every API are kept for blocks of 1, 2, 4, ... days.  A
    range is made up of a few blocks, so the days that a request meets grow with
    the logarithm of its range; the caller ranks them.
    """
    calls = calls.withColumn("event_date", F.col("event_ts").cast("date"))
    keys = ["api_type", *match]
    daily = materialize(calls.groupBy(*keys, "event_date").agg(F.max("millis").alias("max_ms")))
    span = daily.agg(F.datediff(F.max("event_date"), F.min("event_date"))).first()[0] or 0
    most = requests.agg(F.max("top_k")).first()[0] or 0
    first, last = date_bounds(daily)
    levels = (span + 1).bit_length()
    order = Window.partitionBy(*keys, "level", "block").orderBy(F.desc("max_ms"), "event_date")
    blocks = daily.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels)))) \
        .withColumn("block", F.floor(F.datediff("event_date", first) / F.pow(F.lit(2), "level"))) \
        .withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= most)
    req_k = _keyed(requests, [*match, *carry])
    asked = _inside(req_k, first, last).withColumn("_sizes", F.expr(_COVER.format(levels=levels))) \
        .select("*", F.inline(F.expr(_BLOCKS))).drop("_sizes")
    out_cols = ["request_id", *match, *carry, "event_date", "api_type", "max_ms"]
    inside = blocks.withColumn("k", F.explode(_row_keys(F.col("api_type")))) \
        .join(broadcast_if_small(asked), ["k", "level", "block", *match]) \
        .where(is_selected(F.col("api_type"), exclude=F.col("exclude_apis"))).select(*out_cols)
    edge = max_measure(_edge_calls(calls, req_k, match, None), out_cols[:-1])
    return inside.unionByName(edge.select(*out_cols))


def histogram_measure(df: DataFrame, group: Sequence[str]) -> DataFrame:
    return df.groupBy(*group, "millis").agg(F.count(F.lit(1)).alias("n"))


def median_measure(df: DataFrame, group: Sequence[str]) -> DataFrame:
    return latency_stats(df, group, ["median"])


def max_measure(df: DataFrame, group: Sequence[str]) -> DataFrame:
    return df.groupBy(*group).agg(F.max("millis").alias("max_ms"))
