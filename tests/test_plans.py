"""Plan shape: native expressions only, pruned scans, and the expected exchanges."""
from millistat.plans import latency


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(latency.monthly_min_max(spark, sf001))
    assert "ReadSchema: struct<event_ts:timestamp_ntz,api_type:string,millis:bigint>" in plan
    assert "PushedFilters: [IsNotNull(event_ts), IsNotNull(api_type), IsNotNull(millis)]" in plan


def test_slowest_days_limits_before_the_shuffle(spark, sf001):
    df = latency.slowest_days(spark, sf001)
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_daily_stats_exchanges(spark, sf001):
    # De-duplication, duration histogram, then the per-day statistics.
    plan = _plan(latency.daily_latency_stats(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 3


def _marked_for_broadcast(df):
    return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()


def test_broadcast_only_behind_row_and_size_checks(spark):
    from millistat.operators.joins import broadcast_if_small

    small = spark.createDataFrame([(i, "API %d" % i) for i in range(10)], "k int, api_type string")
    assert _marked_for_broadcast(broadcast_if_small(small))
    assert not _marked_for_broadcast(broadcast_if_small(small, max_rows=9))
    # Each row is about 30 bytes as JSON, so 10 rows exceed a 100-byte bound.
    assert not _marked_for_broadcast(broadcast_if_small(small, max_bytes=100))
    assert _marked_for_broadcast(broadcast_if_small(small.limit(0)))
