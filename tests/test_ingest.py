import os

from pyspark.sql import functions as F

from millistat.plans import export
from millistat.sources import appended, versioned

from helpers import calls_df


def test_uncommitted_snapshot_is_invisible(spark, scratch):
    table = os.path.join(scratch, "t")
    versioned.write_snapshot(spark.range(3), table)
    # A run stopped before its job commit leaves a folder without the marker.
    os.makedirs(os.path.join(table, versioned.PREFIX + "999999999999999-stopped"))
    assert versioned.read_latest(spark, table).count() == 3


def test_grid_json_keeps_nulls(spark, sf001):
    out = export.grid_json_export(spark, sf001)
    sample = out.where("json like '%null%'").first()
    assert sample is not None
    assert sample.json.startswith('{"api_type":') and '"median_ms":null' in sample.json
    assert out.count() == out.select("api_type", "year").distinct().count() * 12


def test_a_batch_touches_only_its_blocks_and_changes(spark, scratch):
    table = os.path.join(scratch, "calls")
    calls = calls_df(spark, [("2024-01-01 00:00:00", f"API {i}", i) for i in range(50)])

    def files():
        return {os.path.join(at, f) for at, _, found in os.walk(table) for f in found if f.endswith(".parquet")}

    appended.merge_calls(calls, table, ids_per_block=10)
    before = files()
    assert {os.path.basename(os.path.dirname(f)) for f in before} == {f"block={i}" for i in range(5)}
    changed = calls.where("call_id in (3, 4)").withColumn("millis", F.when(F.col("call_id") == 3, 99).otherwise(F.col("millis")))
    merged = appended.merge_calls(changed, table, ids_per_block=10)
    want = {i: 99 if i == 3 else i for i in range(50)}
    assert {r.call_id: r.millis for r in merged.collect()} == want
    new = files() - before
    assert {os.path.basename(os.path.dirname(f)) for f in new} == {"block=0"}
    assert [r.call_id for r in spark.read.parquet(*new).collect()] == [3]
    appended.merge_calls(changed, table, ids_per_block=10)
    assert files() == before | new
    back = appended.merge_calls(calls.where("call_id = 3"), table, ids_per_block=10)  # the first value again
    assert {r.call_id: r.millis for r in back.collect()} == {i: i for i in range(50)}
