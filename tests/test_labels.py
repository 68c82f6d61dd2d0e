from pyspark.sql import functions as F

from millistat.functions.labels import count_label, duration_label, span_label


def test_span_labels(spark):
    df = spark.createDataFrame([(0,), (364,), (365,), (725,), (1155,), (None,)], "d int")
    got = [r[0] for r in df.select(span_label("d")).collect()]
    assert got == ["0d", "364d", "1y 0m", "1y 12m", "3y 2m", None]


def test_duration_labels(spark):
    vals = [150.5, 842.0, 999.5, 1000.0, 1005.0, 1340.0, 59000.0, 0.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(duration_label("v")).collect()]
    assert got == ["150.5ms", "842ms", "999.5ms", "1.00s", "1.01s", "1.34s", "59.00s", "0ms", "N/A"]


def test_count_labels(spark):
    df = spark.createDataFrame([(0,), (12847,), (1234567,)], "n bigint")
    assert [r[0] for r in df.select(count_label(F.col("n"))).collect()] == ["0", "12,847", "1,234,567"]
