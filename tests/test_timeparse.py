import datetime as dt

from pyspark.sql import functions as F

from millistat.functions.timeparse import parse_event_time

D = dt.datetime

CASES = [
    ("2024-01-31 03:47:20", D(2024, 1, 31, 3, 47, 20)),
    ("  2024-01-31 03:47:20 ", D(2024, 1, 31, 3, 47, 20)),
    ("2022-07-20T08:21:39", D(2022, 7, 20, 8, 21, 39)),
    ("2025-07-05 12:36:47.5516", D(2025, 7, 5, 12, 36, 47, 551600)),
    ("2022-08-22 18:39:06.494211", D(2022, 8, 22, 18, 39, 6, 494211)),
    ("2023-04-03", D(2023, 4, 3)),
    ("2025-10-11 20:21", D(2025, 10, 11, 20, 21)),
    ("2022-11-01 06:45:48-05:00", D(2022, 11, 1, 6, 45, 48)),
    ("2024-12-16 17:30:15+02:00", D(2024, 12, 16, 17, 30, 15)),
    ("2024-12-16 17:30:15Z", D(2024, 12, 16, 17, 30, 15)),
    ("2024-12-16 17:30:15 UTC", D(2024, 12, 16, 17, 30, 15)),
    ("1970-01-01 00:00:00", D(1970, 1, 1)),
    ("2099-12-31 23:59:59", D(2099, 12, 31, 23, 59, 59)),
    ("2024-02-30 10:00:00", None),
    ("2024-01-01 25:00:00", None),
    ("2024-01-01 10:00:00.1234567", None),
    ("31/12/2024 10:00:00", None),
    ("not-a-date", None),
    ("", None),
    ("-", None),
    (None, None),
]


def _parse(spark, formats=()):
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(CASES)], "i int, s string")
    rows = df.select("i", parse_event_time(F.col("s"), formats).alias("t")).collect()
    got = {r.i: r.t for r in rows}
    return [got[i] for i in range(len(CASES))]


def test_iso_forms(spark):
    assert _parse(spark) == [want for _, want in CASES]


def test_caller_formats(spark):
    got = _parse(spark, ["dd/MM/yyyy HH:mm:ss"])
    want = [w for _, w in CASES]
    want[[c for c, _ in CASES].index("31/12/2024 10:00:00")] = D(2024, 12, 31, 10, 0, 0)
    assert got == want


def test_result_type_and_session_zone(spark):
    df = spark.createDataFrame([("2024-03-10 02:30:00",), ("10/03/2024 02:30:00",)], "s string")
    expr = parse_event_time(F.col("s"), ["dd/MM/yyyy HH:mm:ss"]).alias("t")
    assert df.select(expr).dtypes == [("t", "timestamp_ntz")]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        # A daylight-saving gap of the session zone must not move the wall clock.
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r.t for r in df.select(expr).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [D(2024, 3, 10, 2, 30), D(2024, 3, 10, 2, 30)]
