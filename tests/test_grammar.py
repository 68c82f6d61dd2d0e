import pytest
from pyspark.sql import functions as F

from millistat.functions.grammar import PHRASE, TOKENS, extract_call

# (comment, phrase result, tokens result); a result is "key:millis" or None for a drop.
CASES = [
    ("API 1 time taken millis = 3520", "API 1:3520", "API 1:3520"),
    ("API 2 time taken millis=2100", "API 2:2100", None),
    ("api 3 Time Taken Millis = 59000", "api 3:59000", None),
    ("API 4 finished, millis = 12", None, "API 4:12"),
    ("millis = 8 for API 5", None, "API 5:8"),
    ("API  6 time taken millis = 7", "API  6:7", None),
    ("OpenAPI 7 time taken millis = 5 ok", "API 7:5", "API 7:5"),
    ("API 1 time taken millis = 12.9", "API 1:12", "API 1:12"),
    ("API 1 time taken millis = 1,234", "API 1:1", "API 1:1"),
    ("API 1 time taken millis = -5", None, None),
    ("API 01 time taken millis = 007", "API 01:7", "API 01:7"),
    ("API 9 called API 2 time taken millis = 40", "API 2:40", "API 9:40"),
    ("API 1 time taken millis = 1; API 2 time taken millis = 2", "API 1:1", "API 1:1"),
    ("API 1 time  taken millis = 3", None, "API 1:3"),
    ("API1 time taken millis = 3", None, None),
    ("API 1 time taken millis = 0", "API 1:0", "API 1:0"),
    ("heartbeat", None, None),
    (None, None, None),
    # A no-break space inside the key is white space for the phrase grammar only.
    ("API\u00a0 8 time taken millis = 9", "API\u00a0 8:9", None),
    # A duration beyond BIGINT drops the line instead of failing the job.
    ("API 1 time taken millis = 99999999999999999999", None, None),
    ("  API 14 time taken millis = 618  ", "API 14:618", "API 14:618"),
]


def _run(spark, grammar):
    df = spark.createDataFrame([(i, c) for i, (c, _, _) in enumerate(CASES)], "i int, c string")
    k, m = extract_call(F.col("c"), grammar)
    out = {r.i: (None if r.k is None or r.m is None else f"{r.k}:{r.m}")
           for r in df.select("i", k.alias("k"), m.alias("m")).collect()}
    return [out[i] for i in range(len(CASES))]


@pytest.mark.parametrize("grammar,pos", [(PHRASE, 1), (TOKENS, 2)])
def test_grammar_cases(spark, grammar, pos):
    got = _run(spark, grammar)
    want = [case[pos] for case in CASES]
    assert got == want


def test_unknown_grammar():
    with pytest.raises(ValueError):
        extract_call("c", "regex")


def test_multi_kilobyte_stack_trace(spark):
    trace = "ERROR API 68 time taken millis = 488 after timeout\n" + "    at svc.x(Y.java:1)\n" * 2000
    df = spark.createDataFrame([(trace,)], "c string")
    k, m = extract_call(F.col("c"), PHRASE)
    r = df.select(k.alias("k"), m.alias("m")).first()
    assert (r.k, r.m) == ("API 68", 488)
