import hashlib

import duckdb
import pytest

from millistat.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from millistat.llm.queries import EXACT_TEXT_GROUPS_SQL, exact_text_groups

SCHEMA = "doc_id long, text string, kept string, short int"


def expected(rows, pick=max):
    def norm(t):
        return (t or "").encode().lower()
    groups = {}
    for i, t in rows:
        groups.setdefault(norm(t), []).append(i)
    out = []
    for i, t in rows:
        ids = groups[norm(t)]
        real = [x for x in ids if x is not None]
        best = pick(real) if real else None
        out.append((i, best, len(ids), best is None or i == best, hashlib.sha256(norm(t)).hexdigest()))
    return sorted(out, key=str)


ROWS = [(1, "Abc"), (2, "aBC"), (3, None), (4, ""), (5, "É"), (6, "é"), (7, "x" * 200_000), (8, "X" * 200_000),
        (9, "abc "), (10, "lone"), (None, "abc"), (None, "only null id"), (12, "a\nb"), (13, "A\nB")]


@pytest.mark.parametrize("keep,pick", [("largest", max), ("smallest", min)])
@pytest.mark.parametrize("runs,fan_in", [(64, 8), (1, 2), (5, 2)])
def test_groups_match_brute_force(spark, keep, pick, runs, fan_in):
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in ROWS], SCHEMA)
    got = exact_duplicates(docs, keep=keep, runs=runs, fan_in=fan_in).collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(ROWS, pick)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "doc_id long, text string")
    got = sorted(tuple(r)[:4] for r in exact_duplicates(docs).collect())
    assert got == [(1, 1, 2, True), (1, 1, 2, True), (2, 2, 1, True)]
    assert exact_duplicates(docs.limit(0)).collect() == []


def test_dropping_keeps_all_columns(spark):
    docs = spark.createDataFrame([(i, t, "k", 7) for i, t in ROWS], SCHEMA)
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect() if r.doc_id) == [2, 4, 5, 6, 8, 9, 10, 13]


def test_ids_that_stand_for_several_texts(spark):
    rows = [(1, "a"), (1, "b"), (2, "A"), (1, "b"), (3, "c")]
    left = drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(tuple(r) for r in left.collect()) == [(1, "b"), (1, "b"), (2, "A"), (3, "c")]


def test_many_slices_match_brute_force(spark):
    rows = [(i, f"text {i * i % 701}" if i % 3 else "shared by a third") for i in range(4000)]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), keep="smallest", runs=9, fan_in=4)
    assert "Python" not in got._jdf.queryExecution().toString()
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(rows, min)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_match_sql(spark, data_root, folder):
    con = duckdb.connect()
    con.sql(f"create view documents as from '{data_root}/{folder}/documents.parquet'")
    want = con.sql(EXACT_TEXT_GROUPS_SQL).fetchall()
    got = [tuple(r) for r in exact_text_groups(spark, f"{data_root}/{folder}").collect()]
    assert sorted(got) == sorted(want)
