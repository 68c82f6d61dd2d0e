import duckdb
import numpy as np
import pytest

from millistat.llm import topk_search
from millistat.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from millistat.llm.topk_search import exact_top_k

NAN, INF = float("nan"), float("inf")


def expected(rows, is_query, k):
    usable = [(i, [int(np.floor(64 * x)) for x in v]) for i, v in rows
              if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for q, a in usable:
        if is_query(q):
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q and len(b) == len(a))
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def made_rows(n, width, scale, seed=0):
    r = np.random.default_rng(seed)
    rows = [(i, [float(x) for x in r.normal(0, scale, width).astype(np.float32)]) for i in range(n)]
    rows += [(n + i, rows[20][1]) for i in range(60)]  # ties
    return [*rows, (1000, None), (1020, [NAN] * width), (1040, [INF] + [0.0] * (width - 1)), (None, rows[0][1]),
            (1060, [0.5] * (width + 1)), (1080, [0.25] * (width + 1)), (1100, [None] + [0.0] * (width - 1)), (1120, [])]


@pytest.mark.parametrize("scale", [0.1, 1e4, 1e7])
@pytest.mark.parametrize("tile", [4096, 7])
def test_matches_brute_force(spark, monkeypatch, scale, tile):
    monkeypatch.setattr(topk_search, "VECTORS_PER_TILE", tile)
    monkeypatch.setattr(topk_search, "QUERIES_PER_TILE", tile)
    rows = made_rows(100, 5, scale)
    vectors = spark.createDataFrame([(i, v, 3) for i, v in rows], "vec_id long, embedding array<float>, tile int").repartition(3)
    got = exact_top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, lambda i: i % 20 == 0, 20)


def test_few_or_no_rows(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [2.0])], "vec_id long, embedding array<double>")
    got = exact_top_k(vectors, vectors.where("vec_id = 0"), k=20).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 8192), (0, 2, 2, 8192)]
    assert exact_top_k(vectors, vectors.limit(0)).collect() == []
    assert exact_top_k(vectors.limit(0), vectors).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_match_sql(spark, data_root, folder):
    con = duckdb.connect()
    con.sql(f"create view embeddings as from '{data_root}/{folder}/embeddings.parquet'")
    want = con.sql(NEAREST_VECTORS_SQL).fetchall()
    assert sorted(tuple(r) for r in nearest_vectors(spark, f"{data_root}/{folder}").collect()) == sorted(want)
