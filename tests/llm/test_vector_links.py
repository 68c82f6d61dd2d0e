import duckdb
import numpy as np
import pytest

from millistat.llm import vector_links as module
from millistat.llm.queries import NEAR_COPIES_OF_VECTORS_SQL, near_copies_of_vectors
from millistat.llm.vector_links import similar_vectors

NAN = float("nan")


def expected(rows, threshold):
    def usable(v):
        return v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)

    links = {i: set() for i, _, _ in rows}
    good = [(i, label, np.array(v, float)) for i, label, v in rows if label is not None and usable(v)]
    for i, label, v in good:
        for j, other, w in good:
            if i < j and label == other and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= threshold:
                links[i].add(j)
                links[j].add(i)
    out = []
    for i in links:
        reached, waiting = {i}, [i]
        while waiting:
            new = links[waiting.pop()] - reached
            reached |= new
            waiting += new
        out.append((i, len(links[i]), min(reached), min(reached) == i))
    return sorted(out)


@pytest.mark.parametrize("tile", [4096, 30])
@pytest.mark.parametrize("threshold", [0.98, 0.9])
def test_matches_brute_force(spark, monkeypatch, tile, threshold):
    monkeypatch.setattr(module, "VECTORS_PER_TILE", tile)
    r = np.random.default_rng(5)
    centres = r.normal(0, 1, (40, 12))
    rows = [(i, int(r.integers(3)) if i % 3 else 1, [float(x) for x in centres[i % 40] + r.normal(0, r.choice([0.05, 0.2, 0.4]), 12)])
            for i in range(400)]
    rows += [(500 + i, 1, rows[0][2]) for i in range(50)]  # copies
    rows += [(600, 1, None), (601, None, rows[0][2]), (602, 1, [0.0] * 12), (603, 1, [NAN] * 12), (604, 1, []),
             (605, 1, [None, *rows[0][2][1:]]), (606, 1, [3.0]), (607, 1, [5.0]), (608, 1, [x * 1e200 for x in rows[0][2]])]
    vectors = spark.createDataFrame([(*x, True) for x in rows], "vec_id long, label int, embedding array<double>, kept boolean")
    want = expected(rows[:-1], threshold)
    got = sorted(tuple(x) for x in similar_vectors(vectors.where("vec_id < 608").repartition(5), threshold).collect())
    assert got == want
    large = similar_vectors(vectors.where("vec_id in (0, 608)")).collect()  # a length beyond double precision
    assert sorted(tuple(x) for x in large) == [(0, 1, 0, True), (608, 1, 0, False)]


def test_cosines_at_the_threshold(spark):
    exact = [(0, 1, [1.0, 0.0]), (1, 1, [3.0, 4.0]), (2, 1, [4.0, 3.0])]  # cosines 0.6, 0.8 and 0.96
    vectors = spark.createDataFrame(exact, "vec_id long, label long, embedding array<double>")
    assert {r["vec_id"]: r["n_links"] for r in similar_vectors(vectors, 0.8).collect()} == {0: 1, 1: 1, 2: 2}
    assert {r["vec_id"]: r["n_links"] for r in similar_vectors(vectors, 0.8000001).collect()} == {0: 0, 1: 1, 2: 1}


def test_repeated_and_missing_ids(spark):
    vectors = spark.createDataFrame([(7, 1, [1.0]), (7, 1, [2.0]), (None, 1, [1.0])], "vec_id long, label int, embedding array<float>")
    assert sorted(map(str, similar_vectors(vectors).toPandas().itertuples(index=False, name=None))) == sorted(
        map(str, vectors.sparkSession.createDataFrame([(7, 2, 7, True)] * 2 + [(None, 0, None, True)],
            "a long, b long, c long, d boolean").toPandas().itertuples(index=False, name=None)))
    assert similar_vectors(vectors.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_match_sql(spark, data_root, folder):
    con = duckdb.connect()
    con.sql(f"create view embeddings as from '{data_root}/{folder}/embeddings.parquet'")
    want = con.sql(NEAR_COPIES_OF_VECTORS_SQL).fetchall()
    assert sorted(tuple(r) for r in near_copies_of_vectors(spark, f"{data_root}/{folder}").collect()) == sorted(want)
