import numpy as np
import pytest

from millistat.llm import hard_negatives as module
from millistat.llm.hard_negatives import hard_negatives

NAN, INF = float("nan"), float("inf")


def expected(rows, is_anchor, k=5):
    usable = [(i, label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows
              if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for a, label, v in usable:
        if not is_anchor(a):
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label)
                        for i, other, w in usable if i != a and len(w) == len(v))
        for p, positive, _ in [s for s in scores if s[2]][:k]:
            near = [(n, i) for n, i, same in scores if not same and 80 * -p <= 100 * -n <= 100 * -p]
            out += [(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(near[:k], 1)]
    return sorted(out)


def made_rows(n, width, seed=0):
    r = np.random.default_rng(seed)
    rows = [(i, int(r.integers(4)), [float(x) for x in (r.normal(0.4, 1, width)).astype(np.float32)]) for i in range(n)]
    rows += [(n + i, i % 3, rows[20][2]) for i in range(60)]  # ties in and across labels
    return [*rows, (1000, 1, None), (1010, None, rows[0][2]), (1020, 1, [NAN] * width), (1030, 1, [INF] + [0.0] * (width - 1)),
            (None, 1, rows[0][2]), (1040, 1, [0.5] * (width + 1)), (1050, 2, [0.5] * (width + 1)), (1060, 1, [0.0] * width),
            (1070, 2, [None] + [1.0] * (width - 1)), (1080, 1, []), (1090, 2, [-0.1] * width)]


@pytest.mark.parametrize("width", [3, 16])
@pytest.mark.parametrize("shard,block", [(8192, 256), (50, 7)])
def test_matches_brute_force(spark, monkeypatch, width, shard, block):
    monkeypatch.setattr(module, "VECTORS_PER_SHARD", shard)
    monkeypatch.setattr(module, "ANCHORS_PER_BLOCK", block)
    rows = made_rows(400, width)
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, label int, embedding array<float>, rank int").repartition(3)
    got = sorted(tuple(r) for r in hard_negatives(vectors, vectors.where("vec_id % 10 = 0")).collect())
    assert got == expected(rows, lambda i: i % 10 == 0)
    assert len(got) > 100


def test_search_leaves_most_rows_unread():
    r = np.random.default_rng(1)
    n, width = 8192, 4
    matrix = r.integers(-100, 100, (n, width))
    shard = module.Shard({"ids": np.arange(n), "labels": np.zeros(n, np.int64), "matrix": matrix})

    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, at):
            if isinstance(at, np.ndarray):
                Counted.read += len(at)
            return super().__getitem__(at)

    shard.matrix = matrix.view(Counted)
    anchor = np.array([5, -3, 2, 0])
    (_, rows, scores), = shard.search(anchor, np.ones(n, bool), np.array([module.LOWEST]), np.array([module.HIGHEST]), 5)
    assert np.asarray(scores).tolist() == sorted((matrix @ anchor).tolist(), reverse=True)[:5]
    assert Counted.read < n / 2


def test_few_or_no_rows(spark):
    vectors = spark.createDataFrame([(0, 1, [1.0]), (1, 1, [1.0]), (2, 2, [1.0]), (3, 2, [2.0])],
                                    "vec_id long, label int, embedding array<double>")
    assert [tuple(r) for r in hard_negatives(vectors, vectors.where("vec_id = 0")).collect()] == [(0, 1, 1, 2, 65536, 65536)]
    assert hard_negatives(vectors, vectors.limit(0)).collect() == []
    assert hard_negatives(vectors.limit(0), vectors).collect() == []
