import random

import duckdb
import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_stage_keeps_what_it_should(spark, data_root, scratch, folder):
    tables = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, ids, kept = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}, {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, tables)
        out.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert kept[name] <= ids
        if name != "packing":
            assert docs.columns == columns
            ids = kept[name]
    assert kept["packing"] == ids and len(ids) > 500
    labels = duckdb.sql(f"select doc_id, quality, toxic from '{tables}/labels.parquet'").fetchall()
    bad, toxic, clean = ([i for i, q, t in labels if test(q, t)] for test in (
        lambda q, t: q == 0, lambda q, t: q == 1 and t == 1, lambda q, t: q == 1 and t == 0))
    assert len(kept["quality"].intersection(bad)) <= 0.1 * len(bad)
    # These tables hold only some 35 toxic documents to learn from; the classifier's own test is stricter.
    assert len(kept["toxicity"].intersection(toxic)) <= 0.3 * len(toxic)
    assert len(kept["toxicity"].intersection(clean)) >= 0.97 * len(clean)


def test_run_writes_every_stage(spark, data_root):
    out = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(out.columns) and out.count() > 50


def test_near_copies_that_quote_a_common_passage_are_dropped(spark, scratch):
    """Texts made up for the test: outside the passage every fifth word of a copy differs from its original."""
    r = random.Random(3)
    passage, rows = [f"p{r.randrange(5000)}" for _ in range(300)], []
    for i in range(0, 60, 2):
        own = [f"w{r.randrange(5000)}" for _ in range(100)]
        copy = [f"x{i}y{at}" if at % 5 == 0 else w for at, w in enumerate(own)]
        rows += [(i, " ".join(passage + own)), (i + 1, " ".join(passage + copy))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(d.doc_id for d in corpus_pipeline.drop_near_copies(spark, docs, scratch).collect()) == list(range(0, 60, 2))
