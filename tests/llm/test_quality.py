import numpy as np

from millistat.llm.quality import AGAIN, document_rows, learn_quality, quality_scorer, subwords, words_of
from millistat.llm.queries import document_quality


def test_words_and_subwords():
    assert words_of("a a a b\n a") == ["a", AGAIN, AGAIN, "b", "a"]
    together, alone = subwords(["word", "é", "x" * 5000]), [subwords([w]) for w in ("word", "é", "x" * 5000)]
    for i, (_, rows) in enumerate(alone):
        assert sorted(together[1][together[0] == i]) == sorted(rows)
    rows, weights = document_rows("one two two one")
    assert abs(weights.sum() - 1) < 1e-5 and len(rows) == len(set(rows.tolist()))
    assert len(document_rows("")[0]) == 0


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r for r in rows if r.quality == q] for q in (1, 0))
    assert len(bad) > 80
    assert np.mean([r.predicted == 1 for r in good]) > 0.99
    assert np.mean([r.predicted == 0 for r in bad]) > 0.95


def test_odd_texts_and_labels(spark):
    rows = [(1, "good text here", 1), (2, "### $$$ %%%", 0), (3, None, 1), (4, "", 0), (None, "x", 1), (2, "### $$$", 0),
            (7, "word " * 200_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    labels = docs.selectExpr("doc_id", "label as quality", "'x' as text")
    scorer = quality_scorer(*learn_quality(docs, labels))
    got = scorer(docs, "text", "score").collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert {r.score for r in got if not r.text} == {next(r.score for r in got if r.text == "")}
    assert scorer(docs.limit(0), "text", "score").collect() == []
    nothing = quality_scorer(*learn_quality(docs, labels.limit(0)))
    assert {r["label"] for r in nothing(docs, "text", "label").collect()} == {0.5}
