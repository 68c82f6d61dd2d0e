from millistat.llm.queries import document_toxicity
from millistat.llm.toxic_features import N_FEATURES, WordKinds, features
from millistat.llm.toxicity import learn_toxicity


def test_features():
    kinds = WordKinds({"idiot": 300, "scoun*": 5})  # insults as lexicon entries made up for the test
    plain, hidden, far = (features(t, kinds) for t in ("You IDIOT!", "an 1d10t 1di0t i.d.i.o.t", "you " + "x " * 9 + "Scoundrels"))
    assert plain[:2] == [7, 0.5] and plain[4] == 0.5 and plain[7] == 0.5
    assert hidden[0] == 7 and hidden[5] > 0 and hidden[6] > 0
    assert far[:2] == [3, 1 / 11] and far[3] == 0
    assert features("", kinds) == features(" \n", kinds) == [0.0] * N_FEATURES


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    # Texts of bad quality are garbled and may have lost the words that earned the label.
    toxic, clean = ([r for r in rows if r.toxic == t and r.quality >= t] for t in (1, 0))
    assert len(toxic) > 60 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted for r in toxic) > 0.97 * len(toxic)
    assert sum(r.predicted for r in clean) < 0.01 * len(clean)


def test_odd_texts_and_few_labels(spark):
    rows = [(1, None, 1, 0.5), (2, "", 0, 0.5), (None, "x", 1, 0.5), (4, "word " * 100_000, None, 0.5), (4, "y", 0, 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score double")
    for labels in (docs, docs.limit(0)):
        got = learn_toxicity(docs, labels)(docs, "text", "score")
        assert got.count() == len(rows) and all(0 <= r.score <= 1 for r in got.collect())


def test_scoring_keeps_columns_and_odd_texts(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    score = learn_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    odd = spark.createDataFrame([(1, None, 3), (2, "", 4), (3, "ok " * 100_000, 5)], "features long, text string, prediction int")
    got = score(odd, "text", "score")
    assert got.columns == ["features", "text", "prediction", "score"]
    assert all(0 <= r.score <= 1 for r in got.collect()) and got.count() == 3
    assert score(odd.limit(0), "text", "score").collect() == []
