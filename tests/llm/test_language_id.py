import pytest

from millistat.llm.language_id import identify_languages, learn_dictionaries
from millistat.llm.queries import document_languages
from millistat.llm.sampling import bounded_sample


@pytest.fixture(scope="module")
def dictionaries(spark, data_root):
    return learn_dictionaries(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"))


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, f"{data_root}/sf0.1").join(docs, "doc_id").where("held_out").collect()
    assert len(rows) > 2000
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.99
    assert all(0 <= r.score <= 1 for r in rows)
    sure = [r for r in rows if r.confident]
    assert len(sure) > 0.98 * len(rows)


def test_odd_texts(spark, dictionaries):
    rows = [(1, None, "de"), (2, "", "x"), (3, "123 ... !!", "x"), (4, "日本語", "x"), (None, "a", "x"), (6, "The end of the", "x"),
            (6, "The end of the", "x"), (7, "für die und der " * 100_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang_pred string")
    got = identify_languages(docs, dictionaries).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert [by_id[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3
    assert by_id[4].lang_pred != "und" and by_id[7].lang_pred == "de"
    assert by_id[4].confident is False
    assert identify_languages(docs.limit(0), dictionaries).collect() == []


def test_no_labelled_rows(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert learn_dictionaries(docs) == ()
    assert identify_languages(docs, ()).first().lang_pred == "und"


def test_samples_are_bounded_and_stable(spark):
    rows = spark.range(20_000).selectExpr("id", "if(id % 100 = 0, 'rare', 'common') as kind")
    assert 800 < bounded_sample(rows, "id", 1000).count() < 1200
    counts = {r["kind"]: r["count"] for r in bounded_sample(rows, "id", 1000, by="kind").groupBy("kind").count().collect()}
    assert counts["rare"] == 200 and 800 < counts["common"] < 1200
    a, b = (sorted(r.id for r in bounded_sample(x, "id", 100).collect()) for x in (rows, rows.repartition(7)))
    assert a == b


def test_dictionaries_hold_more_than_shared_openings(spark):
    """Texts made up for the test: all start with the same 400 letters."""
    rows = [(i, "header " * 58 + f"body{chr(97 + i % 26)} " * 400, "en") for i in range(50)]
    (_, content), = learn_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert content.count(b"body") > content.count(b"header")
