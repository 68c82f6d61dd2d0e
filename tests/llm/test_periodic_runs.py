import random

from millistat.llm.periodic_runs import periodic_runs, word_runs


def brute_force(words, min_length):
    """All runs by their definition, period by period."""
    found, n = [], len(words)
    for period in range(1, n):
        start = 0
        while start + period < n:
            stop = start
            while stop + period < n and words[stop] == words[stop + period]:
                stop += 1
            run = words[start:stop + period]
            if len(run) >= max(min_length, 2 * period) and not any(run[q:] == run[:-q] for q in range(1, period)):
                found.append((start, len(run), period))
            start = max(stop, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_matches_brute_force():
    r = random.Random(3)
    for _ in range(1500):
        words = [r.choice("abcde"[:r.choice([1, 2, 3, 5])]) for _ in range(r.randrange(60))]
        if r.random() < 0.5 and len(words) > 4:
            a = r.randrange(len(words))
            period = 1 + (len(words) - a) // r.choice([2, 3, 4])
            words = [w if i < a else words[a + (i - a) % period] for i, w in enumerate(words)]
        for min_length in (2, 3, 12):
            assert [tuple(x) for x in word_runs(words, min_length).tolist()] == brute_force(words, min_length)


def test_long_texts():
    passage = [str(i) for i in range(20_000)]
    assert word_runs(["x", *passage, *passage, *passage[:5], "y"]).tolist() == [[1, 40_005, 20_000]]
    assert word_runs(["a"] * 50_000).tolist() == [[0, 50_000, 1]]
    assert word_runs([*passage, "gap", *passage]).tolist() == []


def test_odd_rows(spark):
    rows = [(1, None, 5), (2, "", 5), (3, " \n\t ", 5), (4, "a b " * 6 + "c", 5), (4, "a b " * 6 + "c", 5), (None, "a a " * 12, 5),
            (6, "a b " * 5 + "a", 5)]
    docs = spark.createDataFrame(rows, "id int, body string, runs int")
    got = {(r["doc_id"], tuple(tuple(x) for x in r["runs"]), r["text"]) for r in periodic_runs(docs, "id", "body").collect()}
    assert got == {(1, (), ""), (2, (), ""), (3, (), ""), (4, ((0, 12, 2),), "a b c"), (None, ((0, 12, 1),), "a a"),
                   (6, (), "a b a b a b a b a b a")}
    assert periodic_runs(docs, "id", "body").count() == len(rows)
    assert periodic_runs(docs.limit(0), "id", "body").collect() == []
    named = spark.createDataFrame([("x", "a " * 12)], "doc_id string, text string")
    assert periodic_runs(named).first()["doc_id"] == "x"


def test_overlapping_runs_keep_the_first_period_of_each(spark):
    text = " ".join(["a"] * 12 + ["b"] + ["a"] * 12 + ["b"])
    row = periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(r) for r in row["runs"]] == [(0, 12, 1), (0, 26, 13), (13, 12, 1)]
    assert row["text"] == "a b"
