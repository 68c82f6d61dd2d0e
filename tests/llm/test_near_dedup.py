import random
import tracemalloc
from collections import defaultdict

import pytest

from millistat.llm import components, near_dedup
from millistat.llm.components import connected_components
from millistat.llm.near_dedup import drop_near_duplicates, near_duplicates, run_hashes, signatures, similar, within_distance, words_of


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("dense_words", [near_dedup.DENSE_WORDS, 3])
def test_band_matches_full_alignment(monkeypatch, dense_words):
    monkeypatch.setattr(near_dedup, "DENSE_WORDS", dense_words)
    r = random.Random(5)
    for _ in range(3000):
        a = [r.randint(0, 3) for _ in range(r.randint(0, 14))]
        b = [r.randint(0, 3) for _ in range(r.randint(0, 14))] if r.random() < 0.5 else \
            [x for x in a if r.random() < 0.8] + [1] * r.randint(0, 2)
        d = distance(a, b)
        for limit in (0, 1, 2, 3, 5, 9, 20):
            assert within_distance(a, b, limit) == (d <= limit), (a, b, limit, d)
        words = [" ".join(f"w{x}" for x in t) for t in (a, b)]
        assert similar(*words, 0.6) == (d <= int(max(len(a), len(b)) * 0.4 + 1e-9))


def test_long_texts_take_little_memory():
    """Copies of 60,000 words with edits in 3 and 30 % of them; most words occur once or twice."""
    r = random.Random(8)
    words = [f"w{r.randrange(50_000)}" if r.random() < 0.6 else f"v{r.randrange(50)}" for _ in range(60_000)]
    near, far = ([f"x{r.randrange(50_000)}" if r.random() < share else w for w in words] for share in (0.03, 0.3))
    tracemalloc.start()
    assert similar(" ".join(words), " ".join(near), 0.8)
    assert not similar(" ".join(words), " ".join(far), 0.8)
    assert tracemalloc.get_traced_memory()[1] < 80e6
    tracemalloc.stop()


def test_runs_are_told_apart_by_occurrence():
    hashes = run_hashes([b"a"] * 20)
    assert len(set(hashes.tolist())) == 16
    assert len(signatures([b"a"] * 5)) == 0 and len(signatures([])) == 0
    assert words_of("It's FINE,\n ok-ay É") == [b"it", b"s", b"fine", b"ok", b"ay", "é".encode()]


def made_corpus(seed=2):
    """Documents made up for the test: originals, edited copies, and unrelated texts that quote one passage."""
    r = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = r.choices(vocabulary, k=60)
    rows, groups = [], []
    for _ in range(60):
        original, own = r.choices(vocabulary, k=r.randint(60, 400)), []
        for _ in range(r.randint(1, 8)):
            copy = [r.choice(vocabulary) if r.random() < 0.03 else w for w in original]
            own.append(len(rows))
            rows.append((len(rows), " ".join(copy)))
        groups.append(own)
    for _ in range(200):
        at = len(rows)
        groups.append([at])
        rows.append((at, " ".join(r.choices(vocabulary, k=60) + passage + r.choices(vocabulary, k=60))))
    return rows, groups


def test_edited_copies_are_found_and_others_left_alone(spark):
    rows, groups = made_corpus()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, a int, text_b string").repartition(6)
    classes = defaultdict(list)
    result = near_duplicates(docs).collect()
    for r in result:
        classes[r.class_id].append(r.doc_id)
    assert sorted(map(sorted, classes.values())) == sorted(groups)
    assert sorted(r.doc_id for r in result if r.kept) == sorted(g[0] for g in groups)
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


def classes_of(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    return {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}


def test_near_copies_that_share_a_passage_with_unrelated_texts(spark):
    """Texts made up for the test: three quarters are one passage, and a tenth of each copy's words is replaced."""
    r = random.Random(4)
    vocabulary = [f"w{i}" for i in range(5000)]
    passage = r.choices(vocabulary, k=300)
    unrelated = [" ".join(passage + r.choices(vocabulary, k=130)) for _ in range(60)]
    pairs = []
    for _ in range(150):
        original = passage + r.choices(vocabulary, k=130)
        copy = original.copy()
        for at in r.sample(range(len(copy)), len(copy) // 10):
            copy[at] = r.choice(vocabulary)
        pairs += [" ".join(original), " ".join(copy)]
    found = classes_of(spark, unrelated[:30] + pairs + unrelated[30:])
    assert sum(found[30 + i] == found[31 + i] for i in range(0, len(pairs), 2)) >= 0.97 * 150
    assert len(set(found.values())) >= 60 + 150


def test_near_copies_that_share_only_runs_of_many_texts(spark):
    """Texts made up for the test: every fifth word outside the common passage differs, so all equal runs lie in the passage."""
    r = random.Random(9)
    vocabulary = [f"w{i}" for i in range(5000)]
    passage = r.choices(vocabulary, k=300)
    texts = []
    for _ in range(60):
        own = r.choices(vocabulary, k=100)
        texts += [" ".join(passage + own), " ".join(passage + [f"x{r.random()}" if i % 5 == 0 else w for i, w in enumerate(own)])]
    assert classes_of(spark, texts) == {i: i - i % 2 for i in range(120)}


def test_long_texts_that_share_a_passage_are_told_apart_before_alignment(spark):
    """Texts made up for the test: 2,500 words each, mostly common ones, with one passage in the same place."""
    r = random.Random(7)
    common, passage = [f"w{i}" for i in range(2000)], [f"p{i}" for i in range(200)]
    docs = spark.createDataFrame([(i, " ".join(passage + r.choices(common, k=2300))) for i in range(40)], "doc_id long, text string")
    sketches = near_dedup._sketches(docs)
    none = spark.createDataFrame([], "a long, b long")
    assert near_dedup._unlinked_candidates(near_dedup._shared(sketches), none, sketches, 0.8).count() == 0


def test_texts_just_beyond_the_distance_are_told_apart_before_alignment(spark):
    """Texts made up for the test: 600 common words, and own ones that are a fifth more than the permitted distance."""
    r = random.Random(7)
    passage = [f"p{i}" for i in range(600)]
    docs = spark.createDataFrame([(i, " ".join(passage + [f"x{r.randrange(10**9)}" for _ in range(190)])) for i in range(40)],
                                 "doc_id long, text string")
    sketches = near_dedup._sketches(docs)
    none = spark.createDataFrame([], "a long, b long")
    assert near_dedup._unlinked_candidates(near_dedup._shared(sketches), none, sketches, 0.8).count() == 0


def test_texts_that_quote_one_passage_meet_in_few_buckets(spark):
    """Texts made up for the test: most quote one passage, some of them another one before it or a word inside it."""
    r = random.Random(6)
    passage, other = ([f"{c}{i}" for i in range(150)] for c in "po")
    rows = []
    for i in range(60):
        own = [f"t{i}x{j}" for j in range(r.randrange(5, 40))]
        quoted = passage[:75] + ["more"] * (i % 5 == 0) + passage[75:]
        rows.append((i, " ".join(own + other * (i % 3 == 0) + quoted)))
    sketches = near_dedup._sketches(spark.createDataFrame(rows + rows[:3], "doc_id long, text string"))
    shared = near_dedup._shared(sketches)
    none = spark.createDataFrame([], "a long, b long")

    def pairs(texts, key=lambda t: t):
        buckets = defaultdict(list)
        for t in texts:
            buckets[t.signature].append(t)
        return [(x.doc_id, y.doc_id, x.place - y.place) for bucket in buckets.values() for x in bucket for y in bucket
                if x.doc_id < y.doc_id and key(x) != key(y)]

    every = pairs(shared.where(f"size > {near_dedup.SMALL_BUCKET}").select("signature", "text.*").collect())
    met = pairs(near_dedup._meetings(shared, none).collect(),
                lambda t: (t.previous, t.gap) if t.gap != near_dedup.NO_GAP else t.doc_id)
    assert set(met) == set(every)
    assert len(met) < len(every) / 2


def test_word_sets_keep_all_pairs_within_the_distance():
    r = random.Random(3)
    for size in (1, 30, 1000, 1030, 5000):
        for _ in range(20):
            words = [b"w%d" % r.randrange(size) for _ in range(size)]
            other = [b"x%d" % r.randrange(size) if r.random() < 0.1 else w for w in words] + words[:size // 20]
            edits = sum(a != b for a, b in zip(words, other)) + size // 20
            assert near_dedup.sets_within(near_dedup.word_set(words), near_dedup.word_set(other), edits)


def test_all_similar_pairs_are_found(spark):
    """Texts made up for the test: copies with 10, 15 and 20 % of their words replaced, against brute force."""
    r = random.Random(6)
    vocabulary = [f"w{i}" for i in range(5000)]
    rows = []
    for share in (0.1, 0.15, 0.2):
        for _ in range(40):
            original = r.choices(vocabulary, k=400)
            copy = original.copy()
            for at in r.sample(range(400), int(400 * share)):
                copy[at] = r.choice(vocabulary)
            rows += [" ".join(original), " ".join(copy)]
    expected = {(a, b) for b in range(len(rows)) for a in range(b) if similar(rows[a], rows[b], 0.8)}
    found = classes_of(spark, rows)
    assert len(expected) == 120 and {(a, b) for b, a in found.items() if a != b} == expected


def test_odd_rows(spark):
    long = " ".join(f"v{i % 977}x{i % 13}" for i in range(30_000))
    rows = [(1, None), (2, ""), (3, "!!"), (4, "!!"), (5, "One two"), (6, "one, two."), (7, long), (8, long + " end"),
            (9, "one two three"), (None, "one two"), (10, "x"), (10, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.class_id, r.kept) for r in near_duplicates(docs).collect()), key=str)
    assert got == sorted([(1, 1, True), (2, 1, False), (3, 3, True), (4, 3, False), (5, 5, True), (6, 5, False), (7, 7, True),
                          (8, 7, False), (9, 9, True), (None, None, True), (10, 10, True), (10, 10, True)], key=str)
    assert near_duplicates(docs.limit(0)).collect() == []


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_brute_force(spark, seed):
    r = random.Random(seed)
    links = [(r.randint(0, 300), r.randint(0, 300)) for _ in range(220)] + [(400 + i, 401 + i) for i in range(40)]
    root = {x: x for link in links for x in link}
    for _ in range(len(root)):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = {r.a: r.b for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {a: b for a, b in root.items() if a != b}


def test_a_node_with_many_links_is_shuffled_as_few_rows(spark):
    links = spark.range(1, 20_001, numPartitions=4).selectExpr("id a", "0L b")
    links = links.union(links.selectExpr("a", "a - a % 100 b"))
    assert components._joined_in_tasks(links).where("a = 0").count() <= 8
    assert connected_components(links).selectExpr("max(b)", "count(a)").first() == (0, 20_000)


def test_more_links_than_a_task_joins(spark, monkeypatch):
    """A chain whose neighbours lie in different partitions."""
    monkeypatch.setattr(components, "NODES_AT_ONCE", 0)
    links = spark.range(60).selectExpr("id a", "id + 1 b").repartition(7)
    assert sorted(map(tuple, connected_components(links).collect())) == [(i, 0) for i in range(1, 61)]
