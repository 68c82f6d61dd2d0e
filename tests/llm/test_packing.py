import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from millistat.llm import packing
from millistat.llm.packing import Packer, WordIds, closest_multiset, pack_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

ODD = ["", None, " ", "\n\n", "It's  THE end", "ΣΑΣ Σ İstanbul", "é ́x", "a\tb\x0bc\x1cd\x85e f g",
       "H\u0331 h\u0331 J\u030c T\u0308 I\u0307", "a \x01 b\x01c \x01", "(x). y-z.,",
       "<|endoftext|> x<|startoftext|>y", "a <|ENDOFTEXT|> B", "<|StartOfText|>Word <|endoftext|> WORD", "<|endoftext |>", "日本語 12345", "don't'll", "x" * 3000, "word " * 30_000]


def test_ids_match_the_tokenizers_library(data_root):
    import pyarrow.parquet as pq
    ours, tokenizer = WordIds(FILE), Tokenizer.from_file(FILE)
    corpus = pq.read_table(f"{data_root}/sf0.001/documents.parquet", columns=["text"])["text"].to_pylist()
    batch = [t or "" for t in ODD] + corpus
    for text, ids in zip(batch, ours.encode(batch)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_multiset_matches_brute_force():
    r = random.Random(2)
    for _ in range(300):
        counts = {r.randint(1, 30): r.randint(1, 4) for _ in range(r.randint(0, 5))}
        capacity = r.randint(1, 80)
        taken = closest_multiset(counts, capacity)
        assert all(0 < n <= counts[length] for length, n in taken.items())
        totals = (sum(length * n for length, n in zip(counts, ns))
                  for ns in itertools.product(*(range(c + 1) for c in counts.values())))
        assert sum(length * n for length, n in taken.items()) == max(t for t in totals if t <= capacity)


def test_packer_loses_nothing_and_pads_nothing():
    r = random.Random(4)
    packer, sizes, sequences = Packer(64), {}, []
    for doc in range(500):
        sizes[doc] = r.choice([1, 2, 60, 64, 65, r.randint(1, 400)])
        sequences += packer.add(doc, sizes[doc])
        if doc % 100 == 99:
            sequences += packer.full(10)
    sequences += packer.rest()
    spans = defaultdict(list)
    for pieces in sequences:
        total = sum(n for _, _, n in pieces)
        assert total <= 64 and total & total - 1 == 0
        for doc, start, n in pieces:
            spans[doc].append((start, n))
    for doc, size in sizes.items():
        at = 0
        for start, n in sorted(spans[doc]):
            assert start == at
            at += n
        assert at == size


@pytest.mark.parametrize("window", [512, 0])
def test_pieces_rebuild_every_document(spark, monkeypatch, window):
    monkeypatch.setattr(packing, "WINDOW_SEQUENCES", window)
    texts = [*ODD, *(f"doc {i} " * (i % 90) for i in range(300))]
    docs = spark.createDataFrame([(i, t, "x", 2) for i, t in enumerate(texts)], "doc_id long, text string, ids string, start int")
    rows = pack_documents(docs.repartition(3), FILE).collect()
    tokenizer = Tokenizer.from_file(FILE)
    whole, filled = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        whole[r.doc_id].append((r.start, r.ids, r.doc_tokens))
        filled[r.sequence_id].append((r.offset, r.length))
    for i, t in enumerate(texts):
        want = tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(p[1] for p in sorted(whole[i])), "<u4").tolist() == want
        assert {p[2] for p in whole[i]} == {len(want)}
    for spans in filled.values():
        at = 0
        for offset, n in sorted(spans):
            assert offset == at
            at += n
        assert at <= 2048 and at & at - 1 == 0
    assert sum(sum(n for _, n in s) < 2048 for s in filled.values()) <= 3 * 11


def test_null_and_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "b"), (1, "b")], "doc_id long, text string")
    assert len(pack_documents(docs, FILE).collect()) >= 3
    assert pack_documents(docs.limit(0), FILE).collect() == []
