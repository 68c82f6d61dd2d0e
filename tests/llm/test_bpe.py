import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from millistat.llm.bpe import Vocabulary, decode_ids, encode_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

ODD = ["", " ", "\n", "a  b", "a \n b\n\n c ", "it's I'LL we've 'tis", "aaaaaaaaaaaaaaa aaaa", "x" * 5000, "日本語 と 中文",
       "é    tab\t\tend\t", "<|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoftext|>c  ",
       "😀😀 \U0001f469‍\U0001f4bb", "12345 ٣٤٥ ½", "\x00\x1c\x1d x\x1f\x85 y", "!!! ... --- ''' '", "﻿bom  line"]


def made_texts(n, seed=3):
    r = random.Random(seed)
    parts = ["the", "Tion", " ", "  ", "\n", "é", "ß", "'s", "'", "12", ".", "!!", "\t", "<|endoftext|>", "ñ", "…", " ", "zz", "\x1c"]
    return ["".join(r.choices(parts, k=r.randint(0, 60))) for _ in range(n)]


def test_ids_match_the_tokenizers_library(data_root):
    import pyarrow.parquet as pq
    tokenizer, ours = Tokenizer.from_file(FILE), Vocabulary(FILE)
    corpus = pq.read_table(f"{data_root}/sf0.001/documents.parquet", columns=["text"])["text"].to_pylist()
    batch = ODD + made_texts(2000) + corpus
    for text, ids in zip(batch, ours.encode(batch)):
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, text[:80]
        assert ours.decode(ids) == tokenizer.decode(want, skip_special_tokens=False) == text


def test_decoding_replaces_broken_utf8():
    tokenizer, ours = Tokenizer.from_file(FILE), Vocabulary(FILE)
    ids = tokenizer.encode("é", add_special_tokens=False).ids + tokenizer.encode("日本", add_special_tokens=False).ids
    for cut in range(len(ids)):
        part = ids[cut:]
        assert ours.decode(np.array(part, "<u4").tobytes()) == tokenizer.decode(part, skip_special_tokens=False)


def test_rows_with_nulls_repeats_and_other_columns(spark):
    docs = spark.createDataFrame([(1, "a b", 1), (1, "a b", 2), (None, "c", 3), (4, None, 4)], "doc_id long, text string, ids int")
    got = decode_ids(encode_texts(docs, FILE), FILE).collect()
    assert sorted((str(r.doc_id), r.text) for r in got) == [("1", "a b"), ("1", "a b"), ("4", ""), ("None", "c")]
    assert decode_ids(encode_texts(docs.limit(0), FILE), FILE).collect() == []


@pytest.mark.parametrize("bound", [0, 10])
def test_forgetting_words_changes_nothing(monkeypatch, bound):
    monkeypatch.setattr("millistat.llm.bpe.REMEMBERED_WORDS", bound)
    ours, fresh = Vocabulary(FILE), Vocabulary(FILE)
    for text in made_texts(50, seed=5):
        assert ours.encode([text]) == fresh.encode([text])
