"""Byte-level BPE encoding and decoding with batched numpy merge rounds.

A task splits its texts into words, and merges the symbols of all words it has
not met yet together: they lie in one flat array, every adjacent pair is
looked up by binary search over the sorted keys of the merge table, and each
round merges the lowest-ranked pair of every word at once.  Encoded words are
remembered (up to a bound), so common words are merged once per worker.

Vocabularies are read from a ``tokenizers`` JSON file of the byte-level kind.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from millistat.llm.batches import record_batch, text_slices, texts

#: How byte-level BPE vocabularies of this kind cut a text into words.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

NONE = np.iinfo(np.int32).max
REMEMBERED_WORDS = 400_000
WORDS_PER_MERGE = 100_000


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Merge table, token bytes and special tokens of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, symbols = spec["model"], byte_symbols()
        ids = model["vocab"]
        size = max([*ids.values(), *(t["id"] for t in spec["added_tokens"])]) + 1
        self.token_bytes = [b""] * size
        for token, i in ids.items():
            self.token_bytes[i] = bytes(symbols[c] for c in token)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        suffix = model.get("end_of_word_suffix") or ""
        self.byte_ids, self.last_byte_ids = np.zeros((2, 256), np.int64)
        for char, b in symbols.items():
            self.byte_ids[b], self.last_byte_ids[b] = ids[char], ids[char + suffix]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right = (np.array([ids[p[k]] for p in pairs], np.int64) for k in (0, 1))
        keys = left * size + right
        order = np.argsort(keys, kind="stable")
        self.size, self.keys, self.ranks = size, keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.words = regex.compile(WORD_PATTERN)
        self.cut = regex.compile("|".join(f"({regex.escape(t)})" for t in self.special)) if self.special else None
        self.known: dict[str, bytes] = {}

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, ``NONE`` where the pair never merges."""
        want = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, want), len(self.keys) - 1)
        return np.where(self.keys[at] == want, self.ranks[at], NONE)

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """Encode non-empty words; each result holds little-endian unsigned 32-bit ids."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        flat, last = np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths) - 1
        symbols = self.byte_ids[flat]
        symbols[last] = self.last_byte_ids[flat[last]]
        word = np.repeat(np.arange(len(words)), lengths)
        rank = np.full(len(symbols), NONE, np.int32)
        inner = np.flatnonzero(word[:-1] == word[1:])
        rank[inner] = self.pair_ranks(symbols[inner], symbols[inner + 1])
        done = []
        while len(symbols):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(word)]))
            ended = lowest == NONE
            if ended.any():
                done.append((word[ended], symbols[ended]))
                symbols, word, rank, lowest = (a[~ended] for a in (symbols, word, rank, lowest))
                if not len(symbols):
                    break
            hit = rank == lowest
            place = np.arange(len(hit))
            run_start = np.maximum.accumulate(np.where(hit, -1, place))
            hit &= (place - run_start) % 2 == 1  # in a run like "aaa" only every other pair merges
            at = np.flatnonzero(hit)
            symbols[at] = self.merged[rank[at]]
            rank[at] = rank[at + 1]
            stay = np.ones(len(hit), bool)
            stay[at + 1] = False
            at -= np.arange(len(at))
            symbols, word, rank = symbols[stay], word[stay], rank[stay]
            near = np.r_[at, at - 1]
            near = near[(near >= 0) & (near < len(word) - 1)]
            same = word[near] == word[near + 1]
            rank[near[same]] = self.pair_ranks(symbols[near[same]], symbols[near[same] + 1])
            rank[near[~same]] = NONE
            rank[-1] = NONE
        word, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        flat = symbols[order].astype("<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(word, minlength=len(words)))
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def learn(self, split: list[list[str]]) -> None:
        """Encode and remember the words not yet known."""
        new = list(set().union(*split).difference(self.known))
        for i in range(0, len(new), WORDS_PER_MERGE):
            part = new[i:i + WORDS_PER_MERGE]
            self.known.update(zip(part, self.merge_words([w.encode() for w in part])))

    def encode(self, batch: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        split = []
        for text in batch:
            parts = self.cut.split(text) if self.cut and any(t in text for t in self.special) else [text]
            words = []
            for part in parts:
                if part in self.special:
                    self.known[part] = int(self.special[part]).to_bytes(4, "little")
                    words.append(part)
                elif part:
                    words += self.words.findall(part)
            split.append(words)
        self.learn(split)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of ids, with bytes that are no UTF-8 replaced."""
        tokens = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.token_bytes.__getitem__, tokens)).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary at ``path``, read once per worker process."""
    return Vocabulary(path)


def encode_texts(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids)`` per row: the text's token ids as little-endian unsigned 32-bit integers.

    Special tokens written in a text become their own ids.  A null text counts
    as empty and has no ids; ids of documents may be null or repeat.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(vocabulary_file)
        for part in text_slices(batches):
            yield record_batch(schema, part.column(0), known.encode(texts(part.column(1))))

    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text")) \
        .mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(tokens: DataFrame, vocabulary_file: str) -> DataFrame:
    """Add the decoded ``text`` to rows ``(doc_id, ids)``; null ids give an empty text."""
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("text", pa.string())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(vocabulary_file)
        for part in text_slices(batches):
            ids = part.column(1)
            yield record_batch(schema, part.column(0), ids, [known.decode(x or b"") for x in ids.to_pylist()])

    return tokens.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")
