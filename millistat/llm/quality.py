"""A text quality classifier on supervised subword embeddings.

Every word is the mean of learned vectors for the word itself and its
character n-grams, which share one table by hash.  A document is the mean of
its words, and a softmax layer on top gives the class.  Vectors and layer are
learned together by stochastic gradient descent in numpy, from a bounded sample
of labelled documents.

As everything below the softmax is linear, a trained model comes down to one
number per word, which a task computes once and then remembers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millistat.llm.batches import ENTRY_BYTES, REMEMBERED_BYTES, add_text_values, record_batch, text_slices, texts
from millistat.llm.perfect_hash import mixed
from millistat.llm.sampling import bounded_sample

BUCKETS = 1 << 16
NGRAM_SIZES = (2, 3, 4)
FACTOR = np.uint64(0x100000001B3)

#: Stands for a word that repeats the one before it, as filler text does.
AGAIN = "\x02again"


def words_of(text: str) -> list[str]:
    """The text between white space, with each repeat of the preceding word marked as one."""
    words = text.split()
    return words[:1] + [AGAIN if b == a else b for a, b in zip(words, words[1:])]


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(number of the word, table row)`` for each word and each of its character n-grams.

    Words are framed by marks, which tells n-grams at their ends from others.
    """
    chars = np.frombuffer("".join(f"\x02{w}\x03" for w in words).encode("utf-32-le", "surrogatepass"), "<u4")
    chars = chars.astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    starts = np.cumsum(lengths) - lengths
    word = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(chars)) - starts[word]
    powers = np.cumprod(np.r_[np.uint64(1), np.full(lengths.max() - 1, FACTOR)])
    found = [(np.arange(len(words)), mixed(np.add.reduceat(chars * powers[place], starts), 0))]
    grams = chars
    for n in range(2, max(NGRAM_SIZES) + 1):
        grams = grams[:-1] * FACTOR + chars[n - 1:]
        if n in NGRAM_SIZES:
            inside = np.flatnonzero(word[:len(grams)] == word[n - 1:])
            found.append((word[inside], mixed(grams[inside], n)))
    owner, hashes = (np.concatenate(x) for x in zip(*found))
    return owner, (hashes % np.uint64(BUCKETS)).astype(np.int64)


def document_rows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of a document with their weights in its mean vector."""
    words, counts = np.unique(np.array(words_of(text), object), return_counts=True) if text.split() else ((), ())
    if not len(words):
        return np.zeros(0, np.uint32), np.zeros(0, np.float32)
    owner, rows = subwords(words.tolist())
    share = counts / counts.sum() / np.bincount(owner)
    total = np.bincount(rows, share[owner], BUCKETS)
    used = np.flatnonzero(total)
    return used.astype(np.uint32), total[used].astype(np.float32)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, width: int = 8, epochs: int = 4,
        rate: float = 10.0, batch: int = 16, seed: int = 7) -> tuple[np.ndarray, float]:
    """Learn vectors and softmax layer; returns each table row's weight in the logit of class 1, and its bias."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (BUCKETS, width)) / width
    layer, bias = np.zeros((width, 2)), np.zeros(2)
    steps, done = epochs * -(-len(documents) // batch), 0
    for _ in range(epochs):
        order = random.permutation(len(documents))
        for start in range(0, len(order), batch):
            part = order[start:start + batch]
            rows, weights = (np.concatenate([documents[i][k] for i in part]) for k in (0, 1))
            owner = np.repeat(np.arange(len(part)), [len(documents[i][0]) for i in part])
            means = np.zeros((len(part), width))
            np.add.at(means, owner, vectors[rows] * weights[:, None])
            error = softmax(means @ layer + bias)
            error[np.arange(len(part)), labels[part]] -= 1
            now = rate * (1 - done / steps) / len(part)
            back = error @ layer.T
            layer -= now * means.T @ error
            bias -= now * error.sum(axis=0)
            np.subtract.at(vectors, rows, now * batch * weights[:, None] * back[owner])
            done += 1
    return vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0])


class WordWeights(dict):
    """The share of each word in the logit, remembered once computed."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights, self.held = weights, 0

    def total(self, words: list[str]) -> float:
        """The sum over all words of a text."""
        if self.held > REMEMBERED_BYTES:
            self.clear()
            self.held = 0
        if new := [w for w in set(words) if w not in self]:
            owner, rows = subwords(new)
            self.update(zip(new, (np.bincount(owner, self.weights[rows]) / np.bincount(owner)).tolist()))
            self.held += sum(map(len, new)) + ENTRY_BYTES * len(new)
        return sum(map(self.__getitem__, words))


def quality_scorer(weights: np.ndarray, bias: float) -> Callable[[DataFrame, str, str], DataFrame]:
    """A function ``(docs, text_col, score_col) -> docs`` that adds the probability that a text is of good quality.

    Whole texts count.  A null text counts as empty; a text without words gets the score of the bias alone.
    """
    def prepare() -> Callable[[str], float]:
        known = WordWeights(weights)

        def score(text: str) -> float:
            words = words_of(text)
            return float(1 / (1 + np.exp(-known.total(words) / max(len(words), 1) - bias)))

        return score

    return lambda docs, text_col, score_col: add_text_values(docs, text_col, score_col, prepare)


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 4000, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality") -> tuple[np.ndarray, float]:
    """Fit the classifier on about ``max_rows`` of the labelled documents.

    ``labels`` holds ids and labels 0 or 1; rows with a null in either are left
    out.  Without any labelled document every score is one half.
    """
    labels = labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("label")).dropna()
    sample = F.broadcast(bounded_sample(labels, "id", max_rows))
    schema = pa.schema([("id", pa.int64()), ("label", pa.int32()), ("rows", pa.binary()), ("weights", pa.binary())])

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_at=2):
            found = [document_rows(t) for t in texts(part.column(2))]
            yield record_batch(schema, part.column(0), part.column(1), *([r[k].tobytes() for r in found] for k in (0, 1)))

    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text")) \
        .join(sample, "id").select("id", "label", "text") \
        .mapInArrow(prepare, "id long, label int, rows binary, weights binary").collect()
    if not rows:
        return np.zeros(BUCKETS), 0.0
    rows.sort(key=lambda r: (r["id"], r["label"], r["rows"]))
    documents = [(np.frombuffer(r["rows"], np.uint32), np.frombuffer(r["weights"], np.float32)) for r in rows]
    return fit(documents, np.array([r["label"] for r in rows]))
