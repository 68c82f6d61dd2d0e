"""What the toxicity classifier sees of a text: words known from toxic documents, and how a text is written.

Tasks import this module alone, without the libraries that only training needs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from millistat.llm.batches import ENTRY_BYTES, REMEMBERED_BYTES, record_batch, text_slices, texts

#: Words that address someone, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti tus usted ustedes".split())

#: Digits and signs written in place of letters.
LOOKALIKES = str.maketrans("013457@$!|+", "oieastasiit")

BEGINNINGS = (4, 5, 6)
NEAR_WORDS = 3

ADDRESS, OBFUSCATED, CAPITALS, HIDDEN = 1, 2, 4, 8
#: The upper bits of a word's flags: how many toxic documents support it, as a power of two up to 2**7.
SUPPORT = 4
N_FEATURES = 11

TERMS = pa.schema([("label", pa.int32()), ("fold", pa.int32()), ("term", pa.string())])


def terms_of(word: str) -> tuple[str, ...]:
    """The lexicon entries a lower-case word can match: itself and its beginnings."""
    return (word, *(word[:n] + "*" for n in BEGINNINGS if n < len(word)))


class WordKinds(dict):
    """A byte of flags for each word as written, remembered once found; ``lexicon`` maps terms to toxic documents."""

    EDGES = re.compile(r"^[\W_]+|[\W_]+$")
    MIXED = re.compile(r"[^\W\d_][\d@$!|+*._-]+[^\W\d_]")

    def __init__(self, lexicon: dict[str, int]):
        super().__init__()
        self.lexicon, self.held = lexicon, 0

    def support(self, word: str) -> int:
        return min(max(self.lexicon.get(t, 0) for t in terms_of(word)).bit_length(), 7)

    def __missing__(self, written: str) -> int:
        plain = written.isalpha()
        word = (written if plain else self.EDGES.sub("", written)).lower()
        support, kind = self.support(word), ADDRESS * (word in SECOND_PERSON)
        if not plain and self.MIXED.search(written):
            hidden = self.support(re.sub(r"[\W\d_]", "", word.translate(LOOKALIKES)))
            kind |= OBFUSCATED | HIDDEN * (hidden > 0)
            support = max(support, hidden)
        if len(word) > 2 and written.isupper():
            kind |= CAPITALS
        self[written] = kind | support << SUPPORT
        self.held += len(written) + ENTRY_BYTES
        return self[written]


def features(text: str, kinds: WordKinds) -> list[float]:
    """The dense features of a whole text; all zero for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * N_FEATURES
    if kinds.held > REMEMBERED_BYTES:
        kinds.clear()
        kinds.held = 0
    flags = np.frombuffer(bytes(map(kinds.__getitem__, words)), np.uint8)
    support = flags >> SUPPORT
    places = np.flatnonzero(support)
    address = np.cumsum(np.r_[0, (flags & ADDRESS) > 0])
    close = address[np.minimum(places + NEAR_WORDS + 1, len(flags))] > address[np.maximum(places - NEAR_WORDS, 0)]
    n, chars = len(words), len(text)
    return [float(support.max()), len(places) / n, float(np.log1p(len(places))), float(np.log1p(close.sum())), close.sum() / n,
            np.count_nonzero(flags & HIDDEN) / n, np.count_nonzero(flags & OBFUSCATED) / n,
            np.count_nonzero(flags & CAPITALS) / n, (text.count("!") + text.count("?")) / chars,
            (text.count(".") + text.count(",")) / chars, float(np.log1p(n))]


def document_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct terms of each document of ``(label, fold, text)``."""
    for part in text_slices(batches, text_at=2):
        labels, folds, found = [], [], []
        for label, fold, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), texts(part.column(2))):
            words = {WordKinds.EDGES.sub("", w) for w in set(text.lower().split())}
            terms = {t for w in words if w for t in terms_of(w)}
            labels += [label] * len(terms)
            folds += [fold] * len(terms)
            found += terms
        yield record_batch(TERMS, labels, folds, found)
