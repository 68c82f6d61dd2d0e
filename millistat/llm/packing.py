"""Packing documents into fixed-length token sequences with minimum bin slack.

A task tokenises its documents and collects them in a window.  Whole sequences
are cut from long documents; what remains of each document is one item.  Each
further sequence starts with the longest item left, and a subset-sum search
over the remaining lengths picks the multiset that fills the rest most
closely: a bitset of reachable sums is shifted once per group of equal
lengths, and walking back through the bitsets gives how many items of each
length to take.  Only when no choice fills a sequence is one more document cut.

Packing needs no shuffle: items left over when a window closes move on to the
task's next window, and what is left at the end of a task is cut into
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import functools
import os
import re
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from millistat.llm.batches import ENTRY_BYTES, REMEMBERED_BYTES, record_batch, text_slices, texts
from millistat.llm.bpe import Vocabulary

#: A window closes once it holds so many sequences' worth of tokens; so many items stay for the next one.
WINDOW_SEQUENCES = 512
CARRIED_ITEMS = 256


class WordIds:
    """Token ids of texts, for byte-level vocabularies that ignore case and drop white space.

    Each piece between white space is encoded once and then remembered, up to
    a bound.  New pieces that are plain words are merged in batches (see
    :mod:`millistat.llm.bpe`).  All others go to the ``tokenizers`` library,
    many at a time, with a mark between them whose id shows where each ends.
    """

    #: Lower-case words of Latin letters, which may end in a full stop or comma.
    PLAIN = re.compile("([a-zß-öø-ÿ]+)([.,]?)")
    MARK = b"\x01"
    TOGETHER = 1000

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, bytes] = {}
        self.held = 0
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)).encode(), re.IGNORECASE) if special else None
        self.mark = int(self._ids([self.MARK])[0])
        self.ends = {"": b"", ".": self._ids([b"."]).tobytes(), ",": self._ids([b","]).tobytes()}
        self.merges = Vocabulary(path)

    def _ids(self, words: list[bytes]) -> np.ndarray:
        text = (b" " + self.MARK + b" ").join(words).decode()
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        ids = self._ids(words)
        if len(words) == 1:
            return [ids.tobytes()]
        marks = np.flatnonzero(ids == self.mark)
        if len(marks) >= len(words):  # a word holds the mark itself
            return [self._encode_words([w])[0] for w in words]
        flat, marks = ids.tobytes(), (4 * marks).tolist()
        return [flat[a:b] for a, b in zip([0, *(m + 4 for m in marks)], [*marks, len(flat)])]

    def pieces(self, text: str) -> list[bytes]:
        """The text cut at ASCII white space, in lower case.

        A text is left as written if combining accents could change with it, or
        if it holds a special token in any case, as those must match exactly.
        """
        raw = text.encode()
        as_written = b"\xcc" in raw or b"\xcd" in raw or self.special and self.special.search(raw)
        return (raw if as_written else raw.lower()).split()

    def encode(self, batch: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if self.held > REMEMBERED_BYTES:
            self.known.clear()
            self.held = 0
        split = [self.pieces(t) for t in batch]
        new = set().union(*split).difference(self.known)
        plain = {w: m for w in new if (m := self.PLAIN.fullmatch(w.decode()))}
        if plain:
            merged = self.merges.merge_words([m[1].encode() for m in plain.values()])
            self.known.update((w, ids + self.ends[m[2]]) for (w, m), ids in zip(plain.items(), merged))
        others = list(new.difference(plain))
        for i in range(0, len(others), self.TOGETHER):
            part = others[i:i + self.TOGETHER]
            self.known.update(zip(part, self._encode_words(part)))
        self.held += sum(len(w) + len(self.known[w]) + ENTRY_BYTES for w in new)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@functools.lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The encoder for the vocabulary at ``path``, read once per worker process."""
    return WordIds(path)


def closest_multiset(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many items of each length to take for the largest total within ``capacity``."""
    mask, reach, steps = (1 << (capacity + 1)) - 1, 1, []
    for length in sorted(counts, reverse=True):
        left, group = min(counts[length], capacity // length), 1
        while left > 0:
            group = min(group, left)
            steps.append((length, group, reach))
            reach |= (reach << length * group) & mask
            left -= group
            group *= 2
        if reach >> capacity:
            break
    total, taken = reach.bit_length() - 1, defaultdict(int)
    for length, group, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += group
            total -= length * group
    return dict(taken)


class Packer:
    """Packs pieces ``(document, start, length)`` into sequences of at most ``capacity`` tokens."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.items: dict[int, deque] = defaultdict(deque)
        self.held = self.n_items = 0

    def add(self, doc, n_tokens: int) -> Iterator[list]:
        """Take in a document; yields the sequences that it fills by itself."""
        whole = n_tokens - n_tokens % self.capacity
        for start in range(0, whole, self.capacity):
            yield [(doc, start, self.capacity)]
        if whole < n_tokens:
            self._put((doc, whole, n_tokens - whole))

    def _put(self, piece: tuple) -> None:
        self.items[piece[2]].append(piece)
        self.held += piece[2]
        self.n_items += 1

    def _take(self, length: int) -> tuple:
        pieces = self.items[length]
        piece = pieces.popleft()
        if not pieces:
            del self.items[length]
        self.held -= length
        self.n_items -= 1
        return piece

    def _fill(self, capacity: int) -> list:
        """A sequence of exactly ``capacity`` tokens; at least as many must be held."""
        fits = [n for n in self.items if n <= capacity]
        pieces = [self._take(max(fits))] if fits else []
        room = capacity - sum(p[2] for p in pieces)
        choice = closest_multiset({n: len(p) for n, p in self.items.items() if n <= room}, room) if room else {}
        for length, n in choice.items():
            pieces += [self._take(length) for _ in range(n)]
        room = capacity - sum(p[2] for p in pieces)
        if room:  # every item left is longer than the room
            doc, start, length = self._take(min(self.items))
            pieces.append((doc, start, room))
            self._put((doc, start + room, length - room))
        return pieces

    def full(self, leave_items: int = 0) -> Iterator[list]:
        """Full sequences, while more than ``leave_items`` items are held."""
        while self.held >= self.capacity and self.n_items > leave_items:
            yield self._fill(self.capacity)

    def rest(self) -> Iterator[list]:
        """All that is left, in sequences whose lengths are powers of two."""
        yield from self.full()
        while self.held:
            yield self._fill(1 << self.held.bit_length() - 1)


PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def pack_documents(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack token ids of all documents into sequences of at most ``capacity`` tokens.

    A document's tokens are its text's ids followed by ``end_id``.  Returns one
    row per piece of a document: ``doc_id``, ``start`` (in the document),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (in the sequence).  Every token lies in
    exactly one piece.  Sequences have ``capacity`` tokens, but for a few per
    task whose lengths are smaller powers of two; ``capacity`` must be one too.

    A null text counts as empty and still has its end token.  Null or repeated
    ids are carried along.  Sequence ids depend on how the rows are dealt over
    tasks, so pack a stored table.
    """
    if capacity < 1 or capacity & capacity - 1:
        raise ValueError("capacity must be a power of two")
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_ids(vocabulary_file), Packer(capacity)
        sequence = TaskContext.get().partitionId() << 40

        def rows(sequences: Iterator[list]) -> Iterator[tuple]:
            nonlocal sequence
            for pieces in sequences:
                offset = 0
                for (doc_id, ids), start, length in pieces:
                    yield (doc_id, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4, sequence, offset)
                    offset += length
                sequence += 1

        for part in text_slices(batches):
            out = []
            for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(texts(part.column(1)))):
                out += rows(packer.add((doc_id, ids + end), len(ids) // 4 + 1))
            if packer.held > WINDOW_SEQUENCES * capacity:
                out += rows(packer.full(CARRIED_ITEMS))
            if out:
                yield record_batch(PIECES, *zip(*out))
        if out := list(rows(packer.rest())):
            yield record_batch(PIECES, *zip(*out))

    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text")) \
        .mapInArrow(pack, "doc_id long, start long, length long, ids binary, doc_tokens long, "
                          "sequence_id long, offset long")
