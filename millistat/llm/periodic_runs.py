"""Periodic runs of words: stretches that repeat one passage at least twice without a gap.

A suffix tree of the words (Ukkonen's construction), toured once, answers how
far the texts from any two places agree: the lowest branching between their
leaves, read from a table in constant time.  A second tree does the same
backwards.  Every run has a root that is the longest Lyndon word at its place,
for one of two opposite orders of the words.  So each place gives two candidate
periods, extended in both directions.

Trees are built only for passages that can hold a run: those whose groups of
words all occur again within the passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millistat.llm.batches import record_batch, text_slices, texts

#: Words lie between ASCII white space.
WORD = re.compile(r"[^\x20\x09-\x0D]+")
FACTOR = 0x100000001B3


def suffix_tree(symbols: list[int]) -> tuple[dict[int, int], list[int], list[int], list[int]]:
    """Ukkonen's tree of numbers from 1 that end with a single 0.

    Returns the child of each ``node * width + symbol``, where ``width`` is the
    largest number plus 1, where each node's edge starts and stops, and the
    leaves in the order of their suffixes.
    """
    width, end = max(symbols) + 1, len(symbols)
    child, start, stop, link, leaves = {}, [0], [0], [0], []
    node = edge = length = pending = 0
    for i, symbol in enumerate(symbols):
        pending += 1
        unlinked = 0
        while pending:
            if not length:
                edge = i
            key = node * width + symbols[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(start)
                joint = node
            else:
                size = min(stop[below], i + 1) - start[below]
                if length >= size:
                    node, edge, length = below, edge + size, length - size
                    continue
                middle = start[below] + length
                if symbols[middle] == symbol:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                joint = child[key] = len(start)
                start.append(start[below])
                stop.append(middle)
                link.append(0)
                start[below] = middle
                child[joint * width + symbols[middle]] = below
                child[joint * width + symbol] = len(start)
            leaves.append(len(start))
            start.append(i)
            stop.append(end)
            link.append(0)
            if unlinked:
                link[unlinked] = joint
            unlinked = joint
            pending -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - pending + 1
    return child, start, stop, leaves


class Agreement:
    """How many words the suffixes at two places have in common, for many pairs of places at once."""

    def __init__(self, symbols: np.ndarray):
        child, start, stop, leaves = suffix_tree([*symbols.tolist(), 0])
        keys = np.fromiter(child, np.int64, len(child))
        below = np.fromiter(child.values(), np.int64, len(child))
        self.parent, self.symbol = np.divmod(keys, int(symbols.max()) + 1)
        self.below, self.n_nodes = below, len(start)
        self.length = np.subtract(stop, start)
        self.suffix = np.full(len(start), -1)
        self.suffix[leaves] = np.arange(len(leaves))
        self.rank, lowest = self.tour(self.symbol)
        self.lowest = [lowest]
        while (half := 1 << (len(self.lowest) - 1)) * 2 <= len(lowest):
            self.lowest.append(np.minimum(self.lowest[-1][:-half], self.lowest[-1][half:]))

    def tour(self, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Visit the tree with children in the given order of their edges.

        Returns the rank of each suffix, and the words shared by the leaf of
        each rank and the leaf before it.
        """
        edges = np.lexsort((-order, self.parent))
        last = np.r_[self.parent[edges][1:] != self.parent[edges][:-1], True].tolist()
        bounds = np.searchsorted(self.parent[edges], np.arange(self.n_nodes + 1)).tolist()
        below, length, suffix = self.below[edges].tolist(), self.length.tolist(), self.suffix.tolist()
        found, lows, low = [], [], 0
        waiting = [(e, 0) for e in range(bounds[0], bounds[1])]
        while waiting:
            edge, depth = waiting.pop()
            if not last[edge]:
                low = depth
            node = below[edge]
            if suffix[node] >= 0:
                found.append(suffix[node])
                lows.append(low)
            else:
                depth += length[node]
                waiting += [(e, depth) for e in range(bounds[node], bounds[node + 1])]
        rank = np.empty(len(found), np.int64)
        rank[found] = np.arange(len(found))
        return rank, np.array(lows, np.int32)

    def opposite_rank(self) -> np.ndarray:
        """The rank of each suffix when words are ordered the other way round; a prefix still comes first."""
        return self.tour(np.where(self.symbol, self.symbol.max() + 1 - self.symbol, 0))[0]

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common words from the different places ``a`` and ``b``; places may equal the text's length."""
        first, last = np.sort((self.rank[a], self.rank[b]), axis=0)
        level = np.frexp(last - first)[1] - 1
        common = np.empty(len(first), np.int64)
        for k in np.unique(level).tolist():
            at = level == k
            common[at] = np.minimum(self.lowest[k][first[at] + 1], self.lowest[k][last[at] + 1 - (1 << k)])
        return common


def next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each place but the last the next one with a smaller rank; the longest Lyndon word ends before it."""
    found, open_places = [0] * len(rank), []
    for i, r in enumerate(rank.tolist()):
        while open_places and open_places[-1][1] > r:
            found[open_places.pop()[0]] = i
        open_places.append((i, r))
    return np.array(found[:-1], np.int64)


def runs_of(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs of at least ``min_length`` in numbers from 1, sorted."""
    n = len(symbols)
    forward, backward = Agreement(symbols), Agreement(symbols[::-1])
    places = np.arange(n)
    found = []
    for rank in (forward.rank, forward.opposite_rank()):
        after = next_smaller(rank)
        start = places - backward(n - places, n - after)
        length = after + forward(places, after) - start
        period = after - places
        kept = length >= np.maximum(2 * period, min_length)
        found.append(np.stack((start, length, period), axis=1)[kept])
    return np.unique(np.concatenate(found), axis=0)


def repeating_passages(words: np.ndarray, group: int) -> Iterator[tuple[int, int]]:
    """Ranges of ``words`` that hold every run of at least ``2 * group - 1`` words.

    In such a run every group of words occurs again one period earlier or later,
    except for fewer than ``group`` places in the middle.
    """
    waiting = [(0, len(words))]
    while waiting:
        start, stop = waiting.pop()
        if stop - start <= group:
            continue
        size = stop - start - group + 1
        key = np.zeros(size, np.uint64)
        for k in range(group):
            key = key * np.uint64(FACTOR) + words[start + k:start + k + size]
        order = np.argsort(key, kind="stable")
        same = key[order][1:] == key[order][:-1]
        again = np.sort(order[np.r_[same, False] | np.r_[False, same]])
        if not len(again):
            continue
        cuts = np.flatnonzero(np.diff(again) > group)
        parts = [(start + int(a), start + int(b) + group)
                 for a, b in zip(again[np.r_[0, cuts + 1]], again[np.r_[cuts, len(again) - 1]])]
        if parts == [(start, stop)]:
            yield start, stop
        else:
            waiting += parts


def word_runs(words: list[str], min_length: int = 12) -> np.ndarray:
    """Rows ``(start, length, period)`` of a document's runs, by start, then period."""
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    found = [np.zeros((0, 3), np.int64)]
    for start, stop in repeating_passages(hashes, (min_length + 1) // 2):
        numbers: dict[str, int] = {}
        symbols = np.array([numbers.setdefault(w, len(numbers) + 1) for w in words[start:stop]])
        found.append(runs_of(symbols, min_length) + (start, 0, 0))
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def without_repeats(words: list[str], runs: np.ndarray) -> list[str]:
    """The words that are not in a run after its first period."""
    if not len(runs):
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 12) -> DataFrame:
    """Every run of words in each document, and its text without the repeats.

    Returns ``doc_id`` (of any type), ``runs``, an array of ``(start, length,
    period)`` in words from 0, sorted by start, then period, and ``text``, the
    words left when each run keeps its first period, joined by one space.  A run
    is a stretch of at least two periods and ``min_length`` (2 or more) words that
    cannot be extended; its period is the smallest one.

    One row per input row, repeated and null ids included.  A text that is null,
    empty or without words has no runs and an empty text.  Texts are worked on
    whole; a repeating passage takes about a kilobyte of memory a word.
    Other columns are ignored.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    source = docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("string").alias("text"))
    run = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            runs, left = [], []
            for text in texts(part.column(1)):
                words = WORD.findall(text)
                runs.append(word_runs(words, min_length))
                left.append(" ".join(without_repeats(words, runs[-1])))
            rows = np.concatenate(runs)
            lists = pa.ListArray.from_arrays(
                np.cumsum([0, *map(len, runs)], dtype=np.int32),
                pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in rows.T], fields=list(run)))
            schema = pa.schema([part.schema.field(0), ("runs", lists.type), ("text", pa.string())])
            yield record_batch(schema, part.column(0), lists, left)

    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(
        find, f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, text string")
