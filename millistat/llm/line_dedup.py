"""Removing lines that repeat across documents, with a sharded perfect-hash index.

One pass counts in how many documents each line occurs.  The lines found often
enough are indexed in shards: a minimal perfect hash gives each line a slot in
compact arrays of fingerprints, document counts and the largest document id,
whose document keeps the line.  A second pass over the documents probes those arrays;
no text is shuffled.

The index holds repeated lines only.  It is broadcast when its size is within
``max_index_bytes``.  A larger one stays spread over the cluster: the hashes of
the documents' lines travel to its shards and probe them there, one shard in
memory at a time, with the same result.
"""

from __future__ import annotations

import itertools
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millistat.llm.batches import record_batch, text_slices, texts
from millistat.llm.perfect_hash import PerfectHash, build
from millistat.session import materialize

#: ASCII white space cut from both ends of a line: space, and tab to carriage return.
BLANK = b" \t\n\x0b\x0c\r"

MAX_INDEX_BYTES = 96 << 20
KEYS_PER_SHARD = 250_000
INDEX_BYTES_PER_KEY = 22
#: Copies of each shard in an index that is not broadcast, so that a very common line is looked up in several tasks.
SHARD_COPIES = 16

SHARD_ARRAYS = ("levels", "words", "checks", "counts", "keepers")
SHARD_DDL = "shard long, factor long, " + ", ".join(f"{n} binary" for n in SHARD_ARRAYS)


def line_hashes(text: str, min_chars: int) -> tuple[list[bytes], dict[int, bytes]]:
    """The lines of a text, and the 128-bit hashes of those whose key has at least ``min_chars`` characters."""
    lines = text.encode().split(b"\n")
    hashes = {}
    for i, line in enumerate(lines):
        if len(line) >= min_chars:
            key = line.strip(BLANK).lower()
            if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
                hashes[i] = xxhash.xxh3_128_digest(key)
    return lines, hashes


def as_longs(digests: list[bytes]) -> np.ndarray:
    """Two signed 64-bit halves per digest, as an array of shape (n, 2)."""
    return np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)


def document_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``(doc_id, h, check)``: the hash of each different line that a document with an id has."""
    schema = pa.schema([("doc_id", pa.int64()), ("h", pa.int64()), ("check", pa.int64())])

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            ids, digests = [], []
            for doc_id, text in zip(part.column(0).to_pylist(), texts(part.column(1))):
                if doc_id is not None:
                    own = set(line_hashes(text, min_chars)[1].values())
                    ids += [doc_id] * len(own)
                    digests += own
            halves = as_longs(digests)
            yield record_batch(schema, ids, halves[:, 0], halves[:, 1])

    return docs.mapInArrow(hashes, "doc_id long, h long, check long")


def repeated_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """``(h, check, n_docs, keeper)`` of each line found in at least ``min_docs`` documents."""
    return (
        document_lines(docs, min_chars)
        .groupBy("h", "check").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
    )


def slot_keys(halves: np.ndarray, factor: int) -> np.ndarray:
    """The 64-bit keys under which a shard knows lines, given both halves of their hashes."""
    return np.ascontiguousarray(halves[:, 0]).view("<u8") + np.uint64(factor) * np.ascontiguousarray(halves[:, 1]).view("<u8")


def index_shards(lines: DataFrame, shards: int) -> DataFrame:
    """One row of packed arrays per shard of ``lines(h, check, n_docs, keeper)``.

    Lines are known by ``h`` alone (factor 0) unless two of a shard share it.
    """
    schema = pa.schema([("shard", pa.int64()), ("factor", pa.int64()), *((n, pa.binary()) for n in SHARD_ARRAYS)])

    def pack(key, table):
        halves = np.stack([table["h"].to_numpy(), table["check"].to_numpy()], axis=1).astype("<i8")
        factor = next(f for f in itertools.count() if len(np.unique(slot_keys(halves, f))) == len(halves))
        keys = slot_keys(halves, factor)
        levels, words = build(keys)
        order = np.argsort(PerfectHash(levels, words).slots(keys))
        arrays = (levels, words, halves[order, 1], np.minimum(table["n_docs"].to_numpy()[order], 2**32 - 1).astype("<u4"),
                  table["keeper"].to_numpy()[order].astype("<i8"))
        return pa.table([[key[0].as_py()], [factor], *([a.tobytes()] for a in arrays)], schema=schema)

    return lines.withColumn("shard", F.pmod("h", F.lit(shards))).groupBy("shard").applyInArrow(pack, SHARD_DDL)


class Shard:
    """The arrays of one shard, probed for many lines at once."""

    def __init__(self, factor: int, levels: bytes, words: bytes, checks: bytes, keepers: bytes):
        self.factor = factor
        self.hash = PerfectHash(np.frombuffer(levels, "<i8"), np.frombuffer(words, "<u8"))
        self.checks, self.keeper = np.frombuffer(checks, "<i8"), np.frombuffer(keepers, "<i8")

    def keepers(self, halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each hash, whether its line is indexed, and the id of the document that keeps it."""
        slot = self.hash.slots(slot_keys(halves, self.factor))
        return (slot >= 0) & (self.checks[slot] == halves[:, 1]), self.keeper[slot]


class LineIndex:
    """All shards of an index."""

    def __init__(self, rows: list, shards: int):
        self.shards = shards
        self.parts = {r.shard: Shard(r.factor, r.levels, r.words, r.checks, r.keepers) for r in rows}

    def keepers(self, halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`Shard.keepers`, for lines of any shard."""
        known, keeper = np.zeros(len(halves), bool), np.zeros(len(halves), np.int64)
        shard = halves[:, 0] % self.shards
        for s in np.unique(shard).tolist():
            if s in self.parts:
                rows = np.flatnonzero(shard == s)
                known[rows], keeper[rows] = self.parts[s].keepers(halves[rows])
        return known, keeper


KEPT = pa.schema([("doc_id", pa.int64()), ("n_lines", pa.int64()), ("n_dropped", pa.int64()), ("text", pa.string())])
KEPT_DDL = "doc_id long, n_lines long, n_dropped long, text string"


def without(lines: list[bytes], dropped: set[int]) -> tuple[int, int, str]:
    kept = [line for i, line in enumerate(lines) if i not in dropped] if dropped else lines
    return len(lines), len(dropped), b"\n".join(kept).decode()


def _drop_by_index(docs: DataFrame, shards: DataFrame, n_shards: int, min_chars: int) -> DataFrame:
    rows = docs.sparkSession.sparkContext.broadcast([r for r in shards.toLocalIterator()])

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LineIndex(rows.value, n_shards)
        for part in text_slices(batches):
            ids = part.column(0).to_pylist()
            split = [line_hashes(t, min_chars) for t in texts(part.column(1))]
            known, keeper = index.keepers(as_longs([h for _, hashes in split for h in hashes.values()]))
            out, at = [], 0
            for doc_id, (lines, hashes) in zip(ids, split):
                own = slice(at, at + len(hashes))
                at += len(hashes)
                gone = known[own] & (keeper[own] != doc_id) if doc_id is not None else ()
                out.append(without(lines, {i for i, g in zip(hashes, gone) if g}))
            yield record_batch(KEPT, ids, *zip(*out)) if out else record_batch(KEPT, [], [], [], [])

    return docs.mapInArrow(drop, KEPT_DDL)


def _drop_by_lookup(docs: DataFrame, shards: DataFrame, n_shards: int, min_chars: int) -> DataFrame:
    found = pa.schema([("doc_id", pa.int64()), ("h", pa.int64()), ("check", pa.int64())])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None  # each copy of a shard comes before the lines to look up in it
        for batch in batches:
            starts = np.flatnonzero(batch["levels"].is_valid().to_numpy(zero_copy_only=False)).tolist()
            for start, end in itertools.pairwise([-1, *starts, len(batch)]):
                if start >= 0:
                    shard = Shard(*(batch[c][start].as_py() for c in ("factor", "levels", "words", "checks", "keepers")))
                part = batch.slice(start + 1, end - start - 1)
                if len(part) and shard:
                    ids, h, check = (part[c].to_numpy() for c in found.names)
                    known, keeper = shard.keepers(np.stack([h, check], axis=1))
                    gone = known & (keeper != ids)
                    yield record_batch(found, ids[gone], h[gone], check[gone])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            out = []
            for text, gone in zip(texts(part.column(1)), part.column(2).to_pylist()):
                gone = {struct.pack("<qq", g["h"], g["check"]) for g in gone or ()}
                lines, hashes = line_hashes(text, min_chars) if gone else (text.encode().split(b"\n"), {})
                out.append(without(lines, {i for i, h in hashes.items() if h in gone}))
            yield record_batch(KEPT, part.column(0), *zip(*out)) if out else record_batch(KEPT, [], [], [], [])

    copies = shards.drop("counts").withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(SHARD_COPIES - 1))))
    lookups = document_lines(docs, min_chars).select(
        "*", F.pmod("h", F.lit(n_shards)).alias("shard"), F.pmod(F.xxhash64("doc_id"), F.lit(SHARD_COPIES)).cast("int").alias("copy"))
    gone = (
        lookups.unionByName(copies, allowMissingColumns=True)
        .repartition("shard", "copy").sortWithinPartitions("shard", "copy", F.col("levels").isNull())
        .mapInArrow(probe, "doc_id long, h long, check long")
        .groupBy("doc_id").agg(F.collect_set(F.struct("h", "check")).alias("gone"))
    )
    return docs.join(gone, "doc_id", "left").select("doc_id", "text", "gone").mapInArrow(rewrite, KEPT_DDL)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40,
                        min_docs: int = 5, max_index_bytes: int = MAX_INDEX_BYTES) -> DataFrame:
    """Drop lines of at least ``min_chars`` characters found in at least ``min_docs`` documents.

    Lines are compared without white space at their ends and without the case
    of A-Z.  Only the document with the largest id keeps such a line, as often
    as it has it.  Returns ``(doc_id, n_lines, n_dropped, text)`` per row, with
    ``n_lines`` counted before dropping and ``text`` the remaining lines.

    A null or empty text is one empty line.  Rows with a null id keep all lines
    and count for none; each row that repeats an id counts as a document.
    """
    docs = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))
    lines = materialize(repeated_lines(docs, min_chars, min_docs))
    n = lines.count()
    shards = n // KEYS_PER_SHARD + 1
    drop = _drop_by_index if n * INDEX_BYTES_PER_KEY <= max_index_bytes else _drop_by_lookup
    return drop(docs, index_shards(lines, shards), shards, min_chars)
