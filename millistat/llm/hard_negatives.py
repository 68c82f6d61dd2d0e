"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

For each anchor and each of its best rows of the same label, find the rows of
other labels that score just below that positive.  Vectors are packed into
shards that hold one list of their rows per dimension, sorted by its component.
A search reads all lists from the end that suits the sign of the anchor's
component, and scores every row it meets.  The last components read bound the
score of all rows not met yet; once that bound falls strictly below the ``k``-th
best score of every window, the rest of the shard is left unread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millistat.llm.batches import record_batch
from millistat.llm.topk_search import quantised
from millistat.session import materialize

VECTORS_PER_SHARD = 8192
ANCHORS_PER_BLOCK = 256
FIRST_READ = 16
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max

BLOCK = pa.schema([("block", pa.int64()), ("width", pa.int32()), ("ids", pa.binary()), ("labels", pa.binary()),
                   ("matrix", pa.binary())])
MATCH = pa.schema([("anchor", pa.int64()), ("anchor_id", pa.int64()), ("positive", pa.int32()),
                   ("vec_id", pa.int64()), ("score", pa.int64())])
MATCH_DDL = "anchor long, anchor_id long, positive int, vec_id long, score long"


def pack_blocks(vectors: DataFrame, rows_per_block: int, scale: float) -> DataFrame:
    """Blocks of ``vectors(vec_id, label, vector)`` with vectors of one length, as whole numbers."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, waiting = TaskContext.get().partitionId() << 32, {}

        def close(width: int) -> pa.RecordBatch:
            nonlocal block
            ids, labels, matrix = (np.concatenate(x) for x in zip(*waiting.pop(width)))
            if len(ids) > rows_per_block:
                waiting[width] = [(ids[rows_per_block:], labels[rows_per_block:], matrix[rows_per_block:])]
            block += 1
            return record_batch(BLOCK, [block], [width], *([x[:rows_per_block].tobytes()] for x in (ids, labels, matrix)))

        for batch in batches:
            ids, labels = (batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
            for width, (rows, matrix) in quantised(batch.column(2), scale).items():
                if len(rows):
                    waiting.setdefault(width, []).append((ids[rows], labels[rows], matrix))
                while sum(len(part[0]) for part in waiting.get(width, ())) >= rows_per_block:
                    yield close(width)
        for width in list(waiting):
            yield close(width)

    return vectors.dropna(subset=["vec_id", "label"]).mapInArrow(
        pack, "block long, width int, ids binary, labels binary, matrix binary")


def unpacked(row: dict, prefix: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and matrix of a block."""
    ids, labels, matrix = (np.frombuffer(row[prefix + c], np.int64) for c in ("ids", "labels", "matrix"))
    return ids, labels, matrix.reshape(len(ids), -1)


class Shard:
    """Vectors with their rows sorted by each dimension."""

    def __init__(self, row: dict):
        self.ids, self.labels, self.matrix = unpacked(row)
        self.lists = np.argsort(self.matrix, axis=0, kind="stable").T

    def search(self, anchor: np.ndarray, fits: np.ndarray, low: np.ndarray, high: np.ndarray,
               k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The ``k`` best rows of each window, as ``(window, rows, scores)``.

        A window holds the rows in ``fits`` with ``low <= score <= high``; of
        equal scores the smaller ids come first.
        """
        lists = np.where(anchor[:, None] > 0, self.lists[:, ::-1], self.lists)
        dimensions, n = np.arange(len(anchor)), len(self.ids)
        unread = np.ones(n, bool)
        rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth, read = 0, FIRST_READ
        while depth < n:
            met = np.zeros(n, bool)
            met[lists[:, depth:depth + read]] = True
            new = np.flatnonzero(met & unread & fits)
            unread &= ~met
            depth, read = min(depth + read, n), read * 2
            rows, scores = np.r_[rows, new], np.r_[scores, self.matrix[new] @ anchor]
            bound = self.matrix[lists[:, depth - 1], dimensions] @ anchor
            if all(bound < self.kth(scores, *window, k) for window in zip(low.tolist(), high.tolist())):
                break
        for w in range(len(low)):
            inside = np.flatnonzero((scores >= low[w]) & (scores <= high[w]))
            best = inside[np.lexsort((self.ids[rows[inside]], -scores[inside]))[:k]]
            if len(best):
                yield w, rows[best], scores[best]

    @staticmethod
    def kth(scores: np.ndarray, low: int, high: int, k: int) -> int:
        """The ``k``-th best score met in a window; its lower end if there are fewer."""
        if low > high:
            return HIGHEST
        inside = scores[(scores >= low) & (scores <= high)]
        return int(np.partition(inside, -k)[-k]) if len(inside) >= k else low


def best_matches(matches: DataFrame, k: int) -> DataFrame:
    """Merge the short lists of all shards: the ``k`` best rows of each anchor and positive, with their rank."""
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   low_percent: int = 80, high_percent: int = 100, scale: float = 256.0, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """The best negatives that score close to, but not above, each of an anchor's best positives.

    Components x count as ``floor(scale * x)``, scores are inner products.  The
    positives of an anchor are its ``positives`` best other rows of the same
    label.  For each of them, the result holds the ``negatives`` best rows of
    other labels with ``low_percent * positive_score <= 100 * negative_score <=
    high_percent * positive_score``: ``(anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score)``.  Equal scores go to the
    smaller id.  A positive without such rows has none in the result.

    Ids and labels are whole numbers.  Rows with a null id, label or vector, or
    with a null or non-finite component, take no part, and vectors only meet
    others of their length.  Rows that repeat an id count each, but never for an
    anchor of that id.  Other columns are ignored.  100 times a score must fit a
    64-bit integer.
    """
    def blocks(rows: DataFrame, size: int) -> DataFrame:
        return materialize(pack_blocks(rows.select(
            rows[id_col].cast("long").alias("vec_id"), rows[label_col].cast("long").alias("label"),
            rows[vector_col].alias("vector")), size, scale))

    per_block = ANCHORS_PER_BLOCK

    def find(pairs: DataFrame, k: int) -> DataFrame:
        """Search shards for the anchors of a block; without positives, for those."""
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            last, shard = None, None
            for batch in batches:
                for i in range(batch.num_rows):
                    row = batch.slice(i, 1).to_pylist()[0]
                    if row["width"] != row["a_width"]:
                        continue
                    if row["block"] != last:
                        last, shard = row["block"], Shard(row)
                    ids, labels, matrix = unpacked(row, "a_")
                    wanted: dict[int, list] = {}
                    for p in row.get("found") or ():
                        wanted.setdefault(p["anchor"], []).append((p["rank"], p["score"]))
                    for at, (own, label, anchor) in enumerate(zip(ids.tolist(), labels.tolist(), matrix)):
                        key = row["a_block"] * per_block + at
                        if "found" not in row:
                            ranks, low, high = [0], np.array([LOWEST]), np.array([HIGHEST])
                            fits = (shard.labels == label) & (shard.ids != own)
                        elif key in wanted:
                            ranks, scores = zip(*wanted[key])
                            low, high = (np.array([f(s) for s in scores]) for f in (
                                lambda s: -(-low_percent * s // 100), lambda s: high_percent * s // 100))
                            fits = (shard.labels != label) & (shard.ids != own)
                        else:
                            continue
                        for w, rows, scores in shard.search(anchor, fits, low, high, k):
                            yield record_batch(MATCH, *(np.full(len(rows), x) for x in (key, own, ranks[w])),
                                               shard.ids[rows], scores)

        return best_matches(pairs.mapInArrow(search, MATCH_DDL), k)

    shards = blocks(vectors, VECTORS_PER_SHARD)
    asked = blocks(anchors, per_block).select(*(F.col(c).alias(f"a_{c}") for c in BLOCK.names))
    # Blocks of anchors against blocks of all vectors: a few rows on either side, each a whole matrix.
    best = materialize(find(shards.crossJoin(asked), positives).select(
        "anchor", "rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    found = best.groupBy(F.expr(f"anchor div {per_block}").alias("of_block")).agg(F.collect_list(
        F.struct("anchor", "rank", F.col("positive_score").alias("score"))).alias("found"))
    asked = asked.join(found, F.col("a_block") == F.col("of_block")).drop("of_block")
    close = find(shards.crossJoin(asked), negatives)
    return close.join(best.withColumnRenamed("rank", "positive"), ["anchor", "positive"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
