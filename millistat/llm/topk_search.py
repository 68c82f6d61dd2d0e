"""Exact top-k search by inner product over integer-quantised vectors.

Vectors are packed into tiles of a few thousand where they are read.  Every
tile of queries meets every tile of vectors in one matrix product, which keeps
only the ``k`` best of each query.  The short lists then merge in rounds of
``FAN_IN`` per query tile, so no task ever holds more than a few lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millistat.llm.batches import record_batch
from millistat.session import materialize

VECTORS_PER_TILE = 4096
QUERIES_PER_TILE = 1024
ROWS_AT_ONCE = 256
FAN_IN = 16

WORST = np.iinfo(np.int64).min
TILE = pa.schema([("tile", pa.int64()), ("ids", pa.binary()), ("width", pa.int64()), ("kind", pa.string()),
                  ("matrix", pa.binary())])
LISTS = pa.schema([("q", pa.int64()), ("v", pa.int64()), ("queries", pa.binary()), ("ids", pa.binary()),
                   ("scores", pa.binary())])
FOUND = pa.schema([("query_id", pa.int64()), ("rank", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])


def quantised(column: pa.Array, scale: float) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Usable vectors by length: their row numbers, and ``floor(scale * x)`` of their components."""
    sizes = np.array([-1 if n is None else n for n in pa.compute.list_value_length(column).to_pylist()], np.int64)
    values = pa.compute.cast(column.flatten(), pa.float64()).to_numpy(zero_copy_only=False)
    starts = np.cumsum(np.maximum(sizes, 0)) - np.maximum(sizes, 0)
    found = {}
    for width in np.unique(sizes[sizes >= 0]).tolist():
        rows = np.flatnonzero(sizes == width)
        matrix = values[starts[rows][:, None] + np.arange(width)]
        usable = np.isfinite(matrix).all(axis=1)
        whole = np.floor(scale * matrix[usable]).clip(-2.0**62, 2.0**62).astype(np.int64)
        found[width] = rows[usable], whole
    return found


def pack_tiles(vectors: DataFrame, rows_per_tile: int, scale: float) -> DataFrame:
    """Tiles of ``vectors(vec_id, vector)``: sorted ids and a matrix in the smallest integer type that holds it."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, waiting = TaskContext.get().partitionId() << 32, {}

        def close(width: int, n: int) -> pa.RecordBatch:
            nonlocal tile
            ids, matrix = (np.concatenate(x) for x in zip(*waiting.pop(width)))
            if len(ids) > n:
                waiting[width] = [(ids[n:], matrix[n:])]
            order = np.argsort(ids[:n], kind="stable")
            matrix = matrix[:n][order]
            low, high = (int(f(initial=0)) for f in (matrix.min, matrix.max))
            kind = np.promote_types(np.min_scalar_type(min(low, -1)), np.min_scalar_type(-high - 1)).str
            tile += 1
            return record_batch(TILE, [tile], [ids[:n][order].tobytes()], [width], [kind],
                                [matrix.astype(kind).tobytes()])

        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for width, (rows, matrix) in quantised(batch.column(1), scale).items():
                if len(rows):
                    waiting.setdefault(width, []).append((ids[rows].astype(np.int64), matrix))
                while sum(len(x) for x, _ in waiting.get(width, ())) >= rows_per_tile:
                    yield close(width, rows_per_tile)
        for width in list(waiting):
            yield close(width, rows_per_tile)

    return vectors.where("vec_id is not null").mapInArrow(
        pack, "tile long, ids binary, width long, kind string, matrix binary")


def best_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """Per row, the columns of the ``k`` largest scores; of equal ones the first columns."""
    if scores.shape[1] <= k:
        return np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
    bound = np.partition(scores, -k, axis=1)[:, -k, None]
    above, equal = scores > bound, scores == bound
    chosen = above | equal & (np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True))
    return np.nonzero(chosen)[1].reshape(-1, k)


def multiply(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products, in floating point where all partial sums are exact there."""
    def largest(m: np.ndarray) -> int:
        return max(abs(int(m.min(initial=0))), int(m.max(initial=0)))

    bound = largest(queries) * largest(vectors) * queries.shape[1]
    kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
    return queries.astype(kind) @ vectors.astype(kind).T


def tile_lists(row: dict, k: int) -> tuple[bytes, bytes]:
    """The best ids and scores in one tile of vectors for each query of one tile."""
    query_ids, ids = (np.frombuffer(row[c], "<i8") for c in ("q_ids", "ids"))
    queries, vectors = (np.frombuffer(row[a], row[b]).reshape(len(i), row["width"])
                        for a, b, i in (("q_matrix", "q_kind", query_ids), ("matrix", "kind", ids)))
    best_ids, best_scores = [], []
    for start in range(0, len(query_ids), ROWS_AT_ONCE):
        own = query_ids[start:start + ROWS_AT_ONCE, None] == ids
        scores = multiply(queries[start:start + ROWS_AT_ONCE], vectors)
        scores[own] = WORST if scores.dtype == np.int64 else -np.inf
        at = best_columns(scores, k)
        best = np.take_along_axis(scores, at, axis=1)
        best_ids.append(ids[at])
        best_scores.append(np.where(np.take_along_axis(own, at, axis=1), WORST, np.where(np.isfinite(best), best, 0)))
    return np.concatenate(best_ids).astype("<i8").tobytes(), np.concatenate(best_scores).astype("<i8").tobytes()


def merge_lists(table: pa.Table, k: int) -> tuple[bytes, bytes]:
    """The best ids and scores of each query over several lists, best first."""
    n = len(table["queries"][0].as_py()) // 8
    ids, scores = (np.concatenate([np.frombuffer(x, "<i8").reshape(n, -1) for x in table[c].to_pylist()], axis=1)
                   for c in ("ids", "scores"))
    order = np.lexsort((ids, ~scores), axis=1)[:, :k]
    return tuple(np.take_along_axis(x, order, axis=1).tobytes() for x in (ids, scores))


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: float = 64.0,
                id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query, the ``k`` rows of ``vectors`` with the largest inner product.

    Components x count as ``floor(scale * x)``.  Returns ``(query_id, rank,
    vec_id, score)`` with ranks from 1; equal scores go to the smaller id.  A
    query finds fewer rows only if there are fewer.

    Rows with the query's own id are no candidates.  Vectors that are null or
    hold a null or non-finite component, and rows without an id, take no part.
    Vectors only meet others of their length.  Rows that repeat an id count
    each.  Scores must fit a 64-bit integer.
    """
    def tiles(rows: DataFrame, size: int) -> DataFrame:
        return materialize(pack_tiles(rows.select(
            rows[id_col].cast("long").alias("vec_id"), rows[vector_col].alias("vector")), size, scale))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["q_width"] == row["width"]:
                    yield record_batch(LISTS, [row["q"]], [row["v"]], [row["q_ids"]], *([x] for x in tile_lists(row, k)))

    def merge(table):
        first = table.slice(0, 1)
        return pa.table([first["q"], first["v"], first["queries"], *([x] for x in merge_lists(table, k))], schema=LISTS)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids = np.frombuffer(row["queries"], "<i8")
                ids, scores = (np.frombuffer(row[c], "<i8").reshape(len(query_ids), -1) for c in ("ids", "scores"))
                at, rank = np.nonzero(scores != WORST)
                yield record_batch(FOUND, query_ids[at], (rank + 1).astype(np.int32), ids[at, rank], scores[at, rank])

    lists_ddl = "q long, v long, queries binary, ids binary, scores binary"
    shards = tiles(vectors, VECTORS_PER_TILE).withColumnRenamed("tile", "v")
    blocks = tiles(queries, QUERIES_PER_TILE).select(
        F.col("tile").alias("q"), *(F.col(c).alias(f"q_{c}") for c in ("ids", "width", "kind", "matrix")))
    # Blocks of queries against blocks of all vectors: a few rows on either side, each a whole matrix.
    lists = blocks.crossJoin(shards).mapInArrow(search, lists_ddl)
    left = shards.count()
    while True:
        left = -(-left // FAN_IN)
        lists = lists.withColumn("v", F.pmod(F.xxhash64("v"), F.lit(max(left, 1)))) \
            .groupBy("q", "v").applyInArrow(merge, lists_ddl)
        if left <= 1:
            return lists.mapInArrow(unpack, "query_id long, rank int, vec_id long, score long")
