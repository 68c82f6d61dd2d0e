"""Near-duplicate vectors: every pair of the same label with a cosine above a threshold, found in tiles.

Unit vectors are rounded to whole numbers from -127 to 127, each with its own
scale, and the length of what rounding took away is kept with them.  For two
vectors those lengths bound how far the product of the rounded ones can be from
their cosine.  A tile of vectors meets another in one product of whole numbers,
exact in single precision.  Only pairs that the bounds leave in doubt are
computed again in double precision.

The vectors of a label are dealt over tiles by a hash of their id, so copies and
a label that a third of all rows carry spread over many tasks.  A tile pair
never lists its links: it returns how many each vector has, and one link per
vector that joins it to the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millistat.llm.batches import record_batch
from millistat.llm.components import connected_components
from millistat.llm.topk_search import multiply
from millistat.operators.joins import broadcast_if_small
from millistat.session import materialize

VECTORS_PER_TILE = 4096
ROWS_AT_ONCE = 256
PAIRS_AT_ONCE = 1 << 15
#: More than the rounding errors of a cosine computed in double precision.
SLACK = 1e-9

ROUNDED = pa.schema([("vec_id", pa.int64()), ("label", pa.int64()), ("rounded", pa.binary()), ("scale", pa.float64()),
                     ("error", pa.float64()), ("vector", pa.binary())])
ROUNDED_DDL = "vec_id long, label long, rounded binary, scale double, error double, vector binary"
LINKED = pa.schema([("vec_id", pa.int64()), ("root", pa.int64()), ("n", pa.int64())])


def rounded_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable rows of ``(vec_id, label, vector)`` with the vector also as rounded unit vector.

    The unit vector is ``scale`` times the rounded one plus a rest no longer than ``error``.
    """
    for batch in batches:
        found = []
        for vec_id, label, vector in zip(*(c.to_pylist() for c in batch.columns)):
            x = np.array(vector, np.float64)  # a null component becomes NaN
            if not np.isfinite(x).all() or not x.any():
                continue
            x /= np.abs(x).max()  # lengths of very large or small vectors stay finite
            unit = x / np.sqrt(x @ x)
            scale = np.abs(unit).max() / 127
            whole = np.rint(unit / scale)
            rest = unit - scale * whole
            found.append((vec_id, label, whole.astype(np.int8).tobytes(), scale, np.sqrt(rest @ rest) + SLACK, x.tobytes()))
        if found:
            yield record_batch(ROUNDED, *map(list, zip(*found)))


class Tile:
    """Vectors of one label and length."""

    def __init__(self, table: pa.Table, at: np.ndarray):
        rows, width = table.take(at), table["width"][0].as_py()
        self.ids, self.scale, self.error = (rows[c].to_numpy() for c in ("vec_id", "scale", "error"))
        self.rounded = np.frombuffer(b"".join(rows["rounded"].to_pylist()), np.int8).reshape(len(at), width)
        self.exact = np.frombuffer(b"".join(rows["vector"].to_pylist()), np.float64).reshape(len(at), width)
        self.size = np.sqrt(np.einsum("ij,ij->i", self.exact, self.exact))


def linked(a: Tile, b: Tile, rows: slice, threshold: float) -> np.ndarray:
    """Which of some rows of ``a`` have a cosine of ``threshold`` or more with each row of ``b``."""
    near = multiply(a.rounded[rows], b.rounded) * a.scale[rows, None] * b.scale
    # a.b differs by at most |rest a| |b| + |rounded a| |rest b|, and |rounded a| <= 1 + |rest a|.
    doubt = a.error[rows, None] + (1 + a.error[rows, None]) * b.error
    found = near - doubt >= threshold
    i, j = np.nonzero((near + doubt >= threshold) & ~found)
    for start in range(0, len(i), PAIRS_AT_ONCE):
        x, y = i[start:start + PAIRS_AT_ONCE], j[start:start + PAIRS_AT_ONCE]
        product = np.einsum("ij,ij->i", a.exact[rows][x], b.exact[y])
        found[x, y] = product / (a.size[rows][x] * b.size[y]) >= threshold
    return found


def tile_links(a: Tile, b: Tile, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between two tiles, or within one if both are the same.

    Returns the ids of all rows, for each the smallest id it is joined to here, and its number of links.
    """
    same = a is b
    ids = a.ids if same else np.r_[a.ids, b.ids]
    offset = 0 if same else len(a.ids)
    root, counts = ids.copy(), np.zeros(len(ids), np.int64)
    for start in range(0, len(a.ids), ROWS_AT_ONCE):
        found = linked(a, b, slice(start, start + ROWS_AT_ONCE), threshold)
        if same:
            found[np.arange(len(found)), start + np.arange(len(found))] = False
        else:
            counts[offset:] += found.sum(axis=0)
        counts[start:start + len(found)] += found.sum(axis=1)
        for i in np.flatnonzero(found.any(axis=1)).tolist():
            joined = np.unique(np.r_[root[start + i], root[offset + np.flatnonzero(found[i])]])
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
    return ids, root, counts


def similar_vectors(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label") -> DataFrame:
    """Link all vectors of the same label whose cosine is ``threshold`` or more.

    Returns one row per input row: ``vec_id``, ``n_links`` (rows linked to it
    directly), ``component_id`` (the smallest id reachable by links, its own
    included) and ``kept``, true for that smallest id.

    Ids and labels are whole numbers.  A null label, and a vector that is null,
    empty, zero or holds a null or non-finite component, links with nothing, and
    vectors only link with others of their length.  Rows that repeat an id are
    linked like others and share the sum of their links.  A row with a null id has no
    links and is kept.  Other columns are ignored.
    """
    rows = vectors.select(vectors[id_col].cast("long").alias("vec_id"), vectors[label_col].cast("long").alias("label"),
                          vectors[vector_col].alias("vector"))
    rounded = materialize(rows.dropna(subset=["vec_id", "label", "vector"]).mapInArrow(rounded_vectors, ROUNDED_DDL)
                          .withColumn("width", F.octet_length("rounded")))
    group = ["label", "width"]
    large = rounded.groupBy(*group).agg(F.ceil(F.count("*") / VECTORS_PER_TILE).alias("tiles")).where("tiles > 1")
    pairs = rounded.join(broadcast_if_small(large), group, "left").withColumn("tiles", F.coalesce("tiles", F.lit(1))) \
        .withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.col("tiles"))) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))) \
        .withColumn("a", F.least("tile", "other")).withColumn("b", F.greatest("tile", "other"))

    def compare(table: pa.Table) -> pa.Table:
        first, second = table["a"][0].as_py(), table["b"][0].as_py()
        own = table["tile"].to_numpy()
        a = Tile(table, np.flatnonzero(own == first))
        b = a if first == second else Tile(table, np.flatnonzero(own == second))
        ids, root, counts = tile_links(a, b, threshold)
        found = counts > 0
        return pa.table([ids[found], root[found], counts[found]], schema=LINKED)

    links = materialize(pairs.groupBy(*group, "a", "b").applyInArrow(compare, "vec_id long, root long, n long"))
    counts = links.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    roots = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    known = counts.join(roots, counts["vec_id"] == roots["a"], "left").select(
        "vec_id", "n_links", F.col("b").alias("root"))
    return rows.select("vec_id").join(known, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("root", "vec_id").alias("component_id"),
        F.coalesce(F.col("root") == F.col("vec_id"), F.lit(True)).alias("kept"))
