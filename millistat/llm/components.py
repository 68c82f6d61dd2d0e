"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millistat.llm.batches import record_batch
from millistat.session import materialize

#: Nodes whose links a task joins in memory at once.
NODES_AT_ONCE = 1 << 18


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in reach."""
    both = links.union(links.select("b", "a"))
    nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _flatten(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    nearest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(nearest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(nearest.select("a", F.col("m").alias("b"))).distinct()


def _alternating(links: DataFrame) -> DataFrame:
    """Components of any number of links: two steps alternate, each with a map-side minimum per node, until nothing changes."""
    state = None
    while True:
        links = materialize(_flatten(_toward_smallest(links)))
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            return links
        state = now


def _joined_in_tasks(links: DataFrame) -> DataFrame:
    """``(a, b)`` for every node ``a``, where ``b`` is the smallest id that the links at hand in a task lead to.

    A node has one row for each ``NODES_AT_ONCE`` nodes of a task at most, however many links it has.
    """
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}

        def root(node: int) -> int:
            above = parent.setdefault(node, node)
            while above != node:
                parent[node] = parent[above]
                node, above = above, parent[above]
            return node

        for batch in batches:
            for a, b in zip(*(c.to_pylist() for c in batch.columns)):
                a, b = root(a), root(b)
                parent[max(a, b)] = min(a, b)
            if len(parent) >= NODES_AT_ONCE:
                yield record_batch(schema, list(parent), list(map(root, parent)))
                parent.clear()
        yield record_batch(schema, list(parent), list(map(root, parent)))

    return links.mapInArrow(join, "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """``(a, b)`` for every linked node ``a``, where ``b`` is the smallest id of its component.

    ``links`` holds pairs ``(a, b)`` in either order.  The smallest id itself
    has no row.  Each task first joins its own links, so a node with thousands
    of them is shuffled as a few rows.  What is left are links between the
    smallest ids that different tasks found for one node.
    """
    found = materialize(_joined_in_tasks(links.select("a", "b").where("a != b")).groupBy("a").agg(
        F.min("b").alias("b"), F.collect_set("b").alias("all")))
    rest = materialize(found.where(F.size("all") > 1).select(F.explode("all").alias("a"), "b").where("a != b").distinct())
    left = rest.count()
    if left:
        roots = _joined_in_tasks(rest.coalesce(1)) if 2 * left <= NODES_AT_ONCE else _alternating(rest)
        found = found.join(roots.select(F.col("a").alias("b"), F.col("b").alias("root")), "b", "left") \
            .select("a", F.coalesce("root", "b").alias("b"))
    return materialize(found.select("a", "b").where("a != b"))
