"""Exact de-duplication by merging sorted runs of text digests in a tree.

Documents are dealt into *runs* by a hash of their id.  A run is a sorted list
with one entry per distinct digest: the smallest or largest document id that has
the text, and how many documents have it.  Runs then meet in rounds, as in a
binomial tree: in each round ``fan_in`` neighbouring runs are merged into one,
equal digests collapse and the better id survives, until a single run is left.

Runs are cut into slices by digest, as many as the number of documents asks
for, so a merge holds a few hundred entries however large the table is.  A text
that a third of all documents share is one entry per run before runs meet.

Entries are sorted by a 64-bit hash of the text and its SHA-256; they only
collapse if both agree, at every level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millistat.session import materialize

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

RUNS = 64
FAN_IN = 8

#: Documents per slice of a run, on average over all slices.
SLICE_SIZE = 256


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is; null becomes empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), ASCII_UPPER, ASCII_UPPER.lower())


def sorted_runs(digests: DataFrame, keep: str, runs: int, slices: int) -> DataFrame:
    """``(run, slice, entries)`` of ``digests(doc_id, short, sha)``, with sorted entries ``(short, sha, best, n)``."""
    better = F.max if keep == "largest" else F.min
    return (
        digests.groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(runs)).alias("run"), "short", "sha")
        .agg(better("doc_id").alias("best"), F.count("*").alias("n"))
        .groupBy("run", F.pmod("short", F.lit(slices)).alias("slice"))
        .agg(F.sort_array(F.collect_list(F.struct("short", "sha", "best", "n"))).alias("entries"))
    )


def merge_runs(slices: DataFrame, keep: str, runs: int = RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """Merge the sorted runs ``slices(run, slice, entries)`` until one run is left."""
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    better = F.array_max if keep == "largest" else F.array_min

    def same(a: Column, b: Column) -> Column:
        return (a["short"] == b["short"]) & (a["sha"] == b["sha"])

    def collapsed(entry: Column, i: Column) -> Column:
        """The first of equal entries stands for all of them, at most one from each run; the others become null."""
        equal = F.filter(F.slice("merged", i + 1, F.lit(fan_in)), lambda other: same(entry, other))
        return F.when((i == 0) | ~same(entry, F.get("merged", i - 1)), F.struct(
            entry["short"].alias("short"), entry["sha"].alias("sha"),
            better(F.transform(equal, lambda e: e["best"])).alias("best"),
            F.aggregate(equal, F.lit(0).cast("long"), lambda n, e: n + e["n"]).alias("n")))

    while runs > 1:
        runs = -(-runs // fan_in)
        slices = (
            slices.groupBy(F.floor(F.col("run") / fan_in).alias("run"), "slice")
            # The sort merges lists that are in order already.
            .agg(F.sort_array(F.flatten(F.collect_list("entries"))).alias("merged"))
            .select("run", "slice", F.filter(F.transform("merged", collapsed), F.isnotnull).alias("entries"))
        )
    return slices


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "largest", runs: int = RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """Find documents with equal text, ignoring the case of A-Z.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's
    ``keep`` = "largest" or "smallest" id), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text.

    A null text counts as empty, and all empty texts are equal.  A null id
    never wins over another one; a group of null ids only has a null
    ``keep_id`` and keeps its rows.  Rows that repeat an id and its text
    count each and share their decision.  Other columns are ignored, and an
    empty table gives an empty result.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError("keep must be 'largest' or 'smallest'")
    text = ascii_lower(docs[text_col])
    digests = materialize(docs.select(
        docs[id_col].alias("doc_id"), text.alias("norm")
    ).select("doc_id", F.xxhash64("norm").alias("short"), F.unhex(F.sha2("norm", 256)).alias("sha")))
    slices = digests.count() // SLICE_SIZE + 1
    merged = merge_runs(sorted_runs(digests, keep, runs, slices), keep, runs, fan_in)
    groups = merged.select(F.inline("entries")).where("n > 1")
    return (
        digests.join(groups, ["short", "sha"], "left")
        .select(
            "doc_id",
            F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("best")).alias("keep_id"),
            F.coalesce("n", F.lit(1).cast("long")).alias("group_size"),
            F.when(F.col("n").isNull() | F.col("best").isNull(), True)
            .otherwise(F.col("doc_id").eqNullSafe(F.col("best"))).alias("kept"),
            F.lower(F.hex("sha")).alias("text_sha256"))
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          keep: str = "largest") -> DataFrame:
    """``docs`` with all its columns, without the documents that repeat a kept one.

    Rows with a null id stay, as do rows that repeat both id and text of a kept
    document.  An id may stand for several texts; each is decided by itself.
    """
    dropped = exact_duplicates(docs, id_col, text_col, keep).where(
        ~F.col("kept") & F.col("doc_id").isNotNull()
    ).select(F.struct("doc_id", F.unhex("text_sha256").alias("sha")).alias("dropped")).alias("copies")
    own = F.struct(docs[id_col].alias("doc_id"), F.unhex(F.sha2(ascii_lower(docs[text_col]), 256)).alias("sha"))
    return docs.join(dropped, own == F.col("copies.dropped"), "left_anti")
