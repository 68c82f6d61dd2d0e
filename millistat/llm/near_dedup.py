"""Near-duplicate documents by shared runs of words and banded alignment.

A document is its sequence of words.  Every run of five words, labelled with
its occurrence number in the document, is hashed, and the smallest hashes are
the document's signatures.  As all documents rank runs alike, similar ones
mostly pick the same, from all parts of the text.

Texts with a common signature are candidates, if the run lies where an
alignment within the permitted distance could match it.  Candidates are aligned
word by word within a band, and linked where the edit similarity is high
enough; linked texts form a class.

In small buckets of equal signatures all texts are compared with each other; in
larger ones each is first compared with the smallest and the largest id, which
joins thousands of copies in linear time.  All other pairs of a large bucket
whose texts are not in one class by then are compared too: by sets of their
words, which rule out most pairs of unrelated texts that quote one passage, and
by alignment.  Large buckets are cut into blocks, and each pair of blocks is a
group of its own.

Copies with equal words are linked by a digest beforehand and only one of them
goes through the search.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millistat.llm.batches import record_batch, text_slices, texts
from millistat.llm.components import connected_components
from millistat.llm.perfect_hash import mixed
from millistat.session import materialize

RUN_WORDS = 5
#: Runs picked from each text.
SIGNATURES = 64
#: Texts in a bucket that are all aligned with each other at once.
SMALL_BUCKET = 16
#: Texts of a larger bucket that are compared as one block.
BLOCK = 4096
#: Stands for the distance to the next smaller signature where there is none.
NO_GAP = (1 << 31) - 1
#: Bits in the set of a text's words; sets of more than an eighth as many words have more.
WORD_BITS = 2048
#: Bits of a smaller set, which rules out most pairs of short texts.
FEW_BITS = 256
#: Bits of the largest sets that are compared for many pairs at once, and the number of pairs.
MANY_BITS, MANY_PAIRS = 1 << 14, 1 << 11
#: Pairs of texts that a task looks at together.
PAIRS_AT_ONCE = 1 << 14
#: Bits that tell which ids are wanted, in cells of 64.
ID_BITS = 1 << 25
MIN_SIMILARITY = 0.8
#: Words of which an alignment keeps bit vectors as long as the text.
DENSE_WORDS = 2000

FACTOR = np.uint64(0x9E3779B97F4A7C15)

#: Maps ASCII letters and digits to lower case and all other ASCII characters to a space.
WORD_BYTES = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    """The text's words in lower case, without ASCII punctuation."""
    return text.lower().encode().translate(WORD_BYTES).split()


def word_codes(words: list[bytes]) -> np.ndarray:
    """A hash of every word."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), ">u8").astype(np.uint64)


def numbered(codes: np.ndarray) -> np.ndarray:
    """A hash of every code with its occurrence number."""
    order = np.argsort(codes, kind="stable")
    ordered = codes[order]
    place = np.arange(len(codes))
    first = np.maximum.accumulate(np.where(np.r_[True, ordered[1:] != ordered[:-1]], place, 0))
    number = np.empty(len(codes), np.uint64)
    number[order] = place - first
    return mixed(codes + number * FACTOR, 3)


def run_hashes(words: list[bytes]) -> np.ndarray:
    """A hash of every run of five words (of all words, if fewer) with its occurrence number."""
    codes = word_codes(words)
    size = min(RUN_WORDS, len(codes))
    runs = codes[:len(codes) - size + 1].copy()
    for i in range(1, size):
        runs = runs * FACTOR + codes[i:len(codes) - size + 1 + i]
    return numbered(runs)


def signatures(words: list[bytes]) -> np.ndarray:
    """The smallest run hashes, each with the place of its run; none for under two runs."""
    runs = run_hashes(words) if words else np.zeros(0, np.uint64)
    if len(runs) < 2:
        return np.zeros((0, 2), np.int64)
    picked = np.argpartition(runs, SIGNATURES)[:SIGNATURES] if len(runs) > SIGNATURES else np.arange(len(runs))
    return np.stack([runs[picked].view(np.int64), picked], axis=1)


def word_set(words: list[bytes]) -> bytes:
    """The text's words with their occurrence numbers as a set of hashes: one bit for each value that occurs.

    There are at least eight bits for each word, so that few words of one text are hidden by those of another.
    """
    size = max(WORD_BITS, 1 << (8 * len(words) - 1).bit_length())
    bits = np.zeros(size, bool)
    if words:
        bits[numbered(word_codes(words)) % np.uint64(size)] = True
    return np.packbits(bits).tobytes()


def folded(bits: bytes, size: int) -> np.ndarray:
    """A set of hashes as one of ``size`` bytes, which divides its own."""
    return np.bitwise_or.reduce(np.frombuffer(bits, np.uint8).reshape(-1, size), axis=0)


def sets_within(a: bytes, b: bytes, limit: float) -> bool:
    """Whether either set of words has at most ``limit`` bits that the other lacks."""
    size = min(len(a), len(b))
    a, b = (int.from_bytes(folded(bits, size).tobytes()) for bits in (a, b))
    return max((a & ~b).bit_count(), (b & ~a).bit_count()) <= limit


def pairs_within(sets: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """Whether each pair of rows of ``sets`` has at most ``limit`` bits in either that the other lacks."""
    keep = np.zeros(len(a), bool)
    for part in (slice(at, at + MANY_PAIRS) for at in range(0, len(a), MANY_PAIRS)):
        x, y = sets[a[part]], sets[b[part]]
        keep[part] = np.maximum(np.bitwise_count(x & ~y).sum(axis=1), np.bitwise_count(y & ~x).sum(axis=1)) <= limit[part]
    return keep


def bits_at(places: list[int], first: int, width: int) -> int:
    """A number with the bits of those ``places`` set that are among the ``width`` ones from ``first``."""
    bits = bytearray(width // 8 + 1)
    for place in places[bisect_left(places, first):bisect_left(places, first + width)]:
        bits[place - first >> 3] |= 1 << (place - first & 7)
    return int.from_bytes(bits, "little")


def word_places(words: list) -> tuple[dict, dict]:
    """The places of each word: as bits of a number, and for the rarer words of a long text as lists.

    At most ``DENSE_WORDS`` words have bits, so memory grows with the length
    of the text and not with its square.
    """
    dense: dict = {}
    if len(words) <= DENSE_WORDS:
        for i, word in enumerate(words):
            dense[word] = dense.get(word, 0) | 1 << i
        return dense, {}
    places: dict = {}
    for i, word in enumerate(words):
        places.setdefault(word, []).append(i)
    for word in [w for w, found in places.items() if len(found) > len(words) // DENSE_WORDS]:
        dense[word] = bits_at(places.pop(word), 0, len(words))
    return dense, places


def within_distance(a: list, b: list, limit: int) -> bool:
    """Whether at most ``limit`` insertions, deletions and replacements turn ``a`` into ``b``.

    Only the cells within ``limit`` of the diagonal are computed.  A column of
    the band is a pair of bit vectors that hold where the distance rises and
    falls by one from row to row.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > limit:
        return False
    limit = min(limit, len(a))
    width = 2 * limit + 2
    mask, diagonal = (1 << width) - 1, 1 << (width - 1)
    dense, sparse = word_places(a)
    rises, falls = mask ^ (1 << (width - limit - 1)) - 1, 0
    distance, last = limit, diagonal >> 1
    for column, word in enumerate(b):
        shift = column + limit + 1 - width
        if word in sparse:
            same = bits_at(sparse[word], shift, width)
        else:
            same = dense.get(word, 0)
            same = (same >> shift if shift >= 0 else same << -shift) & mask
        zero = ((((same & rises) + rises) ^ rises) | same | falls) & mask
        right_up = falls | mask & ~(zero | rises)
        right_down = zero & rises
        if column < len(a) - limit:
            distance += not zero & diagonal
        else:
            distance += bool(right_up & last) - bool(right_down & last)
            last >>= 1
        rises = right_down | mask & ~(zero >> 1 | right_up)
        falls = zero >> 1 & right_up
    return distance <= limit


def similar(a: str, b: str, min_similarity: float) -> bool:
    """Whether the word edit distance is at most ``1 - min_similarity`` of the longer text."""
    a, b = words_of(a), words_of(b)
    longest = max(len(a), len(b))
    limit = int(longest * (1 - min_similarity) + 1e-9)
    # Words that only one text has already tell most others apart.
    counts = Counter(a), Counter(b)
    if max((counts[0] - counts[1]).total(), (counts[1] - counts[0]).total()) > limit:
        return False
    if longest > DENSE_WORDS and within_distance(a, b, limit // 5):  # a narrow band finds close copies
        return True
    return within_distance(a, b, limit)


def _sketches(docs: DataFrame) -> DataFrame:
    """``(doc_id, high, low, words, word_set, signatures, places)``: a digest, the number and the set of each document's words, and its signatures."""
    schema = pa.schema([("doc_id", pa.int64()), ("high", pa.int64()), ("low", pa.int64()), ("words", pa.int32()), ("word_set", pa.binary()),
                        ("signatures", pa.list_(pa.int64())), ("places", pa.list_(pa.int32()))])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            digests, sizes, sets, found = [], [], [], []
            for text in texts(part.column(1)):
                words = words_of(text)
                digests.append(xxhash.xxh3_128_digest(b" ".join(words) if words else b" " + text.encode()))
                sizes.append(len(words))
                sets.append(word_set(words))
                found.append(signatures(words))
            halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            yield record_batch(schema, part.column(0), halves[:, 0], halves[:, 1], sizes, sets,
                               [f[:, 0] for f in found], [f[:, 1].astype(np.int32) for f in found])

    return docs.mapInArrow(
        sketch, "doc_id long, high long, low long, words int, word_set binary, signatures array<long>, places array<int>")


def _shared(sketches: DataFrame) -> DataFrame:
    """``(signature, text, first, last, size)``: each text with a signature that others have, and its bucket's ends and size.

    Most signatures occur once, so they are shuffled a single time for both the buckets and the join.
    """
    entries = sketches.select("doc_id", "words", F.arrays_zip("signatures", "places").alias("picked")) \
        .select("doc_id", "words", F.inline("picked").alias("signature", "place")) \
        .select("signature", F.struct("doc_id", "place", "words").alias("text")).repartition("signature")
    buckets = entries.groupBy("signature").agg(
        F.min("text").alias("first"), F.max("text").alias("last"), F.count("*").alias("size"))
    return materialize(entries.join(buckets.where("first.doc_id < last.doc_id"), "signature"))


def _candidates(shared: DataFrame, min_similarity: float) -> DataFrame:
    """Distinct pairs ``(a, b)``, a < b, of texts that share a signature where an alignment could match it.

    If it matches a run, the distance is at least the difference of the numbers
    of words before it plus that of the numbers after it.  Of large buckets only
    pairs with an end are given.
    """
    small = shared.where(F.col("size") <= SMALL_BUCKET).select("signature", "text")
    pairs = small.join(small.withColumnRenamed("text", "other"), "signature").select("text", "other").union(
        shared.where(F.col("size") > SMALL_BUCKET).select("text", F.explode(F.array("first", "last")).alias("other"))
        .select(F.least("text", "other"), F.greatest("text", "other")))
    before = F.col("text.place") - F.col("other.place")
    after = F.col("text.words") - F.col("other.words") - before
    longest = F.greatest("text.words", "other.words")
    return pairs.where("text.doc_id < other.doc_id") \
        .where(F.abs(before) + F.abs(after) <= longest * (1 - min_similarity) + 1e-9) \
        .select(F.col("text.doc_id").alias("a"), F.col("other.doc_id").alias("b")).distinct()


def _meetings(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """``(signature, size, doc_id, place, words, root, previous, gap)``: the texts of large buckets that need comparing.

    Texts that quote one passage share many signatures.  ``previous`` is the text's next smaller signature in a large
    bucket, and ``gap`` how far away it is.  Two texts that are equal in both meet in that bucket in the same way, so
    they are left to it.  Buckets in which this holds for all texts are left out.
    """
    large = shared.where(F.col("size") > SMALL_BUCKET).select("signature", "size", "text.*") \
        .join(classes.toDF("doc_id", "root"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    mixed = large.groupBy("signature").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    smaller = Window.partitionBy("doc_id", "words").orderBy("signature")
    found = materialize(large.join(mixed.select("signature"), "signature").select(
        "signature", "size", "doc_id", "place", "words", "root", F.coalesce(F.lag("signature").over(smaller), F.lit(0)).alias("previous"),
        F.coalesce(F.col("place") - F.lag("place").over(smaller), F.lit(NO_GAP)).alias("gap")))
    before = F.struct("previous", "gap")
    fresh = found.groupBy("signature").agg(F.min(before).alias("low"), F.max(before).alias("high"), F.max("gap").alias("most")) \
        .where((F.col("low") < F.col("high")) | (F.col("most") == NO_GAP))
    return found.join(fresh.select("signature"), "signature")


def _unlinked_candidates(shared: DataFrame, classes: DataFrame, sketches: DataFrame, min_similarity: float) -> DataFrame:
    """The pairs of large buckets whose texts are in different classes and whose words could be similar enough.

    The distance of two texts is at least the number of words that only one of them has, each occurrence counted.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    texts = _meetings(shared, classes).withColumn("own", F.pmod(F.xxhash64("doc_id"), blocks).cast("int")) \
        .join(sketches.select("doc_id", "word_set").dropDuplicates(["doc_id"]), "doc_id") \
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    groups = texts.select("signature", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"),
                          "own", "doc_id", "place", "words", "root", "previous", "gap", "word_set").groupBy("signature", "left", "right")
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(group: pa.Table) -> pa.Table:
        own, ids, place, words, root, previous, gap = (
            group.column(c).to_numpy() for c in ("own", "doc_id", "place", "words", "root", "previous", "gap"))
        whole = group.column("word_set").to_pylist()
        sizes = np.array([len(bits) * 8 for bits in whole])
        levels = []
        for size in (FEW_BITS, *np.unique(sizes[sizes <= MANY_BITS]).tolist()):
            rows = np.flatnonzero(sizes >= size)
            row = np.zeros(len(whole), np.int64)
            row[rows] = np.arange(len(rows))
            levels.append((size, row, np.stack([folded(whole[i], size // 8) for i in rows]).view(np.uint64)))
        left, right = (np.flatnonzero(own == group.column(c)[0].as_py()) for c in ("left", "right"))
        found = [np.zeros((0, 2), np.int64)]
        step = 1 + PAIRS_AT_ONCE // len(right) if len(right) else 1
        for rows in (left[at:at + step, None] for at in range(0, len(left), step)):
            limit = np.maximum(words[rows], words[right]) * (1 - min_similarity) + 1e-9
            before = place[rows] - place[right]
            near = np.abs(before) + np.abs(words[rows] - words[right] - before) <= limit
            met = (previous[rows] == previous[right]) & (gap[rows] == gap[right]) & (gap[rows] != NO_GAP)
            i, j = np.nonzero(near & ~met & (root[rows] != root[right]))
            a, b, limit = rows[i, 0], right[j], limit[i, j]
            for size, row, sets in levels:
                least = np.minimum(sizes[a], sizes[b])
                keep = np.ones(len(a), bool)
                at = np.flatnonzero(least >= size if size in (FEW_BITS, WORD_BITS) else least == size)
                keep[at] = pairs_within(sets, row[a[at]], row[b[at]], limit[at])
                a, b, limit = a[keep], b[keep], limit[keep]
            keep = [max(len(whole[x]), len(whole[y])) * 8 <= MANY_BITS or sets_within(whole[x], whole[y], most)
                    for x, y, most in zip(a.tolist(), b.tolist(), limit.tolist())]
            a, b = a[np.array(keep, bool)], b[np.array(keep, bool)]
            found.append(np.sort(np.stack([ids[a], ids[b]], axis=1), axis=1))
        return pa.Table.from_arrays(list(map(pa.array, np.unique(np.concatenate(found), axis=0).T)), schema=schema)

    return groups.applyInArrow(compare, "a long, b long").distinct()


def _with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, and a few others.

    A bit for the hash of each id is sent to all tasks, at most ``ID_BITS``
    however many there are, so that mostly texts that are needed get shuffled.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS))
    cells = ids.select(F.shiftright(place, 6).alias("cell"), F.expr("1L").alias("one"), (place % 64).cast("int").alias("bit")) \
        .groupBy("cell").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits"))
    return docs.withColumn("place", place).withColumn("cell", F.shiftright("place", 6)).join(F.broadcast(cells), "cell") \
        .where(F.getbit("bits", F.col("place") % 64) == 1).select(*docs.columns)


def _verified(pairs: DataFrame, docs: DataFrame, min_similarity: float) -> DataFrame:
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_at=2):
            keep = [similar(x, y, min_similarity) for x, y in zip(texts(part.column(2)), texts(part.column(3)))]
            yield record_batch(schema, *(part.column(i).filter(pa.array(keep, pa.bool_())) for i in (0, 1)))

    needed = _with_ids(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))).repartition("doc_id")
    left, right = (needed.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")) for c in ("a", "b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(align, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``(doc_id, class_id, kept)`` per row; ``class_id`` is the smallest id of the document's class.

    Two documents are near duplicates if the edit distance between their words
    is at most ``1 - min_similarity`` of the longer one, and they share runs of
    five words; classes are closed over such links.  The document that gives
    the class its id is kept.

    Documents with equal words always share a class, whatever their length; so
    do equal texts without any word, with null counting as empty.  Rows with a
    null id have a null class and are kept; rows that repeat an id share their
    result (ids should not repeat with different texts).
    """
    docs = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))
    sketches = materialize(_sketches(docs))
    known = sketches.where("doc_id is not null")
    groups = known.groupBy("high", "low").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copies = known.select("doc_id", "high", "low").join(groups.where("first < last"), ["high", "low"]) \
        .select(F.col("doc_id").alias("a"), F.col("first").alias("b")).where("a != b")
    copies = materialize(copies)
    originals = known.join(copies.select(F.col("a").alias("doc_id")), "doc_id", "left_anti")
    shared = _shared(originals)
    links = _verified(materialize(_candidates(shared, min_similarity)), docs, min_similarity)
    classes = connected_components(links.union(copies))
    rest = materialize(_unlinked_candidates(shared, classes, originals, min_similarity))
    more = materialize(_verified(rest, docs, min_similarity))
    if not more.isEmpty():
        classes = connected_components(classes.union(more))
    classes = classes.toDF("doc_id", "root")
    return sketches.select("doc_id").join(classes, "doc_id", "left").select(
        "doc_id", F.coalesce("root", "doc_id").alias("class_id"), F.col("root").isNull().alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``docs`` with all its columns, and one document of each class of near duplicates."""
    dropped = near_duplicates(docs, id_col, text_col, min_similarity).where("not kept") \
        .select(F.col("doc_id").alias("__dropped_id"))
    return docs.join(dropped, docs[id_col] == dropped["__dropped_id"], "left_anti")
