"""Finding licence notices in texts by their word bigrams.

Every line, and every paragraph of several lines, is compared with templates
of licence wording by the Dice coefficient of their sets of word bigrams:
twice the shared bigrams over the sum of both sizes.  Two sets can only reach
a coefficient ``d`` if neither is larger than ``(2 - d) / d`` times the other,
so a passage is only compared with templates of fitting size, and with none if
it holds too few bigrams known from any template.

Some licences differ in a word or a version only.  The bigrams that tell them
apart must be in a passage, however much else it shares with the template.

Notices that stand next to other text, or whose lines begin with comment
marks, are found by windows of as many words as a template, compared in the
same way.

All of it is done by projections over the documents, in Spark's own functions.
Texts without any of a few words, one of which every match must hold, are
skipped.
"""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from millistat.llm.licence_templates import TELLING, TEMPLATES

MIN_DICE = 0.8


def words(text: Column) -> Column:
    """The text's letters and digits in lower case, as an array of words."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def word_pairs(w: Column) -> Column:
    """The pairs of adjacent words in their order, as 64-bit hashes."""
    n = F.greatest(F.size(w) - 1, F.lit(0))
    return F.zip_with(F.slice(w, F.lit(1), n), F.slice(w, F.lit(2), n), lambda a, b: F.xxhash64(a, b))


def bigrams(w: Column) -> Column:
    """The distinct pairs of adjacent words, as 64-bit hashes."""
    return F.array_distinct(word_pairs(w))


def dice(own: Column, other: Column) -> Column:
    """The Dice coefficient of two sets."""
    return 2 * F.size(F.array_intersect(own, other)) / (F.size(own) + F.size(other))


def least_shared(size: int, min_dice: float) -> int:
    """How many of a template's ``size`` bigrams every match holds, as it has at least those it shares."""
    return math.ceil(size * min_dice / (2 - min_dice) - 1e-9)


def marker_words(templates: list[list[str]], min_dice: float) -> list[str]:
    """Words of which every match of a template, given as its words, holds at least one.

    Without them, more of the template's bigrams would be missing than may be.
    """
    found: list[str] = []
    for w in sorted(templates, key=len):
        pairs = set(zip(w, w[1:]))
        may_miss = len(pairs) - least_shared(len(pairs), min_dice)
        left = sorted(set(w) - set(found), key=lambda x: (-len(x), x))
        while pairs and sum(a in found or b in found for a, b in pairs) <= may_miss:
            found.append(left.pop(0))
    return found


def may_match(text: Column, spark: SparkSession, templates: tuple[tuple[str, str], ...], min_dice: float) -> Column:
    """Whether the text holds a marker word."""
    rows = spark.createDataFrame(list(templates), "name string, text string").select(words(F.col("text"))).collect()
    markers = marker_words([r[0] for r in rows], min_dice)
    # The array of one keeps the text from being put in lower case for each word.
    return F.exists(F.array(F.lower(text)), lambda t: functools.reduce(
        operator.or_, (F.contains(t, F.lit(w)) for w in markers), F.lit(False)))


def known_templates(spark: SparkSession, templates: tuple[tuple[str, str], ...],
                    telling: dict[str, tuple[str, ...]]) -> list[Row]:
    """Name, bigrams, number of words and telling bigrams of each template; a fixed table of a few dozen rows."""
    rows = spark.createDataFrame([(name, text, list(telling.get(name, ()))) for name, text in templates],
                                 "name string, text string, phrases array<string>")
    own = bigrams(words(F.col("text")))
    told = F.flatten(F.transform("phrases", lambda p: bigrams(words(p))))
    return rows.select("name", own.alias("bigrams"), F.size(words(F.col("text"))).alias("length"),
                       F.array_intersect(own, told).alias("telling")).where(F.size("bigrams") > 0).collect()


def longs(values: list[int]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<long>")


def holds_all(own: Column, needed: Column) -> Column:
    return F.size(F.array_except(needed, own)) == 0


def passages(text: Column) -> Column:
    """Every line, and every paragraph of more than one line, as ``(kind, position, text)``."""
    def numbered(kind: str, parts: Column) -> Column:
        return F.transform(parts, lambda t, i: F.struct(
            F.lit(kind).alias("kind"), (i + 1).alias("position"), t.alias("passage")))

    paragraphs = F.filter(numbered("paragraph", F.split(text, r"\n[ \t\r]*\n")),
                          lambda p: F.contains(F.trim(p["passage"]), F.lit("\n")))
    return F.concat(numbered("line", F.split(text, "\n")), paragraphs)


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_dice: float = MIN_DICE,
                  templates: tuple[tuple[str, str], ...] = TEMPLATES,
                  telling: dict[str, tuple[str, ...]] = TELLING) -> DataFrame:
    """One row per passage that matches a licence template.

    Returns ``doc_id``, ``kind`` (line or paragraph), ``position`` (from 1 among
    the document's lines or paragraphs), ``licence`` and ``dice`` of the best
    template (of equal ones the last by name), and the ``passage`` itself.

    Null and empty texts match nothing, nor do passages of a single word.
    Rows that repeat a document repeat its matches.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    known = known_templates(docs.sparkSession, templates, telling)
    ratio = (2 - min_dice) / min_dice * (1 + 1e-9)  # never rounded below the true bound
    smallest, largest = (f((len(t.bigrams) for t in known), default=0) for f in (min, max))
    table = F.array(*(F.struct(F.lit(t.name).alias("name"), longs(t.bigrams).alias("bigrams"),
                               longs(t.telling).alias("telling")) for t in known))
    anywhere = sorted({b for t in known for b in t.bigrams})

    fits = F.filter(table, lambda t: (F.size(t["bigrams"]) <= F.size("own") * ratio)
                    & (F.size("own") <= F.size(t["bigrams"]) * ratio) & holds_all(F.col("own"), t["telling"]))
    best = F.array_max(F.transform(fits, lambda t: F.struct(
        dice(F.col("own"), t["bigrams"]).alias("dice"), t["name"].alias("licence"))))
    found = (
        docs.where(may_match(docs[text_col], docs.sparkSession, templates, min_dice))
        .select(docs[id_col].alias("doc_id"), F.inline(passages(docs[text_col])))
        # Exploding an array of one keeps the conditions below from each computing the bigrams again.
        .select("*", F.explode(F.array(bigrams(words(F.col("passage"))))).alias("own"))
        .where(F.size("own").between(math.ceil(smallest / ratio), math.floor(largest * ratio)))
        .where(F.size(F.filter("own", lambda b: b.isin(anywhere))) >= F.size("own") / ratio)
        .withColumn("best", best)
    )
    return found.where(F.col("best.dice") >= min_dice).select(
        "doc_id", "kind", "position", F.col("best.licence"), F.col("best.dice"), "passage")


def find_embedded_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_dice: float = MIN_DICE,
                           templates: tuple[tuple[str, str], ...] = TEMPLATES,
                           telling: dict[str, tuple[str, ...]] = TELLING) -> DataFrame:
    """One row per licence notice anywhere in a text, whatever stands before, after or between its lines.

    Windows of as many words as a template are compared with it, each starting
    at one of its bigrams.  Of overlapping matches the best is returned, with the
    columns of ``find_licences``: ``kind`` is ``words``, ``position`` that of the
    first word in the document (from 1), and ``passage`` its words in lower case.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    spark = docs.sparkSession
    known = known_templates(spark, templates, telling)
    table = F.array(*(F.struct(
        F.lit(t.name).alias("licence"), longs(t.bigrams).alias("bigrams"), longs(t.telling).alias("telling"),
        F.lit(t.length).alias("length"), F.lit(least_shared(len(t.bigrams), min_dice)).alias("least")) for t in known))
    anywhere = sorted({b for t in known for b in t.bigrams})

    def let(value: Column, then: Callable[[Column], Column]) -> Column:
        """``then`` of a value that is computed once."""
        return F.transform(F.array(value), then)[0]

    def matches(t: Column) -> Column:
        """The windows that match a template."""
        places = F.transform(F.filter("hits", lambda h: F.array_contains(t["bigrams"], h["pair"])), lambda h: h["at"])
        # A window can only match if it holds enough of the template's bigrams.
        starts = let(places, lambda p: F.filter(
            p, lambda at, i: F.get(p, i + t["least"] - 1) <= at + t["length"] - 2))
        windows = F.transform(starts, lambda at: let(
            F.array_distinct(F.slice("pairs", at + 1, t["length"] - 1)), lambda own: F.struct(
                at.alias("at"), F.when(holds_all(own, t["telling"]), dice(own, t["bigrams"])).alias("dice"),
                t["length"].alias("length"),
                t["licence"].alias("licence"))))
        return F.filter(windows, lambda w: w["dice"] >= min_dice)

    def keep_better(kept: Column, w: Column) -> Column:
        """Adds a window, or puts it in place of the last one if they overlap and it is better."""
        last = F.get(kept, F.size(kept) - 1)
        rank = [F.struct(x["dice"], x["length"], x["licence"]) for x in (w, last)]
        return F.when((F.size(kept) == 0) | (w["at"] >= last["at"] + last["length"]), F.concat(kept, F.array(w))) \
            .when(rank[0] > rank[1], F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(w))).otherwise(kept)

    none = F.array().cast("array<struct<at:int,dice:double,length:int,licence:string>>")
    hits = F.filter(F.transform("pairs", lambda b, i: F.struct(i.alias("at"), b.alias("pair"))),
                    lambda h: h["pair"].isin(anywhere))
    fits = F.filter(table, lambda t: (F.size("hits") >= t["least"]) & holds_all(F.col("hits")["pair"], t["telling"]))
    return (
        docs.where(may_match(docs[text_col], spark, templates, min_dice))
        # Exploding an array of one computes each step once.
        .select(docs[id_col].alias("doc_id"), F.explode(F.array(words(docs[text_col]))).alias("words"))
        .select("*", F.explode(F.array(word_pairs(F.col("words")))).alias("pairs"))
        .select("*", F.explode(F.array(hits)).alias("hits"))
        .select("doc_id", "words", F.explode(F.array(F.array_sort(F.flatten(F.transform(fits, matches))))).alias("found"))
        .select("doc_id", "words", F.inline(F.aggregate("found", none, keep_better)))
        .select("doc_id", F.lit("words").alias("kind"), (F.col("at") + 1).alias("position"), "licence", "dice",
                F.array_join(F.slice("words", F.col("at") + 1, F.col("length")), " ").alias("passage"))
    )
