"""A toxicity classifier: boosted trees over a few dense features, with isotonic calibration.

The lexicon holds words and word beginnings that occur almost only in toxic
documents, with how well that is known.  Trees learn from lexicon densities, how
near those words are to someone addressed, capitals, punctuation and obfuscated
spelling.  Labelled documents are split into folds: the features of each fold
come from a lexicon of the other folds, so that chance finds are not trusted,
and the last fold calibrates the scores of trees grown on the others.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millistat.llm.batches import add_text_values
from millistat.llm.sampling import bounded_sample
from millistat.llm.toxic_features import WordKinds, document_terms, features
from millistat.session import materialize

FOLDS = 5
MIN_TOXIC_DOCS = 3
MIN_TOXIC_SHARE = 0.6
#: How far scores move towards the share of toxic documents, as a calibration step may rest on few of them.
SHRINK = 0.02


def with_features(docs: DataFrame, text_col: str, new_col: str, lexicon: dict[str, int]) -> DataFrame:
    """``docs`` with a vector of the features of each text."""
    def prepare() -> Callable[[str], list[float]]:
        kinds = WordKinds(lexicon)
        return lambda text: features(text, kinds)

    return add_text_values(docs, text_col, new_col, prepare, many=True).withColumn(new_col, array_to_vector(new_col))


def learn_lexicons(labelled: DataFrame, max_terms: int) -> list[dict[str, int]]:
    """Up to ``max_terms`` terms of ``labelled(label, text, fold)`` found almost only in toxic documents, with the number of those.

    The first lexicons leave out one fold each; the last one is of all folds.
    """
    others = [F.lit(True) if f == FOLDS else F.col("fold") != f for f in range(FOLDS + 1)]
    counts = labelled.select("label", "fold", "text").mapInArrow(document_terms, "label int, fold int, term string") \
        .groupBy("term").agg(*(F.sum(F.when(o, F.col("label"))).alias(f"toxic{f}") for f, o in enumerate(others)),
                             *(F.count(F.when(o, 1)).alias(f"n{f}") for f, o in enumerate(others)))
    support = [F.when((F.col(f"toxic{f}") >= MIN_TOXIC_DOCS) & (F.col(f"toxic{f}") >= MIN_TOXIC_SHARE * F.col(f"n{f}")),
                      F.col(f"toxic{f}")).otherwise(0).alias(f"s{f}") for f in range(FOLDS + 1)]
    found = counts.select("term", *support, f"toxic{FOLDS}").where(F.greatest(*(f"s{f}" for f in range(FOLDS + 1))) > 0) \
        .orderBy(F.desc(f"toxic{FOLDS}"), "term").limit(max_terms).collect()
    return [{r["term"]: r[f"s{f}"] for r in found if r[f"s{f}"]} for f in range(FOLDS + 1)]


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, max_terms: int = 20_000,
                   n_trees: int = 20, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Callable[[DataFrame, str, str], DataFrame]:
    """Fit ``n_trees`` trees on about ``max_rows`` of the labelled documents and the ``max_terms`` best known toxic terms.

    ``labels`` holds ids and labels 0 or 1; rows with a null in either are left
    out.  Returns a function ``(docs, text_col, score_col) -> docs`` that adds the
    probability that a text is toxic, from its whole length.  A null text counts
    as empty.  If the sample or its last fold lacks one of the labels, every score is
    the share of toxic documents in the sample.
    """
    labels = labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("label")).dropna()
    sample = F.broadcast(bounded_sample(labels, "id", max_rows))
    rows = materialize(
        docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text")).join(sample, "id")
        .select("label", "text", F.pmod(F.xxhash64(F.lit("fold"), "id"), F.lit(FOLDS)).cast("int").alias("fold")))
    *others, lexicon = learn_lexicons(rows, max_terms)
    known = materialize(functools.reduce(DataFrame.union, (
        with_features(rows.where(F.col("fold") == fold), "text", "features", own).select(
            "fold", F.col("label").cast("double").alias("label"), "features") for fold, own in enumerate(others))).coalesce(4))
    train, calibrate = known.where(F.col("fold") < FOLDS - 1), known.where(F.col("fold") == FOLDS - 1)
    share = rows.agg(F.avg("label")).first()[0] or 0.0
    if any(part.select("label").distinct().count() < 2 for part in (train, calibrate)):
        return lambda docs, text_col, score_col: docs.withColumn(score_col, F.lit(float(share)))

    trees = GBTClassifier(maxIter=n_trees, maxDepth=3, stepSize=0.5, minInstancesPerNode=5, seed=1,
                          predictionCol="__class").setRawPredictionCol("__raw").setProbabilityCol("__probability").fit(train)
    raw = F.element_at(vector_to_array("__raw"), 2)
    steps = IsotonicRegression(featuresCol="__margin", labelCol="label").fit(
        trees.transform(calibrate).select("label", raw.alias("__margin")))
    trees.setFeaturesCol("__features")
    steps.setFeaturesCol("__margin").setPredictionCol("__calibrated")

    def score(docs: DataFrame, text_col: str, score_col: str) -> DataFrame:
        columns = [f"`{c}`" for c in docs.columns if c != score_col]
        found = trees.transform(with_features(docs, text_col, "__features", lexicon))
        found = steps.transform(found.withColumn("__margin", raw))
        return found.select(*columns, (F.col("__calibrated") * (1 - SHRINK) + share * SHRINK).alias(score_col))

    return score
