"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each is a function ``(spark, docs,
tables_dir) -> DataFrame``; its result is written as Parquet and read again as
the next step's documents, so a lost executor never repeats an earlier step.
All but the last step keep the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millistat.llm.exact_dedup import drop_exact_duplicates
from millistat.llm.near_dedup import drop_near_duplicates
from millistat.llm.packing import pack_documents
from millistat.llm.quality import learn_quality, quality_scorer
from millistat.llm.queries import training_labels, vocabulary_file
from millistat.llm.toxicity import learn_toxicity
from millistat.session import work_dir

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5


def unused_name(docs: DataFrame) -> str:
    """A name for one more column."""
    return "score" + "_" * max(map(len, docs.columns))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose quality score is below ``MIN_QUALITY``."""
    score = quality_scorer(*learn_quality(docs, training_labels(spark, tables_dir)))
    name = unused_name(docs)
    return score(docs, "text", name).where(F.col(name) >= MIN_QUALITY).drop(name)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is ``MIN_TOXICITY`` or more."""
    score = learn_toxicity(docs, training_labels(spark, tables_dir))
    name = unused_name(docs)
    return score(docs, "text", name).where(F.col(name) < MIN_TOXICITY).drop(name)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the tokens of what is left into sequences of 2048."""
    return pack_documents(docs, vocabulary_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table; returns the pieces of the packed sequences."""
    folder = f"{work_dir(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
