"""The corpus operators applied to a folder of tables, each a function ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millistat.llm.bpe import decode_ids, encode_texts
from millistat.llm.exact_dedup import exact_duplicates
from millistat.llm.hard_negatives import hard_negatives
from millistat.llm.language_id import identify_languages, learn_dictionaries
from millistat.llm.licences import find_embedded_licences, find_licences
from millistat.llm.line_dedup import drop_repeated_lines
from millistat.llm.near_dedup import near_duplicates
from millistat.llm.packing import pack_documents
from millistat.llm.periodic_runs import periodic_runs
from millistat.llm.quality import learn_quality, quality_scorer
from millistat.llm.sampling import held_out
from millistat.llm.topk_search import exact_top_k
from millistat.llm.toxicity import learn_toxicity
from millistat.llm.vector_links import similar_vectors


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels to learn from; a fifth of the documents is held out."""
    return spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out("doc_id", 5, 0))


def vocabulary_file(name: str) -> str:
    """A vocabulary file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_text_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the largest id that has the same text (A-Z in any case)."""
    return exact_duplicates(_documents(spark, tables_dir))


EXACT_TEXT_GROUPS_SQL = """
with d as (
    select doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                    'abcdefghijklmnopqrstuvwxyz')) as text_sha256
    from documents)
select doc_id, max(doc_id) over g as keep_id, count(*) over g as group_size,
       doc_id = max(doc_id) over g as kept, text_sha256
from d window g as (partition by text_sha256)
"""


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE round trip of every document: token count, digest of the ids, digest of the decoded text."""
    file = vocabulary_file("byte_bpe_50k.json")
    return decode_ids(encode_texts(_documents(spark, tables_dir), file), file).select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: where each piece lies, with a checksum of its ids."""
    return pack_documents(_documents(spark, tables_dir), vocabulary_file("word_bpe_49k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_line_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the long lines it shares with many others: line counts and a digest of what stays."""
    return drop_repeated_lines(_documents(spark, tables_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty best matches by inner product, among all embeddings, of every twentieth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return exact_top_k(vectors, vectors.where("vec_id % 20 = 0"))


NEAREST_VECTORS_SQL = """
with v as (
    select vec_id, list_transform(embedding, lambda x: floor(64 * x::double)) as e
    from embeddings
    where vec_id is not null and embedding is not null
      and len(list_filter(embedding, lambda x: x is null or not isfinite(x))) = 0),
pairs as (
    select q.vec_id as query_id, c.vec_id, list_inner_product(q.e, c.e)::bigint as score
    from v q join v c on q.vec_id <> c.vec_id and len(q.e) = len(c.e)
    where q.vec_id % 20 = 0)
select query_id, row_number() over (partition by query_id order by score desc, vec_id) as rank, vec_id, score
from pairs qualify rank <= 20
"""


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the documents that name theirs."""
    docs = _documents(spark, tables_dir)
    dictionaries = learn_dictionaries(docs.where(~held_out("doc_id", 4, 2)))
    return identify_languages(docs, dictionaries).select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score", "confident")


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line and paragraph of the documents that is a licence notice, and every notice within other text."""
    docs = _documents(spark, tables_dir)
    return find_licences(docs).union(find_embedded_licences(docs))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; those below 0.3 are rejected."""
    docs = _documents(spark, tables_dir)
    score = quality_scorer(*learn_quality(docs, training_labels(spark, tables_dir)))
    return score(docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "text"), "text", "score").drop("text") \
        .withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near duplicates: word edit similarity of 0.8 or more."""
    return near_duplicates(_documents(spark, tables_dir))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of every document to be toxic."""
    docs = _documents(spark, tables_dir)
    score = learn_toxicity(docs, training_labels(spark, tables_dir))
    return score(docs.select("doc_id", "text"), "text", "score").select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: their number, the longest one, and digests of all runs and of what is left."""
    runs = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    line = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return runs.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.shorter")).alias("period"),
        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(line, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))


def anchor_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth of the labelled embeddings."""
    return hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))


def near_copies_of_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its links to near copies of the same label."""
    return similar_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


NEAR_COPIES_OF_VECTORS_SQL = """
with recursive v as (
    select vec_id, label, embedding::double[] as e
    from embeddings
    where label is not null and embedding is not null
      and len(list_filter(embedding, lambda x: x is null or not isfinite(x))) = 0
      and len(list_filter(embedding, lambda x: x <> 0)) > 0),
links as (
    select a.vec_id as a, b.vec_id as b
    from v a join v b on a.label = b.label and a.vec_id <> b.vec_id and len(a.e) = len(b.e)
    where list_cosine_similarity(a.e, b.e) >= 0.98),
reached as (
    select vec_id as start, vec_id as at from embeddings
    union
    select r.start, l.b from reached r join links l on l.a = r.at)
select r.start as vec_id, (select count(*) from links where a = r.start) as n_links,
       min(r.at) as component_id, r.start = min(r.at) as kept
from reached r group by r.start
"""
