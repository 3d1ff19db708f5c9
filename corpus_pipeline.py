"""Prepares the document corpus for language-model training, stage by stage.

Every stage takes all documents that the one before it kept, is written as Parquet
and read again, so a restart of a later stage needs none of the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tirage.llm.corpus import corpus_table
from tirage.llm.decontamination import contaminated
from tirage.llm.language import UNDETERMINED, held_out, identify, learn
from tirage.llm.pieces import PieceEncoder, default_model, encode_texts
from tirage.llm.secret_scan import find_secrets, redact
from tirage.llm.simhash import near_duplicates
from tirage.session import work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a recognisable language; null and letterless texts go."""
    parser = learn(docs.where(~held_out()))
    rows = docs.select("text", F.struct("*").alias("row"))
    return identify(rows, parser).where(F.col("language.name") != UNDETERMINED).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, one row.

    Rows are told apart by numbers of their own, so those that repeat a ``doc_id`` or
    have none are treated like any other.
    """
    folder = work_dir(spark, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    found = near_duplicates(numbered.select(F.col("_row").alias("doc_id"), "text"), shingle_words=3, max_distance=2)
    first = found.where("doc_id = component_id").select(F.col("doc_id").alias("_row"))
    return numbered.join(first, "_row", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item.

    Documents are known by their text, so those that repeat a ``doc_id`` or have none
    are judged one by one.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = contaminated(texts, corpus_table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("_text"))
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["_text"], "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret replaced by its kind."""
    return redact(find_secrets(docs)).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the piece ids of their text, ready for training."""
    return encode_texts(docs, PieceEncoder(default_model()))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the encoded corpus."""
    docs = corpus_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
