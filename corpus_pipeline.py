"""From raw documents to packed training sequences, in four stages.

Each stage reads what the one before it kept, written as Parquet. All but the
last return the columns of ``documents``; the last returns the pieces of the
remaining documents with their token ids and their places in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atmpulse.llm import packing, queries, repetition, simhash
from atmpulse.session import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return docs.where(queries.document_quality(docs, labels) >= queries.QUALITY_THRESHOLD)


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that have enough words and little repetition."""
    return docs.where(repetition.judge_repetition("text")["kept"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return simhash.first_of_groups(docs, "doc_id", "text", shingle_words=4, max_bits=4)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents, placed in training sequences."""
    return packing.pack(queries.document_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", drop_repetitive),
    ("near duplicates", drop_near_duplicates),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
