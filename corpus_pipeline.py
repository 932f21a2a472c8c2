"""Turn raw documents into the token ids of a training corpus.

Each stage takes what the one before it kept. Results are written as Parquet between
stages, so a stage that fails can run again on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitstar.llm import byte_pairs, exact_duplicates, near_duplicates, quality_model, source_mixing
from visitstar.llm.common import read_table
from visitstar.session import new_work_dir


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents the quality classifier accepts."""
    model = quality_model.document_quality_model(spark, folder, docs)
    return quality_model.keep_good_documents(docs, model, metadata=quality_model.length_metadata())


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each distinct text."""
    return exact_duplicates.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the weighted mix of their sources takes them."""
    return source_mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token counts and digests of the ids and of the text they decode to."""
    return byte_pairs.encode_and_decode(docs, byte_pairs.read_tokenizer())


STAGES = [
    ("quality classifier", keep_quality),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mixing", mix),
    ("byte-pair coding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus/{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
