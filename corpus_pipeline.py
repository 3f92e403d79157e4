"""A training corpus from the documents table, in five stages.

Poor texts go first, then exact and near copies; what is left is mixed by
source and packed into training sequences.  Every stage works on what the one
before kept, written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.llm import exact_copies, jobs, mixing, near_copies, packing, quality
from bazaar.session import materialise


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return docs.where(quality.quality_of(docs, jobs.quality_labels(spark, tables_dir)) >= 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of equal texts keep the document with the largest id."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of texts that share four fifths of their runs of five words keep the first document."""
    return near_copies.drop_near_copies(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as the weight of its source asks for."""
    return mixing.mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document its place in training sequences."""
    return packing.pack_sequences(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_by_source),
    ("pack", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the result of the last."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, tables_dir), "corpus")
    return docs
