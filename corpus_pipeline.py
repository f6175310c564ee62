"""Clean a corpus and pack it for training, stage by stage.

Toxic documents, exact copies and near copies go; personal data is replaced; what is
left is packed into training sequences. Every stage is written before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from asterion.llm import exact_dedup, jobs, ngram_join, packing, surrogates, toxicity
from asterion.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    return toxicity.drop_toxic(docs, jobs.read(spark, data_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of identical texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.drop_near_duplicates(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    return surrogates.replace_personal_data(docs, jobs.surrogate_key(spark))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all documents in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("personal data", replace_personal_data),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder; returns the packed pieces."""
    docs = jobs.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
