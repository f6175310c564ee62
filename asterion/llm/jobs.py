"""Jobs that apply the corpus operators to the stored tables of a data folder.

Each job takes ``(spark, data_dir)`` and returns one row per document, page or vector.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asterion.config import table_path
from asterion.llm import exact_dedup, html_text, packing, pieces, sharding, surrogates, token_files, toxicity, url_rules, vector_codes, whitening
from asterion.llm import embedding_links as embeddings
from asterion.llm import ngram_join as ngrams

#: Session setting with the key of the surrogates. Who knows the key can restore the data.
SURROGATE_KEY_CONF = "asterion.llm.surrogate.key"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def surrogate_key(spark: SparkSession) -> str:
    """The configured key, or else a random one that is good for one job and kept nowhere."""
    return spark.conf.get(SURROGATE_KEY_CONF, None) or secrets.token_hex()


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"))


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment all documents into subword pieces; report whether decoding restores the text."""
    docs = read(spark, data_dir, "documents")
    found = pieces.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), keep_source=True)
    restored = F.coalesce("source", F.lit("")).eqNullSafe(F.col("decoded"))
    return found.select("doc_id", "n_pieces", F.xxhash64("ids").alias("ids_hash"), restored.alias("restored"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and keep the one with the largest id."""
    return exact_dedup.exact_duplicates(read(spark, data_dir, "documents"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn toxicity from part of the labels and score all documents."""
    docs = read(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit(docs, read(spark, data_dir, "labels")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least three quarters of their five-word shingles."""
    return ngrams.near_duplicates(read(spark, data_dir, "documents"))


def extract_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of all pages."""
    return html_text.extract_text(read(spark, data_dir, "pages"))


def write_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read every document back from them."""
    docs = read(spark, data_dir, "documents")
    return token_files.read_token_files(token_files.write_token_files(docs, token_files.token_files_folder(docs)))


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all embeddings with a cosine of at least 0.95."""
    return embeddings.link_embeddings(read(spark, data_dir, "embeddings"))


def replace_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put surrogates in place of personal data in all documents, and list them."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, surrogate_key(spark), entities_col="entities")


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return url_rules.judge_urls(read(spark, data_dir, "pages"))


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress all embeddings to 16 bytes each, and report the error by vector and label."""
    return vector_codes.compress_vectors(read(spark, data_dir, "embeddings"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents to 16 shards with the same number of rows."""
    return sharding.shard_documents(read(spark, data_dir, "documents"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all embeddings on their four main axes, scaled to variance 1."""
    return whitening.whiten(read(spark, data_dir, "embeddings"))
