"""Find documents with identical text.

Texts are grouped by their 128-bit hash together with the text itself, so the
aggregation compares bytes inside every hash group and a hash collision cannot merge
two texts. Copies are counted before the shuffle; a text that a third of all rows
share therefore reaches the shuffle once per task. Rows find their group again by two
digests, in a join that adaptive execution splits where one text is very common.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asterion.llm.storage import stored


def content_hash(text: Column) -> Column:
    """128-bit hash of a text."""
    return F.unhex(F.md5(text))


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    hash_of: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """One row per input row: the group of equal texts it is in and whether it stays.

    Columns: ``doc_id``, ``keep_id`` (the largest id of the group), ``group_size``,
    ``kept``, ``text_sha256``. A null text counts as empty, so all null and empty texts
    are one group. Rows that repeat both id and text are counted as copies, and all of
    them are marked as kept. Other input columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).withColumn("hash", hash_of(F.col("text")))
    repeated = stored(
        texts.groupBy("hash", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"),
        "repeated_texts",
    )
    rows = texts.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256"))
    return rows.join(repeated, ["hash", "text_sha256"], "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each text: the one with the largest id, whether or not ids repeat.

    Null and empty texts are one text, as in :func:`exact_duplicates`.
    """
    text = F.coalesce("text", F.lit(""))
    row = F.max_by(F.struct(*docs.columns), F.struct("doc_id")).alias("row")
    return docs.groupBy(content_hash(text).alias("hash"), text.alias("same_text")).agg(row).select("row.*")
