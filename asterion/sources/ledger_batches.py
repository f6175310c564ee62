"""Ledger records posted as JSON arrays: one row per element, validated.

A body is parsed once and split into its elements. Every field must have its own JSON
type: a number is no login, and the text ``"1"`` or a fraction is no valid sign.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asterion.functions.json import is_object, json_elements, json_value, text_field, typed_field
from asterion.functions.time import parse_iso_utc
from asterion.schemas import LEDGER_RECORD_JSON

# Reasons a record is quarantined, checked in this order.
RECORD_REJECT_REASONS = (
    "not_object", "no_login", "no_avatar_url", "no_repos_url", "bad_starred_at", "bad_stars_added",
)


def read_ledger_batches(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Read JSON files each holding one array of ledger records, one row per record."""
    if stream:
        return spark.readStream.schema(LEDGER_RECORD_JSON).option("multiLine", True).json(path)
    return spark.read.schema(LEDGER_RECORD_JSON).option("multiLine", True).json(path)


def batch_records(batches: DataFrame) -> DataFrame:
    """One row per element of every readable batch, or one row per unreadable batch.

    Columns: ``batch_id, element`` (1-based, null for an unreadable batch),
    ``starred_at`` (parsed), ``login, avatar_url, repos_url, stars_added`` and
    ``reason`` (null when the record is valid).
    """
    parsed = batches.select("batch_id", F.inline_outer(F.array(F.struct(json_elements(json_value(F.col("body"))).alias("_elements")))))
    bad_batches = parsed.where(F.col("_elements").isNull()).select(
        "batch_id", F.lit(None).cast("int").alias("element"), F.lit("bad_json").alias("reason")
    )
    elements = parsed.select("batch_id", F.posexplode("_elements").alias("_pos", "_el"))
    record = F.col("_el")
    typed = elements.select(
        "batch_id",
        (F.col("_pos") + 1).cast("int").alias("element"),
        is_object(record).alias("_is_obj"),
        parse_iso_utc(text_field(record, "$.starred_at")).alias("starred_at"),
        text_field(record, "$.login").alias("login"),
        text_field(record, "$.avatar_url").alias("avatar_url"),
        text_field(record, "$.repos_url").alias("repos_url"),
        typed_field(record, "$.stars_added", "BIGINT", "long").alias("stars_added"),
    )
    checked = typed.withColumn(
        "reason",
        F.when(~F.col("_is_obj"), F.lit("not_object"))
        .when(F.col("login").isNull(), F.lit("no_login"))
        .when(F.col("avatar_url").isNull(), F.lit("no_avatar_url"))
        .when(F.col("repos_url").isNull(), F.lit("no_repos_url"))
        .when(F.col("starred_at").isNull(), F.lit("bad_starred_at"))
        .when(~F.coalesce(F.col("stars_added").isin(1, -1), F.lit(False)), F.lit("bad_stars_added")),
    ).drop("_is_obj")
    return checked.unionByName(bad_batches, allowMissingColumns=True)


def validate_ledger_batches(batches: DataFrame) -> DataFrame:
    """Invalid records and unreadable batches: ``batch_id, element, reason``."""
    return batch_records(batches).where(F.col("reason").isNotNull()).select("batch_id", "element", "reason")


def ingest_ledger_batches(batches: DataFrame) -> DataFrame:
    """Valid records: ``batch_id, starred_at, login, avatar_url, repos_url, stars_added``."""
    return batch_records(batches).where(F.col("reason").isNull()).select(
        "batch_id", "starred_at", "login", "avatar_url", "repos_url",
        F.col("stars_added").cast("long").alias("stars_added"),
    )
