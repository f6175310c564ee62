"""Required-field checks for typed records.

Spark's JSON reader does not enforce non-nullable fields, so records parsed
with a schema are checked here: every field the schema marks as required (or
that the caller names) must be non-null. Rows failing a check go to a rejects
frame with the first missing field as the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def required_fields(schema: T.StructType) -> list[str]:
    """Top-level fields the schema declares non-nullable."""
    return [f.name for f in schema.fields if not f.nullable]


def validate_records(df: DataFrame, required: T.StructType | list[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into ``(valid, rejected)``; ``rejected`` adds ``reason`` = ``missing_<field>``.

    ``required`` is a list of column paths (nested paths allowed, e.g.
    ``sender.login``) or a schema whose non-nullable fields are required.
    """
    fields = required_fields(required) if isinstance(required, T.StructType) else list(required)
    reason = F.lit(None).cast("string")
    for name in reversed(fields):
        reason = F.when(F.col(name).isNull(), F.lit(f"missing_{name}")).otherwise(reason)
    checked = df.withColumn("reason", reason)
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    rejected = checked.where(F.col("reason").isNotNull())
    return valid, rejected
