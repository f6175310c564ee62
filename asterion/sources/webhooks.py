"""Star webhook deliveries: parse, validate and turn into star events.

Checks and ledger rows take only the fields they need from each payload. The full
nested event schema is applied where whole events are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asterion.functions.json import is_object, json_value, text_field, typed_field
from asterion.functions.time import parse_iso_utc
from asterion.schemas import STAR_EVENT

STAR_EVENT_NAME = "star"

# Reasons a star delivery is quarantined; when several apply the first wins.
REJECT_REASONS = ("bad_json", "no_action", "no_repository", "no_sender", "bad_starred_at")


def read_star_events(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Read webhook bodies stored as JSON files (one event per line) with the full schema."""
    reader = spark.readStream if stream else spark.read
    return reader.schema(STAR_EVENT).json(path)


def delivery_fields(webhooks: DataFrame, more: dict[str, tuple[str, str, str]] | None = None) -> DataFrame:
    """Every ``star`` delivery with the fields the ledger needs, and a ``reason`` that is
    null for valid deliveries. Other event names are skipped.

    Columns: ``delivery_id, received_at, payload, reason, action, starred_at,
    repo_full_name, sender_login, sender_avatar_url, sender_repos_url``. Only these fields
    are taken from the payload; a field of another JSON type counts as missing. ``more``
    adds columns from the payload: name to (path, JSON type as a variant names it, column type).
    """
    more = more or {}
    stars = webhooks.where(F.col("event_name") == F.lit(STAR_EVENT_NAME))
    # Generators keep the parsed value and its fields from being worked out again by later filters.
    parsed = stars.select(
        "delivery_id", "received_at", "payload", F.inline_outer(F.array(F.struct(json_value(F.col("payload")).alias("_value"))))
    )
    value = F.col("_value")
    fields = F.struct(
        is_object(value).alias("_is_object"),
        text_field(value, "$.action").alias("action"),
        text_field(value, "$.starred_at").alias("_starred_at"),
        text_field(value, "$.repository.full_name").alias("repo_full_name"),
        text_field(value, "$.sender.login").alias("sender_login"),
        text_field(value, "$.sender.avatar_url").alias("sender_avatar_url"),
        text_field(value, "$.sender.repos_url").alias("sender_repos_url"),
        *[typed_field(value, *field).alias(name) for name, field in more.items()],
    )
    rows = parsed.select("delivery_id", "received_at", "payload", F.inline_outer(F.array(fields)))
    created = F.col("action") == F.lit("created")
    rows = rows.withColumn("starred_at", F.when(created, parse_iso_utc(F.col("_starred_at"))))
    no_sender = F.col("sender_login").isNull() | F.col("sender_avatar_url").isNull() | F.col("sender_repos_url").isNull()
    reason = (
        F.when(~F.col("_is_object"), F.lit("bad_json"))
        .when(F.col("action").isNull(), F.lit("no_action"))
        .when(F.col("repo_full_name").isNull(), F.lit("no_repository"))
        .when(no_sender, F.lit("no_sender"))
        .when(created & F.col("starred_at").isNull(), F.lit("bad_starred_at"))
    )
    return rows.select(
        "delivery_id", "received_at", "payload", reason.alias("reason"), "action", "starred_at",
        "repo_full_name", "sender_login", "sender_avatar_url", "sender_repos_url", *more,
    )


def validate_star_events(webhooks: DataFrame) -> DataFrame:
    """Star deliveries that fail the event record rules: ``delivery_id, received_at, reason``."""
    return (
        delivery_fields(webhooks)
        .where(F.col("reason").isNotNull())
        .select("delivery_id", "received_at", "reason")
    )


def accepted_events(fields: DataFrame) -> DataFrame:
    """The valid rows of :func:`delivery_fields` with the whole payload as a typed ``event``."""
    return fields.where(F.col("reason").isNull()).withColumn("event", F.from_json("payload", STAR_EVENT)).drop("payload", "reason")


def star_events(webhooks: DataFrame, more: dict[str, tuple[str, str, str]] | None = None) -> DataFrame:
    """Valid star deliveries, flattened: ``delivery_id, received_at, action, starred_at,
    repo_full_name, sender_login, sender_avatar_url, sender_repos_url`` and ``more`` fields."""
    return delivery_fields(webhooks, more).where(F.col("reason").isNull()).drop("reason", "payload")


def webhook_ledger_rows(webhooks: DataFrame) -> DataFrame:
    """Signed ledger rows of the valid star deliveries (redeliveries included)."""
    from asterion.operators.ledger import events_to_ledger

    return events_to_ledger(star_events(webhooks))
