"""Stored responses of users' repository listings (one row per fetched page).

A response is usable when its status is 200 and its body is a JSON array whose
elements all carry the fields enrichment needs. Each body is parsed once; the
usable flag, the rejects and the repository rows all come from that parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from asterion.functions.json import is_json_array
from asterion.operators.projects import listing_rows
from asterion.schemas import LISTING_REPO_JSON

# Fields every repository of a usable listing must carry.
REQUIRED_REPO_FIELDS = [
    "name", "full_name", "html_url", "stargazers_count", "watchers_count",
    "size", "created_at", "updated_at",
]


def parse_listing_pages(listings: DataFrame) -> DataFrame:
    """Add ``repos`` (typed array, null when unreadable) and ``reason`` (null when usable)."""
    repos = F.from_json(F.col("body"), T.ArrayType(LISTING_REPO_JSON))
    complete = F.forall(
        F.col("repos"),
        lambda r: r.isNotNull() & F.coalesce(
            F.reduce(
                F.array(*[r[f].isNotNull() for f in REQUIRED_REPO_FIELDS]),
                F.lit(True),
                lambda acc, x: acc & x,
            ),
            F.lit(False),
        ),
    )
    # The parse is produced by a generator so later filters cannot inline (and
    # so repeat) it.
    parsed = listings.select(
        *listings.columns,
        F.inline_outer(F.array(F.struct(F.when(F.col("status") == 200, repos).alias("repos")))),
    )
    return (
        parsed
        .withColumn(
            "reason",
            F.when(F.col("status") != 200, F.lit("http_error"))
            .when(F.col("body").isNull() | ~is_json_array(F.col("body")), F.lit("bad_json"))
            .when(F.col("repos").isNull() | ~complete, F.lit("bad_element")),
        )
    )


def validate_repo_listings(listings: DataFrame) -> DataFrame:
    """Responses that cannot be used for enrichment: ``fetch_id, url, page, status, reason``."""
    return (
        parse_listing_pages(listings)
        .where(F.col("reason").isNotNull())
        .select("fetch_id", "url", "page", "status", "reason")
    )


def usable_pages(listings: DataFrame) -> DataFrame:
    """Usable responses as pages: ``fetch_id, url, page, fetched_at, repos``."""
    return (
        parse_listing_pages(listings)
        .where(F.col("reason").isNull())
        .select("fetch_id", "url", "page", "fetched_at", "repos")
    )


def parse_repo_listings(listings: DataFrame) -> DataFrame:
    """One typed row per repository of each usable response (repeated fetches repeat rows)."""
    return listing_rows(usable_pages(listings)).drop("fetch_id")


def read_repo_listings(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split listing responses into repository rows and rejected responses.

    Returns ``(repos, rejects)``: the typed repository rows of usable responses
    (as :func:`parse_repo_listings`) and ``fetch_id, url, page, status, reason``
    for the rest, so a failed fetch is recorded instead of stopping the job.
    """
    return parse_repo_listings(responses), validate_repo_listings(responses)
