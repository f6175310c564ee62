"""Building the signed star ledger from its three feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asterion.functions.time import as_utc_literal
from asterion.schemas import LEDGER_COLUMNS


def _ledger(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("starred_at").cast("timestamp").alias("starred_at"),
        F.col("login").cast("string").alias("login"),
        F.col("avatar_url").cast("string").alias("avatar_url"),
        F.col("repos_url").cast("string").alias("repos_url"),
        F.col("stars_added").cast("long").alias("stars_added"),
    )


def event_star_columns() -> tuple[Column, Column]:
    """``starred_at`` and ``stars_added`` of a star event, as :func:`events_to_ledger` defines them."""
    created = F.col("action") == F.lit("created")
    return (
        F.when(created, F.col("starred_at")).otherwise(F.date_trunc("second", F.col("received_at"))).alias("starred_at"),
        F.when(created, F.lit(1)).otherwise(F.lit(-1)).cast("long").alias("stars_added"),
    )


def events_to_ledger(events: DataFrame) -> DataFrame:
    """Sign each star event: ``created`` is +1 at the star time, anything else -1.

    An unstar carries no star time, so it is stamped with the delivery's
    ``received_at`` truncated to the second. Using the stored arrival time instead
    of the worker's clock makes a replayed event produce the same ledger row.
    Expects ``action``, ``starred_at`` (parsed timestamp), ``received_at`` and the
    ``sender`` fields as ``sender_login``, ``sender_avatar_url``, ``sender_repos_url``.
    """
    starred_at, stars_added = event_star_columns()
    return events.select(
        starred_at,
        F.col("sender_login").alias("login"),
        F.col("sender_avatar_url").alias("avatar_url"),
        F.col("sender_repos_url").alias("repos_url"),
        stars_added,
    )


def stargazers_to_ledger(stargazers: DataFrame) -> DataFrame:
    """Backfilled stargazers become +1 ledger rows (columns ``starred_at, login, avatar_url, repos_url``)."""
    return _ledger(stargazers.withColumn("stars_added", F.lit(1)))


def filter_before_cutoff(ledger: DataFrame, before=None) -> DataFrame:
    """Rows strictly earlier than ``before``; every row when there is no cutoff.

    ``before`` may be a Python datetime (naive means UTC), ISO text or a Column.
    """
    if before is None:
        return ledger
    bound = before if isinstance(before, Column) else as_utc_literal(before)
    return ledger.where(F.col("starred_at") < bound)


def filter_date_range(ledger: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Rows with ``start_date <= starred_at <= end_date``; either bound may be absent.

    Both bounds are inclusive on the raw timestamp, so a midnight ``end_date``
    keeps only the first instant of that day. The predicate reaches the Parquet
    scan as a pushed filter.
    """
    cond = F.lit(True)
    if start_date is not None:
        cond = cond & (F.col("starred_at") >= as_utc_literal(start_date))
    if end_date is not None:
        cond = cond & (F.col("starred_at") <= as_utc_literal(end_date))
    return ledger if start_date is None and end_date is None else ledger.where(cond)


def union_ledgers(*ledgers: DataFrame) -> DataFrame:
    """Multiset union of ledgers: nothing is deduplicated, duplicates all count."""
    if not ledgers:
        raise ValueError("union_ledgers needs at least one ledger")
    parts = [_ledger(df.select(*LEDGER_COLUMNS)) for df in ledgers]
    return reduce(lambda a, b: a.unionByName(b), parts)
