"""Headline numbers for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_metrics(ledger: DataFrame, projects: DataFrame) -> DataFrame:
    """One row: net stars, distinct (stargazer, repository) pairs and languages used.

    Each number is a global aggregate of one row; the three rows are stacked
    (each filling its own column) and folded into one row, so no join is needed.
    """
    stars = ledger.agg(F.sum("stars_added").cast("long").alias("total_stars"))
    repos = (
        projects.select("stargazer_login", "repo_name").distinct()
        .agg(F.count(F.lit(1)).cast("long").alias("total_repos"))
    )
    langs = (
        projects.select("language").distinct()
        .agg(F.count(F.lit(1)).cast("long").alias("languages_used"))
    )
    stacked = stars.unionByName(repos, allowMissingColumns=True).unionByName(langs, allowMissingColumns=True)
    return stacked.agg(
        F.coalesce(F.max("total_stars"), F.lit(0)).cast("long").alias("total_stars"),
        F.coalesce(F.max("total_repos"), F.lit(0)).cast("long").alias("total_repos"),
        F.coalesce(F.max("languages_used"), F.lit(0)).cast("long").alias("languages_used"),
    )


def daily_star_churn(ledger: DataFrame) -> DataFrame:
    """Per UTC day with ledger rows: stars given, stars withdrawn and the net.

    Columns: ``day, stars, unstars, net_stars``. Net stars alone hide churn: a
    day with 50 stars and 50 unstars looks like a quiet day.
    """
    return ledger.groupBy(F.date_trunc("day", F.col("starred_at")).alias("day")).agg(
        F.count(F.when(F.col("stars_added") > 0, F.lit(1))).cast("long").alias("stars"),
        F.count(F.when(F.col("stars_added") < 0, F.lit(1))).cast("long").alias("unstars"),
        F.sum("stars_added").cast("long").alias("net_stars"),
    )


def rejects_summary(rejects: dict[str, DataFrame]) -> DataFrame:
    """Quarantined input per source and reason: ``source, reason, rows``.

    ``rejects`` maps a source name to a frame with a ``reason`` column.
    """
    parts = [
        df.groupBy("reason").agg(F.count(F.lit(1)).cast("long").alias("rows"))
        .select(F.lit(name).alias("source"), "reason", "rows")
        for name, df in rejects.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
