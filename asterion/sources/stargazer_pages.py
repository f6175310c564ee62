"""Backfill pages of a repository's stargazers (up to 100 per page, oldest first).

Per backfill run the pages are walked in order, and the walk stops at the first
page that is missing, failed, empty, or holds no star before the cutoff. The
stop is found without gathering a run's pages in one place: bodies are parsed
where they lie, only a few flags per page travel, gaps are found by an anti
join of each page with its successor, and the stop is the smallest candidate
page per run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from asterion.functions.json import is_json_array
from asterion.functions.time import as_utc_literal, parse_iso_utc
from asterion.operators.joins import keyed_join
from asterion.schemas import STARGAZER_JSON


def _cutoff(before) -> Column | None:
    if before is None:
        return None
    if isinstance(before, Column):
        return before
    return as_utc_literal(before)


def earliest_fetches(pages: DataFrame) -> DataFrame:
    """Keep the earliest fetch of every (run_id, page); a run's pages stay spread out."""
    w = Window.partitionBy("run_id", "page").orderBy(F.col("fetched_at").asc(), F.col("fetch_id").asc())
    return pages.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def classify_pages(pages: DataFrame, before=None) -> DataFrame:
    """Parse each page and flag how the walk treats it.

    Adds ``stars`` (array of ``starred_at`` timestamp, ``login``, ``avatar_url``,
    ``repos_url``), ``failed`` and ``stops`` (failed, empty or wholly past the
    cutoff). ``before`` is a timestamp, a Column (per-row cutoff) or None.
    """
    cutoff = _cutoff(before)
    parsed = F.from_json(F.col("body"), T.ArrayType(STARGAZER_JSON))
    stars = F.transform(
        F.col("_parsed"),
        lambda e: F.struct(
            parse_iso_utc(e["starred_at"]).alias("starred_at"),
            e["user"]["login"].alias("login"),
            e["user"]["avatar_url"].alias("avatar_url"),
            e["user"]["repos_url"].alias("repos_url"),
        ),
    )
    readable = (F.col("status") == 200) & F.coalesce(is_json_array(F.col("body")), F.lit(False))
    # Parsed through a generator so later filters cannot inline (and repeat) the parse.
    df = pages.select(
        *pages.columns,
        F.inline_outer(F.array(F.struct(F.when(readable, parsed).alias("_parsed")))),
    ).withColumn("stars", stars)
    complete = F.forall(
        F.col("stars"), lambda s: s.isNotNull() & s["starred_at"].isNotNull() & s["login"].isNotNull()
    )
    failed = F.col("stars").isNull() | ~complete
    empty = F.size(F.col("stars")) == 0
    stops = failed | empty
    if cutoff is not None:
        stops = stops | ~F.exists(F.col("stars"), lambda s: s["starred_at"] < cutoff)
    return df.drop("_parsed").withColumn("failed", failed).withColumn("stops", stops)


def stop_pages(classified: DataFrame) -> DataFrame:
    """Per run: ``run_id, stop_page, stop_failed`` (whether the stop page failed)."""
    meta = classified.select("run_id", "page", "failed", "stops")
    present = meta.select("run_id", "page")
    # A page that follows a present page but is itself absent ends the walk.
    gaps = (
        present.select("run_id", (F.col("page") + 1).alias("page"))
        .join(present, ["run_id", "page"], "left_anti")
        .select("run_id", "page", F.lit(False).alias("failed"))
    )
    first_missing = (
        present.groupBy("run_id").agg(F.min("page").alias("_first"))
        .where(F.col("_first") > 1)
        .select("run_id", F.lit(1).alias("page"), F.lit(False).alias("failed"))
    )
    stopping = meta.where(F.col("stops")).select("run_id", "page", "failed")
    candidates = stopping.unionByName(gaps).unionByName(first_missing)
    best = candidates.groupBy("run_id").agg(F.min(F.struct("page", "failed")).alias("_s"))
    return best.select(
        "run_id", F.col("_s.page").alias("stop_page"), F.col("_s.failed").alias("stop_failed")
    )


def walk_pages(pages: DataFrame, before=None) -> DataFrame:
    """Classified earliest-fetch pages of each run joined with the run's stop page.

    The classified pages feed both the stop search and the final join, so they
    are checkpointed once (to the session's checkpoint folder) instead of being
    parsed again for each use.
    """
    classified = classify_pages(earliest_fetches(pages), before).drop("body").checkpoint(eager=True)
    stops = stop_pages(classified).withColumnRenamed("run_id", "_stop_run")
    # One row per run: broadcast when counted small, else salted on the run
    # (one backfill run may hold a large share of all pages).
    return keyed_join(classified, stops, "run_id", "_stop_run").drop("_stop_run")


def replay_pages(pages: DataFrame) -> DataFrame:
    """The responses that fetching every run again would give, answered from stored ``pages``.

    A run is asked for pages 1, 2, 3 and so on up to the first that failed or holds no
    stargazers. A page that isn't stored answers with status 200 and an empty array.
    """
    first = earliest_fetches(pages.where(F.col("page") >= 1))
    holds_any = (F.col("status") == 200) & is_json_array(F.col("body")) & (F.json_array_length("body") > 0)
    flags = first.select("run_id", "page", F.lit(False).alias("failed"), (~F.coalesce(holds_any, F.lit(False))).alias("stops"))
    stops = stop_pages(flags).select("run_id", "stop_page")
    asked = first.join(stops, "run_id").where(F.col("page") <= F.col("stop_page"))
    unstored = stops.join(first.select("run_id", F.col("page").alias("stop_page")), ["run_id", "stop_page"], "left_anti")
    repos = first.groupBy("run_id").agg(F.min("repo_full_name").alias("repo_full_name"))
    empty = unstored.join(repos, "run_id").select(
        "run_id", "repo_full_name", F.col("stop_page").alias("page"), F.lit(200).alias("status"), F.lit("[]").alias("body")
    )
    return asked.select("run_id", "repo_full_name", "page", "status", "body").unionByName(empty)


def read_stargazer_pages(pages: DataFrame, before=None) -> DataFrame:
    """One row per stargazer on the pages before each run's stop, strictly before
    the cutoff when one is given.

    Columns: ``run_id, repo_full_name, page, starred_at, login, avatar_url, repos_url``.
    """
    cutoff = _cutoff(before)
    kept = walk_pages(pages, before).where(F.col("page") < F.col("stop_page"))
    stars = F.col("stars")
    if cutoff is not None:
        stars = F.filter(stars, lambda s: s["starred_at"] < cutoff)
    return kept.select("run_id", "repo_full_name", "page", F.explode(stars).alias("s")).select(
        "run_id", "repo_full_name", "page",
        F.col("s.starred_at").alias("starred_at"),
        F.col("s.login").alias("login"),
        F.col("s.avatar_url").alias("avatar_url"),
        F.col("s.repos_url").alias("repos_url"),
    )
