"""Stargazer projects: enrich ledger rows with the repositories their stargazer owns,
and collapse repeated copies of a project.

Both collapses are hash aggregations whose per-group pick is ``max(struct(...))``:
a total order over whole rows, computed partially on each task before the
shuffle, so a key that repeats millions of times still ships one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from asterion.functions.text import default_language, empty_if_null
from asterion.functions.time import parse_iso_text
from asterion.operators.joins import salted_join
from asterion.schemas import DEDUPED_COLUMNS, PROJECT_COLUMNS

# Attributes of a project copy, in the order that decides which copy wins.
_PICK_ORDER = ["repo_stars", "repo_watchers", "repo_size_kb", "language", "repo_description"]


def project_repo_fields(repos: DataFrame, keep: tuple[str, ...] = ("fetch_id", "url", "page", "fetched_at")) -> DataFrame:
    """Rename listing fields to project columns and default the language.

    Expects parsed listing columns ``name, full_name, description, html_url,
    stargazers_count, watchers_count, language, size, created_at, updated_at``.
    Columns named in ``keep`` pass through.
    """
    return repos.select(
        *[c for c in keep if c in repos.columns],
        F.col("name").alias("repo_name"),
        F.col("full_name").alias("repo_full_name"),
        F.col("description").alias("repo_description"),
        F.col("html_url").alias("repo_url"),
        F.col("stargazers_count").cast("long").alias("repo_stars"),
        F.col("watchers_count").cast("long").alias("repo_watchers"),
        default_language(F.col("language")).alias("language"),
        F.col("size").cast("long").alias("repo_size_kb"),
        F.col("created_at").alias("created_at"),
        F.col("updated_at").alias("updated_at"),
    )


def listing_rows(pages: DataFrame) -> DataFrame:
    """One row per repository of each listing page.

    ``pages`` has ``fetch_id, url, page, fetched_at`` and ``repos``, the parsed
    array of repository objects. Output keeps those page columns and adds the
    project fields (language defaulted, dates parsed).
    """
    return _listed_repos(pages.select("fetch_id", "url", "page", "fetched_at", F.explode("repos").alias("r")))


def _listed_repos(repos: DataFrame) -> DataFrame:
    """Project fields of the repository objects ``r``, next to all other columns."""
    others = tuple(c for c in repos.columns if c != "r")
    rows = repos.select(
        *others,
        *[F.col(f"r.{f}").alias(f) for f in (
            "name", "full_name", "description", "html_url", "stargazers_count",
            "watchers_count", "language", "size")],
        parse_iso_text(F.col("r.created_at")).alias("created_at"),
        parse_iso_text(F.col("r.updated_at")).alias("updated_at"),
    )
    return project_repo_fields(rows, others)


def current_listings(pages: DataFrame) -> DataFrame:
    """One row per (url, repo_full_name): the repositories a user has now.

    ``pages`` holds the usable listing pages (``fetch_id, url, page, fetched_at,
    repos``). For each page number the latest fetch wins; a repository found on
    several kept pages is taken once, from the latest of them. The page choice
    runs on whole pages, partitioned by (url, page), so a user with hundreds of
    pages never lands in one task; the per-repository pick is a partial
    aggregation.
    """
    w = Window.partitionBy("url", "page").orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc())
    kept = (
        pages.select("fetch_id", "url", "page", "fetched_at", "repos")
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )
    rows = listing_rows(kept)
    attrs = [c for c in rows.columns if c not in ("url", "repo_full_name", "fetched_at", "page", "fetch_id")]
    best = rows.groupBy("url", "repo_full_name").agg(
        F.max(F.struct("fetched_at", "page", *attrs)).alias("_row")
    )
    return best.select("url", "repo_full_name", *[F.col(f"_row.{c}").alias(c) for c in attrs])


def enrich_stargazers(ledger: DataFrame, listings: DataFrame) -> DataFrame:
    """One project row per ledger row and repository its stargazer owns.

    ``listings`` is the output of :func:`current_listings`. Users with no listing
    (or an empty one) give no rows; unstars fan out like stars and duplicate
    ledger rows give duplicate project rows. The join is salted on hot users.
    """
    left = ledger.select(
        "starred_at", F.col("login").alias("stargazer_login"), F.col("repos_url").alias("_url")
    )
    joined = salted_join(left, listings, "_url", "url", "inner")
    return joined.select(*PROJECT_COLUMNS)


def enrich_stargazers_as_of(ledger: DataFrame, pages: DataFrame) -> DataFrame:
    """One project row per ledger row and repository its stargazer had at the star's time.

    ``pages`` holds all usable listing pages ever fetched (``fetch_id, url, page, fetched_at,
    repos``). A page is in force from its fetch until the next fetch of the same page number.
    A repository on several pages in force counts once, from the one fetched last, and there
    from its last element. Stars before a user's first fetch give no rows. ``listed_at`` tells
    when the page was fetched.

    Stars meet the pages of their user month by month, so the stars of one busy user are
    spread over many tasks, and each sees only the pages of its month. Pages are copied only
    to months in which their user starred.
    """
    star_month = F.date_trunc("month", "starred_at")
    months = ledger.groupBy(F.col("repos_url").alias("star_url")).agg(F.collect_set(star_month).alias("months"))
    fetches = Window.partitionBy("url", "page").orderBy("fetched_at", "fetch_id")
    followed = pages.join(months, F.col("url") == F.col("star_url")).withColumn("until", F.lead("fetched_at").over(fetches))
    in_force = followed.where("until IS NULL OR until > fetched_at")
    met_months = F.filter("months", lambda m: (m >= F.date_trunc("month", "fetched_at")) & (F.col("until").isNull() | (m < F.col("until"))))
    monthly = in_force.select("url", "fetched_at", "fetch_id", "repos", "until", F.explode(met_months).alias("month"))
    # Equal ledger rows are looked up once; counted per input task, so that no count is large.
    rows = ledger.select("starred_at", F.col("login").alias("stargazer_login"), "repos_url", F.spark_partition_id().alias("task"))
    stars = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies")).withColumn("star_month", star_month)
    met = stars.join(
        monthly,
        (F.col("repos_url") == F.col("url"))
        & (F.col("star_month") == F.col("month"))
        & (F.col("fetched_at") <= F.col("starred_at"))
        & (F.col("until").isNull() | (F.col("starred_at") < F.col("until"))),
    )
    # With the month in the key, rows are grouped in the tasks that joined them.
    key = ["starred_at", "star_month", "stargazer_login", "repos_url", "task", "copies"]
    listed = _listed_repos(met.select(*key, "fetched_at", "fetch_id", F.posexplode("repos").alias("element", "r")))
    fields = [c for c in PROJECT_COLUMNS if c not in ("starred_at", "stargazer_login", "repo_full_name")]
    best = listed.groupBy(*key, "repo_full_name").agg(F.max(F.struct("fetched_at", "fetch_id", "element", *fields)).alias("repo"))
    repeated = best.select("starred_at", "stargazer_login", "repo_full_name", "repo.*", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*PROJECT_COLUMNS, F.col("fetched_at").alias("listed_at"))


def dedup_projects(projects: DataFrame) -> DataFrame:
    """One row per (repo_name, stargazer_login, starred_at).

    The winning copy is the greatest by (repo_stars, repo_watchers, repo_size_kb,
    language, description) with a null description read as ``''``; every
    attribute comes from that one copy. Idempotent, and repeated rows change
    nothing.
    """
    p = projects.select(
        "stargazer_login", "repo_name", "starred_at",
        "repo_stars", "repo_watchers", "repo_size_kb", "language",
        empty_if_null(F.col("repo_description")).alias("repo_description"),
    )
    best = p.groupBy("repo_name", "stargazer_login", "starred_at").agg(
        F.max(F.struct(*_PICK_ORDER)).alias("_row")
    )
    return best.select(
        "stargazer_login", "repo_name", "starred_at",
        *[F.col(f"_row.{c}").alias(c) for c in _PICK_ORDER],
    ).select(*DEDUPED_COLUMNS)


def latest_projects(projects: DataFrame) -> DataFrame:
    """The most recent copy of each (stargazer_login, repo_name).

    Greatest ``starred_at`` first, then the same order as :func:`dedup_projects`;
    all columns come from one copy. Same columns as the deduplicated table.
    """
    p = projects.select(
        "stargazer_login", "repo_name", "starred_at",
        "repo_stars", "repo_watchers", "repo_size_kb", "language",
        empty_if_null(F.col("repo_description")).alias("repo_description"),
    )
    best = p.groupBy("stargazer_login", "repo_name").agg(
        F.max(F.struct("starred_at", *_PICK_ORDER)).alias("_row")
    )
    return best.select(
        "stargazer_login", "repo_name",
        *[F.col(f"_row.{c}").alias(c) for c in ["starred_at", *_PICK_ORDER]],
    ).select(*DEDUPED_COLUMNS)
