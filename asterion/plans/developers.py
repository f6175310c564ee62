"""Developer jobs over deduplicated projects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from asterion.config import new_workspace, prepare_session
from asterion.operators import developers as D
from asterion.operators import projects as P
from asterion.plans.projects import deduped_projects
from asterion.plans.sql import PROFILES_CTE, deduped_from, latest_from
from asterion.schemas import PROFILE_COLUMNS
from asterion.sources.tables import materialize_view, read_table


def developer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stargazer: deduplicated row count and watcher sum."""
    return D.developer_totals(deduped_projects(spark, data_dir))


DEVELOPER_TOTALS_SQL = "WITH " + deduped_from("stargazer_projects") + """
SELECT stargazer_login, CAST(count(*) AS BIGINT) AS total_stars,
       CAST(sum(repo_watchers) AS BIGINT) AS total_watchers
FROM dd GROUP BY stargazer_login
"""


def developer_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated row count per stargazer and language."""
    return D.developer_language_counts(deduped_projects(spark, data_dir))


DEVELOPER_LANGUAGE_COUNTS_SQL = "WITH " + deduped_from("stargazer_projects") + """
SELECT stargazer_login, language, CAST(count(*) AS BIGINT) AS lang_count FROM dd GROUP BY 1, 2
"""


def developer_max_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest repository star count per stargazer."""
    return D.developer_max_stars(deduped_projects(spark, data_dir))


DEVELOPER_MAX_STARS_SQL = "WITH " + deduped_from("stargazer_projects") + """
SELECT stargazer_login, CAST(max(repo_stars) AS BIGINT) AS max_stars FROM dd GROUP BY 1
"""


def max_star_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deduplicated row tied for its stargazer's highest star count."""
    return D.max_star_repos(deduped_projects(spark, data_dir))


MAX_STAR_REPOS_SQL = "WITH " + deduped_from("stargazer_projects") + """
SELECT dd.* FROM dd
JOIN (SELECT stargazer_login, max(repo_stars) AS m FROM dd GROUP BY stargazer_login) best
  ON dd.stargazer_login = best.stargazer_login AND dd.repo_stars = best.m
"""


def most_popular_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """One most-starred repository per stargazer, ties broken by name."""
    return D.most_popular_repo(deduped_projects(spark, data_dir))


MOST_POPULAR_REPO_SQL = "WITH " + deduped_from("stargazer_projects") + "," + PROFILES_CTE + """
SELECT developer_login AS stargazer_login, most_popular_repo, most_popular_repo_stars,
       most_popular_repo_description, most_popular_repo_language
FROM profiles
"""


def top_languages(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Up to ``k`` languages per stargazer, most frequent first."""
    return D.top_languages(deduped_projects(spark, data_dir), k)


TOP_LANGUAGES_SQL = "WITH " + deduped_from("stargazer_projects") + "," + PROFILES_CTE + """
SELECT developer_login AS stargazer_login, top_languages FROM profiles
"""


def build_developer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored developer profiles (numbered in stored order) and return them."""
    profiles = D.sort_profiles(D.developer_profiles(deduped_projects(spark, data_dir)))
    path = new_workspace(spark, "developer_profiles") + "/developer_profiles"
    return materialize_view(
        profiles.select("position", *PROFILE_COLUMNS), path,
        order_by=["position"], name="developer_profiles",
    )


BUILD_DEVELOPER_PROFILES_SQL = "WITH " + deduped_from("stargazer_projects") + "," + PROFILES_CTE + """
SELECT row_number() OVER (ORDER BY total_stars, total_watchers, most_popular_repo_stars,
                                   developer_login) AS position, *
FROM profiles
"""


def sort_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """All profiles numbered ascending by project count, watchers and top repo stars."""
    profiles = D.sort_profiles(D.developer_profiles(deduped_projects(spark, data_dir)))
    return profiles.select(
        "position", "developer_login", "total_stars", "total_watchers", "most_popular_repo_stars"
    )


SORT_PROFILES_SQL = "WITH " + deduped_from("stargazer_projects") + "," + PROFILES_CTE + """
SELECT row_number() OVER (ORDER BY total_stars, total_watchers, most_popular_repo_stars,
                                   developer_login) AS position,
       developer_login, total_stars, total_watchers, most_popular_repo_stars
FROM profiles
"""


def ranked_stargazers(
    spark: SparkSession,
    data_dir: str,
    rank_by: str = "total_stars",
    sort_desc: bool = True,
    limit: int = 10,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Top (or bottom) ``limit`` developer profiles; parameters are checked before reading.

    With stored ``profiles`` no project rows are read."""
    D.validate_stargazer_ranking(rank_by, limit)
    profiles = D.developer_profiles(deduped_projects(spark, data_dir)) if profiles is None else profiles
    return D.ranked_stargazers(profiles, rank_by, sort_desc, limit)


RANKED_STARGAZERS_SQL = "WITH " + deduped_from("stargazer_projects") + "," + PROFILES_CTE + """
SELECT row_number() OVER (ORDER BY total_stars DESC, developer_login ASC) AS position, *
FROM profiles ORDER BY position LIMIT 10
"""


def ranked_stargazers_by_top_repo(spark: SparkSession, data_dir: str, profiles: DataFrame | None = None) -> DataFrame:
    """The ten profiles whose most-starred own repository has the fewest stars."""
    return ranked_stargazers(spark, data_dir, "top_repo", sort_desc=False, profiles=profiles)


RANKED_STARGAZERS_BY_TOP_REPO_SQL = "WITH " + deduped_from("stargazer_projects") + "," + PROFILES_CTE + """
SELECT row_number() OVER (ORDER BY most_popular_repo_stars ASC, developer_login ASC) AS position, *
FROM profiles ORDER BY position LIMIT 10
"""


def ranked_stargazers_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten profiles by project count, over each stargazer's latest repository copies."""
    prepare_session(spark)
    latest = P.latest_projects(read_table(spark, data_dir, "stargazer_projects"))
    return D.ranked_stargazers(D.developer_profiles(latest))


RANKED_STARGAZERS_LATEST_SQL = "WITH " + latest_from("stargazer_projects") + "," + PROFILES_CTE + """
SELECT row_number() OVER (ORDER BY total_stars DESC, developer_login ASC) AS position, *
FROM profiles ORDER BY position LIMIT 10
"""
