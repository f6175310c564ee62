"""Audience jobs: who stars the tracked repositories, what they use and share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from asterion.config import new_workspace, prepare_session
from asterion.operators import audiences as A
from asterion.operators import developers as D
from asterion.operators import projects as P
from asterion.plans.ingest import BACKFILL_CTE, STAR_DELIVERIES_CTE
from asterion.plans.projects import LISTING_CTE, deduped_projects
from asterion.plans.sql import PROFILES_CTE, deduped_from, latest_from
from asterion.sources import repo_listings as RL
from asterion.sources import stargazer_pages as SP
from asterion.sources import webhooks as WH
from asterion.sources.tables import materialize_view, read_table


def repository_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stars and unstars of every tracked repository, not stored."""
    prepare_session(spark)
    events = WH.star_events(read_table(spark, data_dir, "star_webhooks"))
    return A.repository_ledger(events, SP.read_stargazer_pages(read_table(spark, data_dir, "stargazer_pages")))


def repository_star_ledger(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the ledger that names the starred repository and holds each star once.

    A later build below the same ``root`` replaces the earlier one for readers."""
    path = (root or new_workspace(spark, "repository_star_ledger")) + "/repository_star_ledger"
    ledger = repository_ledger(spark, data_dir)
    return materialize_view(ledger, path, order_by=["repo_full_name", "starred_at"], name="repository_star_ledger")


def current_stargazers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone who stars a tracked repository after all stars and unstars."""
    return A.current_stargazers(repository_ledger(spark, data_dir))


def shared_stargazers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common current stargazers of each pair of tracked repositories."""
    path = new_workspace(spark, "shared_stargazers") + "/current_stargazers"
    return A.shared_stargazers(materialize_view(current_stargazers(spark, data_dir), path))


def repository_audience_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages in the own projects of each tracked repository's current stargazers."""
    latest = P.latest_projects(read_table(spark, data_dir, "stargazer_projects"))
    return A.audience_languages(current_stargazers(spark, data_dir), latest)


def notable_new_stargazers(spark: SparkSession, data_dir: str, k: int = 10, profiles: DataFrame | None = None) -> DataFrame:
    """The most prominent developers who starred for the first time in each week.

    With stored developer ``profiles`` no project rows are read."""
    prepare_session(spark)
    profiles = D.developer_profiles(deduped_projects(spark, data_dir)) if profiles is None else profiles
    return A.notable_new_stargazers(read_table(spark, data_dir, "star_ledger"), profiles, k)


def star_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported star counts against the stars and unstars received, to expose lost deliveries."""
    prepare_session(spark)
    count = {"reported_stars": ("$.repository.stargazers_count", "BIGINT", "long")}
    return A.star_count_drift(WH.star_events(read_table(spark, data_dir, "star_webhooks"), count))


def stargazer_project_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star growth of the stargazers' projects between their first and last stored listing."""
    prepare_session(spark)
    return A.project_growth(RL.parse_repo_listings(read_table(spark, data_dir, "repo_listings")))


# --- reference SQL -----------------------------------------------------------------

REPOSITORY_LEDGER_CTE = STAR_DELIVERIES_CTE + "," + BACKFILL_CTE.format(cutoff="CAST(NULL AS TIMESTAMPTZ)") + """, once AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY received_at) AS nth FROM d WHERE reason IS NULL
    ) WHERE nth = 1
), repository_ledger AS (
    SELECT repo_full_name, sender_login AS login,
           CASE WHEN action = 'created' THEN starred_at ELSE date_trunc('second', received_at) END AS starred_at,
           CAST(CASE WHEN action = 'created' THEN 1 ELSE -1 END AS BIGINT) AS stars_added
    FROM once
    UNION SELECT repo_full_name, login, starred_at, 1 FROM kept
)"""

REPOSITORY_STAR_LEDGER_SQL = "WITH " + REPOSITORY_LEDGER_CTE + " SELECT * FROM repository_ledger"

CURRENT_CTE = REPOSITORY_LEDGER_CTE + """, current AS (
    SELECT repo_full_name, login, starred_at FROM (
        SELECT *, row_number() OVER (PARTITION BY repo_full_name, login ORDER BY starred_at DESC, stars_added) AS nth
        FROM repository_ledger
    ) WHERE nth = 1 AND stars_added = 1
)"""

CURRENT_STARGAZERS_SQL = "WITH " + CURRENT_CTE + " SELECT * FROM current"

SHARED_STARGAZERS_SQL = "WITH " + CURRENT_CTE + """, sizes AS (
    SELECT repo_full_name, count(*) AS n FROM current GROUP BY 1
), pairs AS (
    SELECT a.repo_full_name AS repo_a, b.repo_full_name AS repo_b, count(*) AS shared
    FROM current a JOIN current b ON a.login = b.login AND a.repo_full_name < b.repo_full_name GROUP BY 1, 2
)
SELECT repo_a, repo_b, x.n AS stargazers_a, y.n AS stargazers_b, shared,
       CAST(shared AS DOUBLE) / (x.n + y.n - shared) AS overlap
FROM pairs JOIN sizes x ON x.repo_full_name = repo_a JOIN sizes y ON y.repo_full_name = repo_b
"""

REPOSITORY_AUDIENCE_LANGUAGES_SQL = "WITH " + CURRENT_CTE + "," + latest_from("stargazer_projects") + """, owned AS (
    SELECT c.repo_full_name, c.login, dd.language FROM current c JOIN dd ON dd.stargazer_login = c.login
), owners AS (
    SELECT repo_full_name, count(DISTINCT login) AS n FROM owned GROUP BY 1
)
SELECT repo_full_name, language, count(DISTINCT login) AS developers, count(*) AS projects,
       100.0 * count(DISTINCT login) / any_value(n) AS developer_share
FROM owned JOIN owners USING (repo_full_name) GROUP BY 1, 2
"""

NOTABLE_NEW_STARGAZERS_SQL = "WITH " + deduped_from("stargazer_projects") + "," + PROFILES_CTE + """, firsts AS (
    SELECT login, min(starred_at) AS first_starred_at FROM star_ledger WHERE stars_added > 0 GROUP BY login
), numbered AS (
    SELECT date_trunc('week', first_starred_at) AS week, p.*, first_starred_at,
           row_number() OVER (PARTITION BY date_trunc('week', first_starred_at)
                              ORDER BY most_popular_repo_stars DESC, developer_login) AS position
    FROM firsts JOIN profiles p ON developer_login = login
)
SELECT week, position, developer_login, first_starred_at, most_popular_repo, most_popular_repo_stars, top_languages
FROM numbered WHERE position <= 10
"""

STAR_COUNT_DRIFT_SQL = "WITH " + STAR_DELIVERIES_CTE + """, counted AS (
    SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY received_at) AS nth,
           CAST(p->>'$.repository.stargazers_count' AS BIGINT) AS stars
    FROM d WHERE reason IS NULL AND json_type(p, '$.repository.stargazers_count') IN ('BIGINT', 'UBIGINT')
), days AS (
    SELECT repo_full_name, date_trunc('day', received_at) AS day, arg_max(stars, (received_at, delivery_id)) AS reported_stars,
           CAST(sum(CASE WHEN action = 'created' THEN 1 ELSE -1 END) AS BIGINT) AS received_change
    FROM counted WHERE nth = 1 GROUP BY 1, 2
), changes AS (
    SELECT *, reported_stars - lag(reported_stars) OVER (PARTITION BY repo_full_name ORDER BY day) AS reported_change FROM days
)
SELECT *, reported_change - received_change AS drift FROM changes
"""

STARGAZER_PROJECT_GROWTH_SQL = "WITH " + LISTING_CTE + """, seen AS (
    SELECT r.full_name AS repo_full_name, fetched_at, max(r.stargazers_count) AS stars
    FROM (SELECT fetched_at, unnest(repos) AS r FROM usable) GROUP BY 1, 2
), ends AS (
    SELECT repo_full_name, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
           arg_min(stars, fetched_at) AS first_stars, arg_max(stars, fetched_at) AS last_stars
    FROM seen GROUP BY 1 HAVING count(*) > 1
)
SELECT *, last_stars - first_stars AS growth,
       (last_stars - first_stars) / ((epoch_us(last_fetched_at) - epoch_us(first_fetched_at)) / 86400e6) AS stars_per_day
FROM ends
"""
