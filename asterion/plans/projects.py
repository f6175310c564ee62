"""Project jobs: parse listings, enrich the ledger, deduplicate project copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from asterion.config import new_workspace, prepare_session
from asterion.operators import projects as P
from asterion.plans.sql import deduped_from, latest_from
from asterion.schemas import PROJECT_COLUMNS
from asterion.sources import repo_listings as RL
from asterion.sources.tables import append_table, evenly_dealt, materialize_view, read_table, scan_table


def deduped_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated projects of the stored ``stargazer_projects`` table."""
    prepare_session(spark)
    return P.dedup_projects(read_table(spark, data_dir, "stargazer_projects"))


def build_projects_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ``projects_deduped`` table from all stored project rows and return it."""
    view = deduped_projects(spark, data_dir)
    path = new_workspace(spark, "projects_deduped") + "/projects_deduped"
    return materialize_view(view, path, order_by=["repo_name", "stargazer_login"], name="projects_deduped")


BUILD_PROJECTS_DEDUPED_SQL = "WITH " + deduped_from("stargazer_projects") + " SELECT * FROM dd"


def latest_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent copy of each stargazer's repository."""
    prepare_session(spark)
    return P.latest_projects(read_table(spark, data_dir, "stargazer_projects"))


LATEST_PROJECTS_SQL = "WITH " + latest_from("stargazer_projects") + " SELECT * FROM dd"


def validate_repo_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing responses that cannot be used for enrichment, with the reason."""
    return RL.validate_repo_listings(read_table(spark, data_dir, "repo_listings"))


def parse_repo_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed repository rows of usable listing responses; failed responses go to rejects."""
    prepare_session(spark)
    listings = read_table(spark, data_dir, "repo_listings")
    workspace = new_workspace(spark, "parse_repo_listings")
    rejects = RL.validate_repo_listings(listings).select("url", "page", "status", "reason")
    append_table(rejects, f"{workspace}/listing_rejects", "0")
    return RL.parse_repo_listings(listings)


def current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user's repository as the latest usable listing pages show it."""
    return P.current_listings(RL.usable_pages(read_table(spark, data_dir, "repo_listings")))


def enriched_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project rows for every stored ledger row (not yet written anywhere)."""
    prepare_session(spark)
    ledger = read_table(spark, data_dir, "star_ledger")
    return P.enrich_stargazers(ledger, current_listings(spark, data_dir))


def enrich_stargazers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ledger row to its stargazer's repositories and append the rows to
    the projects table; returns the appended rows, read back from storage."""
    projects_path = new_workspace(spark, "enrich_stargazers") + "/stargazer_projects"
    append_table(evenly_dealt(enriched_projects(spark, data_dir), "stargazer_login"), projects_path, "0", sort_by=["stargazer_login"])
    return scan_table(spark, projects_path, loads=["0"]).select(*PROJECT_COLUMNS)


def enrich_stargazers_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ledger row to the repositories its stargazer had at that time, so that old
    stars don't get today's counts; append the rows to a projects table and return them."""
    prepare_session(spark)
    pages = RL.usable_pages(read_table(spark, data_dir, "repo_listings"))
    projects = P.enrich_stargazers_as_of(read_table(spark, data_dir, "star_ledger"), pages)
    projects_path = new_workspace(spark, "enrich_stargazers_as_of") + "/stargazer_projects"
    append_table(projects, projects_path, "0", sort_by=["stargazer_login"])
    return scan_table(spark, projects_path, loads=["0"]).select(*PROJECT_COLUMNS, "listed_at")


# The listing of a url: usable pages, latest fetch per page, each full_name once (latest).
LISTING_CTE = """
pages AS (
    SELECT fetch_id, url, page, fetched_at,
           from_json(CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
                          THEN body END, '[{"name":"VARCHAR","full_name":"VARCHAR","description":"VARCHAR",
             "html_url":"VARCHAR","stargazers_count":"BIGINT","watchers_count":"BIGINT",
             "language":"VARCHAR","size":"BIGINT","created_at":"VARCHAR","updated_at":"VARCHAR"}]') AS repos
    FROM repo_listings
    WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
), usable AS (
    SELECT * FROM pages
    WHERE len(list_filter(repos, lambda r: r IS NULL OR r.name IS NULL OR r.full_name IS NULL
            OR r.html_url IS NULL OR r.stargazers_count IS NULL OR r.watchers_count IS NULL
            OR r.size IS NULL OR r.created_at IS NULL OR r.updated_at IS NULL)) = 0
), latest_pages AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY url, page ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM usable) WHERE rn = 1
), elements AS (
    SELECT url, page, fetched_at, unnest(repos) AS r FROM latest_pages
), listing AS (
    SELECT * FROM (
        SELECT url, r.*, row_number() OVER (
            PARTITION BY url, r.full_name ORDER BY fetched_at DESC, page DESC) AS rn2
        FROM elements) WHERE rn2 = 1
)"""

ENRICH_STARGAZERS_SQL = "WITH " + LISTING_CTE + """
SELECT l.starred_at, l.login AS stargazer_login, x.name AS repo_name, x.full_name AS repo_full_name,
       x.description AS repo_description, x.html_url AS repo_url,
       x.stargazers_count AS repo_stars, x.watchers_count AS repo_watchers,
       COALESCE(NULLIF(x.language, ''), 'Multiple Languages') AS language,
       x.size AS repo_size_kb,
       CAST(x.created_at AS TIMESTAMPTZ) AS created_at, CAST(x.updated_at AS TIMESTAMPTZ) AS updated_at
FROM star_ledger l JOIN listing x ON l.repos_url = x.url
"""

ENRICH_STARGAZERS_AS_OF_SQL = "WITH " + LISTING_CTE + """, stars AS (
    SELECT DISTINCT repos_url, starred_at FROM star_ledger
), pages_then AS (
    SELECT * FROM (
        SELECT s.*, u.page, u.fetch_id, u.fetched_at, u.repos, row_number() OVER (
            PARTITION BY s.repos_url, s.starred_at, u.page ORDER BY u.fetched_at DESC, u.fetch_id DESC) AS rn
        FROM stars s JOIN usable u ON s.repos_url = u.url AND u.fetched_at <= s.starred_at) WHERE rn = 1
), listed_then AS (
    SELECT * FROM (
        SELECT repos_url, starred_at, fetched_at, r.*, row_number() OVER (
            PARTITION BY repos_url, starred_at, r.full_name ORDER BY fetched_at DESC, fetch_id DESC, i DESC) AS rn3
        FROM (SELECT * EXCLUDE (repos), unnest(repos) AS r, generate_subscripts(repos, 1) AS i FROM pages_then)) WHERE rn3 = 1
)
SELECT l.starred_at, l.login AS stargazer_login, x.name AS repo_name, x.full_name AS repo_full_name,
       x.description AS repo_description, x.html_url AS repo_url,
       x.stargazers_count AS repo_stars, x.watchers_count AS repo_watchers,
       COALESCE(NULLIF(x.language, ''), 'Multiple Languages') AS language, x.size AS repo_size_kb,
       CAST(x.created_at AS TIMESTAMPTZ) AS created_at, CAST(x.updated_at AS TIMESTAMPTZ) AS updated_at,
       x.fetched_at AS listed_at
FROM star_ledger l JOIN listed_then x ON l.repos_url = x.repos_url AND l.starred_at = x.starred_at
"""

VALIDATE_REPO_LISTINGS_SQL = """
SELECT fetch_id, url, page, status,
       CASE WHEN status <> 200 THEN 'http_error'
            WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'ARRAY' THEN 'bad_json'
            ELSE 'bad_element' END AS reason
FROM repo_listings
WHERE status <> 200 OR body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'ARRAY'
   OR EXISTS (
       SELECT 1 FROM (SELECT unnest(from_json(
           CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' THEN body END,
           '["JSON"]')) AS e)
       WHERE e IS NULL OR json_type(e) <> 'OBJECT'
          OR json_extract(e, '$.name') IS NULL OR json_type(e, '$.name') = 'NULL'
          OR json_extract(e, '$.full_name') IS NULL OR json_type(e, '$.full_name') = 'NULL'
          OR json_extract(e, '$.html_url') IS NULL OR json_type(e, '$.html_url') = 'NULL'
          OR json_extract(e, '$.stargazers_count') IS NULL OR json_type(e, '$.stargazers_count') = 'NULL'
          OR json_extract(e, '$.watchers_count') IS NULL OR json_type(e, '$.watchers_count') = 'NULL'
          OR json_extract(e, '$.size') IS NULL OR json_type(e, '$.size') = 'NULL'
          OR json_extract(e, '$.created_at') IS NULL OR json_type(e, '$.created_at') = 'NULL'
          OR json_extract(e, '$.updated_at') IS NULL OR json_type(e, '$.updated_at') = 'NULL')
"""

PARSE_REPO_LISTINGS_SQL = "WITH " + LISTING_CTE + """
SELECT url, page, fetched_at, r.name AS repo_name, r.full_name AS repo_full_name,
       r.description AS repo_description, r.html_url AS repo_url,
       r.stargazers_count AS repo_stars, r.watchers_count AS repo_watchers,
       COALESCE(NULLIF(r.language, ''), 'Multiple Languages') AS language, r.size AS repo_size_kb,
       CAST(r.created_at AS TIMESTAMPTZ) AS created_at, CAST(r.updated_at AS TIMESTAMPTZ) AS updated_at
FROM (SELECT url, page, fetched_at, unnest(repos) AS r FROM usable)
"""

# Project rows of the stored ledger enriched from the stored listings.
ENRICHED_CTE = LISTING_CTE + """, enriched AS (
    SELECT l.starred_at, l.login AS stargazer_login, x.name AS repo_name, x.full_name AS repo_full_name,
           x.description AS repo_description, x.html_url AS repo_url,
           x.stargazers_count AS repo_stars, x.watchers_count AS repo_watchers,
           COALESCE(NULLIF(x.language, ''), 'Multiple Languages') AS language,
           x.size AS repo_size_kb
    FROM star_ledger l JOIN listing x ON l.repos_url = x.url
)"""
