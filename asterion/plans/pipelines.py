"""End-to-end jobs: from raw feeds and stored listings to the views.

Each job writes its intermediate base tables (ledger rows, project rows) before
building views on them. Reading a written table back cuts the lineage, so a
lost executor costs a re-read of files rather than a recomputation of the
parsing and joins upstream.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asterion.config import new_workspace, prepare_session
from asterion.operators import developers as D
from asterion.operators import languages as LG
from asterion.operators import ledger as L
from asterion.operators import projects as P
from asterion.operators import timeseries as TS
from asterion.plans.ingest import (
    LEDGER_SORT,
    STAR_DELIVERIES_CTE,
    UNION_LEDGERS_CTE,
    backfill_ledger,
    write_webhook_ledger,
)
from asterion.plans.projects import ENRICHED_CTE, current_listings
from asterion.plans.sql import LANGUAGE_STATS_CTE, PROFILES_CTE, deduped_from
from asterion.schemas import LEDGER_COLUMNS, PROFILE_COLUMNS, PROJECT_COLUMNS
from asterion.sources import ledger_batches as LB
from asterion.sources import webhooks as WH
from asterion.sources.tables import append_table, evenly_dealt, materialize_view, read_table, scan_table


def stars_over_time_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load webhooks, posted batches and backfill runs into the ledger (quarantining
    bad input, skipping failed runs), then return the daily star history of the
    stored ledger plus the new rows."""
    prepare_session(spark)
    workspace = new_workspace(spark, "stars_over_time_from_raw")
    ledger_path = f"{workspace}/star_ledger"
    load = uuid.uuid4().hex
    webhooks = read_table(spark, data_dir, "star_webhooks")
    batches = read_table(spark, data_dir, "ledger_batches")
    write_webhook_ledger(webhooks, ledger_path, f"{workspace}/star_event_rejects", f"{load}-live")
    append_table(
        LB.ingest_ledger_batches(batches).select(*LEDGER_COLUMNS), ledger_path, f"{load}-posted", LEDGER_SORT
    )
    append_table(LB.validate_ledger_batches(batches), f"{workspace}/ledger_rejects", load)
    backfill_ledger(read_table(spark, data_dir, "stargazer_pages"), ledger_path, f"{load}-backfill")
    new_rows = scan_table(spark, ledger_path).select(*LEDGER_COLUMNS)
    ledger = L.union_ledgers(read_table(spark, data_dir, "star_ledger"), new_rows)
    return TS.stars_over_time(ledger)


def stars_over_time_by_repository(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily net and cumulative stars per repository from live star deliveries.

    Aggregating to (repository, day) first leaves one row per day however many
    deliveries a popular repository gets; the fill and the running sum are then
    partitioned by repository.
    """
    prepare_session(spark)
    events = WH.star_events(read_table(spark, data_dir, "star_webhooks"))
    signed = events.select("repo_full_name", *L.event_star_columns())
    days = TS.period_stars(signed, "day", by=["repo_full_name"]).withColumnRenamed("period", "day")
    filled = TS.fill_gaps(days, "day", "day", partition_by=["repo_full_name"])
    return TS.running_total(
        filled, "day", "stars_in_period", "cumulative_stars", partition_by=["repo_full_name"]
    ).select("repo_full_name", "day", "stars_in_period", "cumulative_stars")


def _enrich_and_dedup(spark: SparkSession, data_dir: str, workspace: str) -> DataFrame:
    """Append enriched project rows to the projects table, rebuild the deduplicated
    table from it, and return the deduplicated rows read back."""
    ledger = read_table(spark, data_dir, "star_ledger")
    projects = P.enrich_stargazers(ledger, current_listings(spark, data_dir))
    projects_path = f"{workspace}/stargazer_projects"
    append_table(evenly_dealt(projects, "stargazer_login"), projects_path, uuid.uuid4().hex, sort_by=["stargazer_login"])
    stored = scan_table(spark, projects_path).select(*PROJECT_COLUMNS)
    return materialize_view(
        P.dedup_projects(stored), f"{workspace}/projects_deduped", order_by=["repo_name", "stargazer_login"]
    )


def developer_profiles_from_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the ledger from stored listings, deduplicate, and rebuild the profiles."""
    prepare_session(spark)
    workspace = new_workspace(spark, "developer_profiles_from_listings")
    deduped = _enrich_and_dedup(spark, data_dir, workspace)
    profiles = D.sort_profiles(D.developer_profiles(deduped)).select("position", *PROFILE_COLUMNS)
    return materialize_view(profiles, f"{workspace}/developer_profiles", order_by=["position"])


def ranked_languages_from_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the ledger from stored listings, deduplicate, rebuild the language state,
    and rank languages by project count."""
    prepare_session(spark)
    workspace = new_workspace(spark, "ranked_languages_from_listings")
    deduped = _enrich_and_dedup(spark, data_dir, workspace)
    state = materialize_view(LG.language_state(deduped), f"{workspace}/language_state", order_by=["language"])
    return LG.ranked_languages(state)


def rebuild_derived_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four derived tables from the stored base tables; one row per table
    with its row count. Base tables are only read."""
    prepare_session(spark)
    workspace = new_workspace(spark, "rebuild_derived_tables")
    projects = read_table(spark, data_dir, "stargazer_projects")
    ledger = read_table(spark, data_dir, "star_ledger")
    deduped = materialize_view(
        P.dedup_projects(projects), f"{workspace}/projects_deduped",
        order_by=["repo_name", "stargazer_login"], name="projects_deduped",
    )
    state = materialize_view(
        LG.language_state(deduped), f"{workspace}/language_state",
        order_by=["language"], name="language_state", global_order=True,
    )
    profiles = materialize_view(
        D.sort_profiles(D.developer_profiles(deduped)).select("position", *PROFILE_COLUMNS),
        f"{workspace}/developer_profiles", order_by=["position"], name="developer_profiles",
    )
    daily = materialize_view(
        TS.daily_stars_view(ledger), f"{workspace}/daily_stars_view",
        order_by=["date"], name="daily_stars_view", global_order=True,
    )
    counts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in (
            ("projects_deduped", deduped), ("language_state", state),
            ("developer_profiles", profiles), ("daily_stars_view", daily),
        )
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2]).unionByName(counts[3])


STARS_OVER_TIME_BY_REPOSITORY_SQL = "WITH " + STAR_DELIVERIES_CTE + """, signed AS (
    SELECT repo_full_name,
           date_trunc('day', CASE WHEN action = 'created' THEN starred_at
                                  ELSE date_trunc('second', received_at) END) AS day,
           CASE WHEN action = 'created' THEN 1 ELSE -1 END AS delta
    FROM d WHERE reason IS NULL
), days AS (
    SELECT repo_full_name, day, SUM(delta) AS stars_in_period FROM signed GROUP BY 1, 2
), spine AS (
    SELECT repo_full_name, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day
    FROM days GROUP BY repo_full_name
)
SELECT s.repo_full_name, s.day, CAST(COALESCE(d.stars_in_period, 0) AS BIGINT) AS stars_in_period,
       CAST(SUM(COALESCE(d.stars_in_period, 0)) OVER (PARTITION BY s.repo_full_name ORDER BY s.day) AS BIGINT)
           AS cumulative_stars
FROM spine s LEFT JOIN days d ON s.repo_full_name = d.repo_full_name AND s.day = d.day
"""


STARS_OVER_TIME_FROM_RAW_SQL = "WITH " + UNION_LEDGERS_CTE + """, buckets AS (
    SELECT date_trunc('day', starred_at) AS period, SUM(stars_added) AS stars_in_period
    FROM all_ledger GROUP BY 1
), spine AS (
    SELECT unnest(generate_series(min(period), max(period), INTERVAL 1 DAY)) AS period
    FROM buckets HAVING count(*) > 0
)
SELECT s.period,
       CAST(COALESCE(b.stars_in_period, 0) AS BIGINT) AS stars_in_period,
       CAST(SUM(COALESCE(b.stars_in_period, 0)) OVER (ORDER BY s.period) AS BIGINT) AS cumulative_stars
FROM spine s LEFT JOIN buckets b ON s.period = b.period
"""

DEVELOPER_PROFILES_FROM_LISTINGS_SQL = "WITH " + ENRICHED_CTE + "," + deduped_from("enriched") + "," + PROFILES_CTE + """
SELECT row_number() OVER (ORDER BY total_stars, total_watchers, most_popular_repo_stars,
                                   developer_login) AS position, *
FROM profiles
"""

RANKED_LANGUAGES_FROM_LISTINGS_SQL = "WITH " + ENRICHED_CTE + "," + deduped_from("enriched") + "," + LANGUAGE_STATS_CTE + """
SELECT row_number() OVER (ORDER BY total_projects DESC, language ASC) AS position, * FROM stats
"""

REBUILD_DERIVED_TABLES_SQL = "WITH " + deduped_from("stargazer_projects") + """,
days AS (SELECT DISTINCT date_trunc('day', starred_at) AS d FROM star_ledger)
SELECT 'projects_deduped' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dd
UNION ALL SELECT 'language_state', CAST(count(DISTINCT language) AS BIGINT) FROM dd
UNION ALL SELECT 'developer_profiles', CAST(count(DISTINCT stargazer_login) AS BIGINT) FROM dd
UNION ALL SELECT 'daily_stars_view',
       CAST(COALESCE(date_diff('day', min(d), max(d)) + 1, 0) AS BIGINT) FROM days
"""
