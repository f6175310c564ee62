"""Jobs that keep stored tables up to date by adding only what is new."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from asterion.config import new_workspace, prepare_session
from asterion.operators.joins import keyed_join
from asterion.plans.ingest import BACKFILL_CTE, BATCH_RECORDS_CTE, RUN_CUTOFF_SQL, WEBHOOK_LEDGER_CTE, backfill_rows, ledger_loads
from asterion.plans.projects import LISTING_CTE, current_listings
from asterion.plans.sql import PROFILES_CTE, deduped_from
from asterion.schemas import LEDGER_COLUMNS
from asterion.sources.clustering import cluster_loads, scan_clustered
from asterion.sources.fetch import answers_from, fetch_all_pages
from asterion.sources.repo_listings import usable_pages
from asterion.sources.tables import append_table, finished_loads, read_table
from asterion.streaming import pipelines as S
from asterion.streaming import upkeep as U
from asterion.streaming.sinks import read_batches, write_batch

COVERAGE = "repo_full_name string, covered_until timestamp, part long"


def refresh_derived_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the feeds into the ledger below ``root`` one after another, and bring all derived
    tables up to date after each load by adding only its rows.

    One row per load with the sizes of the derived tables after it."""
    prepare_session(spark)
    root = root or new_workspace(spark, "refresh_derived_tables")
    listings = S.store_listings(current_listings(spark, data_dir), root)
    report = []
    for number, (source, load) in enumerate(ledger_loads(spark, data_dir, root).items(), 1):
        load()
        U.refresh_views(spark, root, listings)
        report.append((number, source, *table_sizes(spark, root)))
    return spark.createDataFrame(
        report, "load_no int, source string, projects long, developers long, languages long, days long, total_watchers long, net_stars long"
    )


def table_sizes(spark: SparkSession, root: str) -> tuple[int, int, int, int, int, int]:
    """Projects, developers, languages, days, watchers and net stars of the derived tables below ``root``."""
    states = U.read_developer_state(spark, root)
    developers, watchers, projects = states.agg(
        F.count_distinct("stargazer_login"), F.coalesce(F.sum("watchers"), F.lit(0)), F.coalesce(F.sum("lang_count"), F.lit(0))
    ).first()
    days, net = S.read_daily_stars(spark, root).agg(F.count(F.lit(1)), F.max_by("cumulative_stars", "date")).first()
    return projects, developers, U.read_language_state(spark, root).count(), days, watchers, net or 0


def resume_backfill(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load from every backfill run only the stars that no earlier run of its repository has
    loaded, so that overlapping and repeated runs count nothing twice.

    Runs count in the order of their first fetch. What is covered per repository is kept below
    ``root`` next to the ledger, and later jobs with the same ``root`` go on from there. A failed
    run writes nothing, so the next one makes up for it. One row per run with what it wrote."""
    prepare_session(spark)
    root = root or new_workspace(spark, "resume_backfill")
    return backfill_uncovered(read_table(spark, data_dir, "stargazer_pages"), root)


def backfill_uncovered(pages: DataFrame, root: str) -> DataFrame:
    """Append the uncovered stars of all loaded runs of ``pages`` to the ledger below ``root``.

    Coverage is written last, and under the same part number as the ledger rows. A job that was
    cut short before that leaves rows that the next job supersedes."""
    spark = pages.sparkSession
    before = read_batches(spark, U.table(root, "backfill_coverage"), COVERAGE)
    part = 1 + (before.agg(F.max("part")).first()[0] if not before.isEmpty() else -1)
    rows, runs = backfill_rows(pages)
    kept = spark.read.parquet(write_batch(rows, U.table(root, "backfilled_stars"), part))
    reached = kept.where("loaded").groupBy("run_id").agg(F.max("starred_at").alias("reached"))
    started = pages.groupBy("run_id").agg(F.min("fetched_at").alias("started"))
    known = before.groupBy("repo_full_name").agg(F.max("covered_until").alias("known"))
    # A repository has few runs, each of one row here.
    earlier = Window.partitionBy("repo_full_name").orderBy("started", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    covered = (
        runs.join(started, "run_id").join(reached, "run_id", "left").join(known, "repo_full_name", "left")
        .withColumn("covered_until", F.greatest("known", F.max("reached").over(earlier)))
    )
    covered = spark.read.parquet(write_batch(covered, U.table(root, "backfill_runs"), part))
    limits = covered.select(F.col("run_id").alias("_run"), "covered_until")
    new = keyed_join(kept.where("loaded"), limits, "run_id", "_run").where("covered_until IS NULL OR starred_at > covered_until")
    ledger = new.select("starred_at", "login", "avatar_url", "repos_url", F.lit(1).cast("long").alias("stars_added"), "run_id")
    written = spark.read.parquet(write_batch(ledger, U.table(root, "star_ledger"), part, ["starred_at"]))
    now = covered.groupBy("repo_full_name").agg(F.max(F.greatest("covered_until", "reached")).alias("covered_until"))
    write_batch(now.withColumn("part", F.lit(part).cast("long")), U.table(root, "backfill_coverage"), part)
    counts = written.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_written"))
    return covered.join(counts, "run_id", "left").select(
        "run_id", "repo_full_name", "covered_until", "cutoff",
        F.when(F.col("loaded"), F.lit("loaded")).otherwise(F.lit("failed")).alias("status"),
        F.coalesce("rows_written", F.lit(0)).cast("long").alias("rows_written"),
    )


def compact_star_ledger(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the stored ledger month by month, merge the loads into files that are close in time
    and login, and return the whole ledger as readers find it afterwards.

    A later job with the same ``root`` loads only months that aren't there yet."""
    prepare_session(spark)
    path = U.table(root or new_workspace(spark, "compact_star_ledger"), "star_ledger")
    ledger = read_table(spark, data_dir, "star_ledger").select(*LEDGER_COLUMNS)
    loaded = finished_loads(spark, path)
    month = F.date_format("starred_at", "yyyy-MM")
    months = [r["month"] for r in ledger.select(month.alias("month")).distinct().collect()]
    for name in sorted(set(months) - set(loaded)):
        append_table(ledger.where(month == name), path, name, ["starred_at"])
    if not months:
        return ledger
    cluster_loads(spark, path, "starred_at", "login")
    return scan_clustered(spark, path)


def refresh_repo_listings(
    spark: SparkSession,
    data_dir: str,
    now: str = "2023-07-01 00:00:00",
    max_age_days: int = 90,
    ask: Callable[[DataFrame], DataFrame] | None = None,
    root: str | None = None,
    budget: int | None = None,
) -> DataFrame:
    """Fetch the repository listings of those stargazers who have no usable one from the last
    ``max_age_days`` days before ``now``; return the responses: ``url, page, status, body``.

    ``ask`` answers requests, as ``sources.fetch.asking`` makes it from a function that fetches
    one page. Without it, stored responses from ``now`` on stand in for the remote API. With a
    ``budget`` the job makes no more requests than that. Another job with the same ``root`` goes
    on from there, and repeats no request whose response is stored."""
    prepare_session(spark)
    listings = read_table(spark, data_dir, "repo_listings")
    moment = F.lit(now).cast("timestamp")
    stored = listings.where(F.col("fetched_at") < moment)
    recent = usable_pages(stored.where((F.col("page") == 1) & (F.col("fetched_at") >= moment - F.make_dt_interval(F.lit(max_age_days)))))
    urls = read_table(spark, data_dir, "star_ledger").select(F.col("repos_url").alias("url")).where("url IS NOT NULL").distinct()
    due = urls.join(recent.select("url").distinct(), "url", "left_anti")
    ask = ask or answers_from(listings.where(F.col("fetched_at") >= moment))
    path = U.table(root or new_workspace(spark, "refresh_repo_listings"), "repo_listings")
    return fetch_all_pages(due, ask, path, budget).select("url", "page", "status", "body")


# --- reference SQL -----------------------------------------------------------------

# Ledger rows of all feeds with the load that brings them, and the current listing of every url.
_LOADED_CTE = "WITH " + WEBHOOK_LEDGER_CTE + "," + BATCH_RECORDS_CTE + "," + BACKFILL_CTE.format(cutoff=RUN_CUTOFF_SQL) + """,
loaded AS (
    SELECT 1 AS load_no, starred_at, login, repos_url, stars_added FROM star_ledger
    UNION ALL SELECT 2, starred_at, login, repos_url, stars_added FROM webhook_ledger
    UNION ALL SELECT 3, starred_at, login, repos_url, stars_added FROM checked WHERE reason IS NULL
    UNION ALL SELECT 4, starred_at, login, repos_url, 1 FROM kept WHERE NOT stop_failed
), listed AS (WITH """ + LISTING_CTE + """ SELECT * FROM listing),
fed AS (
    SELECT DISTINCT l.load_no, l.starred_at, l.login AS stargazer_login, x.name AS repo_name, x.description AS repo_description,
           x.stargazers_count AS repo_stars, x.watchers_count AS repo_watchers,
           COALESCE(NULLIF(x.language, ''), 'Multiple Languages') AS language, x.size AS repo_size_kb
    FROM loaded l JOIN listed x ON l.repos_url = x.url
)"""

REFRESH_DERIVED_TABLES_SQL = _LOADED_CTE + """, loads AS (
    SELECT * FROM (VALUES (1, 'stored'), (2, 'live'), (3, 'batches'), (4, 'backfill')) AS t(load_no, source)
), copies AS (
    SELECT k.load_no, repo_name, stargazer_login, starred_at,
           max({'stars': repo_stars, 'watchers': repo_watchers, 'size': repo_size_kb, 'language': language,
                'description': COALESCE(repo_description, '')}) AS best
    FROM loads k JOIN fed f ON f.load_no <= k.load_no GROUP BY ALL
), projects AS (
    SELECT load_no, count(*) AS projects, count(DISTINCT stargazer_login) AS developers,
           count(DISTINCT best.language) AS languages, sum(best.watchers) AS watchers
    FROM copies GROUP BY load_no
), days AS (
    SELECT k.load_no, date_diff('day', min(date_trunc('day', starred_at)), max(date_trunc('day', starred_at))) + 1 AS days,
           sum(stars_added) AS net
    FROM loads k JOIN loaded l ON l.load_no <= k.load_no GROUP BY k.load_no
)
SELECT CAST(load_no AS INTEGER) AS load_no, source, CAST(COALESCE(projects, 0) AS BIGINT) AS projects,
       CAST(COALESCE(developers, 0) AS BIGINT) AS developers, CAST(COALESCE(languages, 0) AS BIGINT) AS languages,
       CAST(COALESCE(days, 0) AS BIGINT) AS days, CAST(COALESCE(watchers, 0) AS BIGINT) AS total_watchers,
       CAST(COALESCE(net, 0) AS BIGINT) AS net_stars
FROM loads LEFT JOIN projects USING (load_no) LEFT JOIN days USING (load_no)
"""

STREAM_ALL_FEEDS_SQL = _LOADED_CTE + ", arrived AS (SELECT * FROM fed WHERE load_no > 1)," + deduped_from("arrived") + "," + PROFILES_CTE + """
SELECT row_number() OVER (ORDER BY total_stars, total_watchers, most_popular_repo_stars, developer_login) AS position, *
FROM profiles
"""

RESUME_BACKFILL_SQL = "WITH " + BACKFILL_CTE.format(cutoff=RUN_CUTOFF_SQL) + """, runs AS (
    SELECT f.run_id, f.repo_full_name, f.cutoff, s.stop_failed,
           (SELECT min(fetched_at) FROM stargazer_pages p WHERE p.run_id = f.run_id) AS started,
           (SELECT max(starred_at) FROM kept k WHERE k.run_id = f.run_id AND NOT k.stop_failed) AS reached
    FROM (SELECT DISTINCT run_id, repo_full_name, cutoff FROM page_flags) f JOIN stops s ON f.run_id = s.run_id
), covered AS (
    SELECT *, max(reached) OVER (PARTITION BY repo_full_name ORDER BY started, run_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until
    FROM runs
)
SELECT run_id, repo_full_name, covered_until, cutoff, CASE WHEN stop_failed THEN 'failed' ELSE 'loaded' END AS status,
       (SELECT count(*) FROM kept k WHERE k.run_id = c.run_id AND NOT k.stop_failed
          AND (c.covered_until IS NULL OR k.starred_at > c.covered_until)) AS rows_written
FROM covered c
"""
