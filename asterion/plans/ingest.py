"""Ingest jobs: live webhooks, posted ledger batches and backfill runs into the ledger."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asterion.config import new_workspace, prepare_session
from asterion.functions.time import previous_evening_cutoff
from asterion.operators import ledger as L
from asterion.operators.joins import keyed_join
from asterion.schemas import LEDGER_COLUMNS
from asterion.sources import ledger_batches as LB
from asterion.sources import stargazer_pages as SP
from asterion.sources import webhooks as WH
from asterion.sources.fetch import fetch_stargazer_responses, lookup_responses
from asterion.sources.webhooks import webhook_ledger_rows
from asterion.sources.tables import LOAD_COLUMN, append_table, kept, latest_versions, read_table, scan_table

LEDGER_SORT = ["starred_at"]


# --- live webhooks ---------------------------------------------------------------

def validate_star_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star deliveries that break the event record rules, with the reason."""
    return WH.validate_star_events(read_table(spark, data_dir, "star_webhooks"))


def ingest_star_webhooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse star deliveries, append accepted events (whole payload) to ``star_events``
    and rejected ones to ``star_event_rejects``; return the accepted events, flattened."""
    prepare_session(spark)
    webhooks = read_table(spark, data_dir, "star_webhooks")
    workspace = new_workspace(spark, "ingest_star_webhooks")
    load = uuid.uuid4().hex
    # Whole payloads are large, so the checked deliveries are stored rather than kept in memory.
    append_table(WH.delivery_fields(webhooks), f"{workspace}/checked_deliveries", load)
    fields = scan_table(spark, f"{workspace}/checked_deliveries", loads=[load])
    append_table(WH.accepted_events(fields), f"{workspace}/star_events", load)
    rejected = fields.where(F.col("reason").isNotNull()).select("delivery_id", "received_at", "reason")
    append_table(rejected, f"{workspace}/star_event_rejects", load)
    stored = scan_table(spark, f"{workspace}/star_events", loads=[load])
    return stored.select(
        "delivery_id", "received_at", "action", "starred_at", "repo_full_name", "sender_login", "sender_avatar_url", "sender_repos_url"
    )


def webhooks_to_ledger(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append the signed ledger rows of valid deliveries to the ledger (rejects to
    quarantine) and return the appended rows, read back.

    Jobs called with the same ``root`` share the ledger in its ``star_ledger`` folder."""
    prepare_session(spark)
    webhooks = read_table(spark, data_dir, "star_webhooks")
    workspace = root or new_workspace(spark, "webhooks_to_ledger")
    load = uuid.uuid4().hex
    write_webhook_ledger(webhooks, f"{workspace}/star_ledger", f"{workspace}/star_event_rejects", load)
    return scan_table(spark, f"{workspace}/star_ledger", loads=[load]).select(*LEDGER_COLUMNS)


def write_webhook_ledger(webhooks: DataFrame, ledger_path: str, rejects_path: str, load: str) -> None:
    """Parse deliveries once; append their ledger rows and their rejects as load ``load``."""
    with kept(WH.delivery_fields(webhooks).drop("payload")) as fields:
        ledger = L.events_to_ledger(fields.where(F.col("reason").isNull()))
        append_table(ledger, ledger_path, load, LEDGER_SORT)
        rejects = fields.where(F.col("reason").isNotNull()).select("delivery_id", "received_at", "reason")
        append_table(rejects, rejects_path, load)


# --- posted batches --------------------------------------------------------------

def validate_ledger_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid posted records and unreadable batches, with the reason."""
    return LB.validate_ledger_batches(read_table(spark, data_dir, "ledger_batches"))


def ingest_ledger_batches(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append valid posted records to the ledger below ``root`` and invalid ones to
    quarantine; return the valid records with their batch id."""
    prepare_session(spark)
    batches = read_table(spark, data_dir, "ledger_batches")
    workspace = root or new_workspace(spark, "ingest_ledger_batches")
    load = uuid.uuid4().hex
    with kept(LB.batch_records(batches)) as checked:
        records = checked.where(F.col("reason").isNull()).select(
            "batch_id", *LEDGER_COLUMNS[:-1], F.col("stars_added").cast("long").alias("stars_added")
        )
        append_table(records, f"{workspace}/star_ledger", load, LEDGER_SORT)
        rejects = checked.where(F.col("reason").isNotNull()).select("batch_id", "element", "reason")
        append_table(rejects, f"{workspace}/ledger_rejects", load)
    stored = scan_table(spark, f"{workspace}/star_ledger", loads=[load])
    return stored.select("batch_id", *LEDGER_COLUMNS)


# --- backfill runs ---------------------------------------------------------------

def read_stargazer_pages(spark: SparkSession, data_dir: str, before=None) -> DataFrame:
    """Stargazers of every backfill run up to its stop page, before the optional cutoff."""
    prepare_session(spark)
    return SP.read_stargazer_pages(read_table(spark, data_dir, "stargazer_pages"), before)


def run_cutoffs(pages: DataFrame) -> DataFrame:
    """Per run: 18:00:00 UTC on the day before its earliest fetch."""
    return pages.groupBy("run_id").agg(previous_evening_cutoff(F.min("fetched_at")).alias("cutoff"))


def backfill_rows(pages: DataFrame, before=None) -> tuple[DataFrame, DataFrame]:
    """Kept stargazers of every run (up to ``before`` or its own cutoff), and one status row per run.

    The first frame has ``run_id, repo_full_name, cutoff, loaded`` and the
    stargazer columns; the second ``run_id, repo_full_name, cutoff, loaded``.
    """
    cutoffs = run_cutoffs(pages).withColumnRenamed("run_id", "_cut_run")
    if before is not None:
        cutoffs = cutoffs.withColumn("cutoff", F.lit(before).cast("timestamp"))
    with_cutoff = keyed_join(pages, cutoffs, "run_id", "_cut_run").drop("_cut_run")
    walked = SP.walk_pages(with_cutoff, F.col("cutoff"))
    kept = walked.where(F.col("page") < F.col("stop_page")).select(
        "run_id", "repo_full_name", "cutoff", (~F.col("stop_failed")).alias("loaded"),
        F.explode(F.filter("stars", lambda s: s["starred_at"] < F.col("cutoff"))).alias("s"),
    )
    return kept.select(
        "run_id", "repo_full_name", "cutoff", "loaded",
        F.col("s.starred_at").alias("starred_at"), F.col("s.login").alias("login"),
        F.col("s.avatar_url").alias("avatar_url"), F.col("s.repos_url").alias("repos_url"),
    ), walked.select("run_id", "repo_full_name", "cutoff", (~F.col("stop_failed")).alias("loaded")).distinct()


def backfill_ledger(pages: DataFrame, ledger_path: str, load: str, before=None) -> DataFrame:
    """Append the kept stargazers of loaded runs to the ledger at ``ledger_path`` as one load.

    Returns the per-run report ``run_id, repo_full_name, cutoff, status, rows_written``
    with the counts taken from what was written.
    """
    rows, runs = backfill_rows(pages, before)
    written = rows.where(F.col("loaded")).select(
        "run_id", "starred_at", "login", "avatar_url", "repos_url", F.lit(1).cast("long").alias("stars_added")
    )
    append_table(written, ledger_path, load, LEDGER_SORT)
    counts = scan_table(pages.sparkSession, ledger_path, loads=[load]).groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_written"))
    return runs.join(counts, "run_id", "left").select(
        "run_id", "repo_full_name", "cutoff",
        F.when(F.col("loaded"), F.lit("loaded")).otherwise(F.lit("failed")).alias("status"),
        F.coalesce(F.col("rows_written"), F.lit(0)).cast("long").alias("rows_written"),
    )


def backfill_stargazers(spark: SparkSession, data_dir: str, root: str | None = None, before=None) -> DataFrame:
    """Load every backfill run into the ledger below ``root`` and report per run what was written.

    ``before`` is one cutoff for all runs; without it each run has its own."""
    prepare_session(spark)
    pages = read_table(spark, data_dir, "stargazer_pages")
    ledger_path = (root or new_workspace(spark, "backfill_stargazers")) + "/star_ledger"
    return backfill_ledger(pages, ledger_path, uuid.uuid4().hex, before)


def backfill_stargazers_fixed_cutoff(spark: SparkSession, data_dir: str, before: str = "2023-07-01 00:00:00") -> DataFrame:
    """Load every backfill run up to one cutoff and report per run what was written."""
    return backfill_stargazers(spark, data_dir, before=before)


def ledger_loads(spark: SparkSession, data_dir: str, root: str) -> dict[str, Callable[[], object]]:
    """What appends each feed to the ledger below ``root``, by the feed's name."""

    def stored_rows() -> None:
        append_table(read_table(spark, data_dir, "star_ledger").select(*LEDGER_COLUMNS), f"{root}/star_ledger", uuid.uuid4().hex, LEDGER_SORT)

    return {
        "stored": stored_rows,
        "live": lambda: webhooks_to_ledger(spark, data_dir, root),
        "batches": lambda: ingest_ledger_batches(spark, data_dir, root),
        "backfill": lambda: backfill_stargazers(spark, data_dir, root),
    }


def load_shared_ledger(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append every feed to the ledger below ``root``, each as a load of its own.

    One row per load with the rows it wrote, and the rows and net stars of the ledger
    after it. A ledger that already holds rows keeps them and is extended."""
    prepare_session(spark)
    root = root or new_workspace(spark, "load_shared_ledger")
    ledger_path = f"{root}/star_ledger"

    def totals() -> tuple[int, int]:
        ledger = scan_table(spark, ledger_path)
        return tuple(ledger.agg(F.count(F.lit(1)), F.coalesce(F.sum("stars_added"), F.lit(0))).first())

    report, before = [], totals()[0] if latest_versions(spark, ledger_path, LOAD_COLUMN) else 0
    for number, (source, load) in enumerate(ledger_loads(spark, data_dir, root).items(), 1):
        load()
        rows, net = totals()
        report.append((number, source, rows - before, rows, net))
        before = rows
    return spark.createDataFrame(report, "load_no int, source string, rows_written long, ledger_rows long, net_stars long")


def fetch_stargazer_pages(spark: SparkSession, data_dir: str, fetch=None, root: str | None = None) -> DataFrame:
    """Fetch the stargazer pages of every backfill run once and store them as ``stargazer_pages``.

    ``fetch(repo_full_name, page)`` gives status and body of a page, as
    :func:`asterion.sources.fetch.stargazer_fetcher` does from the live API; without it the
    stored pages answer. The stored responses can be read as pages of a backfill."""
    prepare_session(spark)
    pages = read_table(spark, data_dir, "stargazer_pages")
    responses = SP.replay_pages(pages) if fetch is None else fetch_stargazer_responses(pages.select("run_id", "repo_full_name"), fetch)
    path = (root or new_workspace(spark, "fetch_stargazer_pages")) + "/stargazer_pages"
    load = uuid.uuid4().hex
    fetched = responses.withColumns({"fetch_id": F.xxhash64("run_id", "page"), "fetched_at": F.current_timestamp()})
    append_table(fetched, path, load, ["run_id", "page"])
    return scan_table(spark, path, loads=[load]).select("run_id", "repo_full_name", "page", "status", "body")


# --- listings --------------------------------------------------------------------

def fetch_repo_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing responses for every distinct stargazer ``repos_url`` in the ledger,
    answered from the stored response table and written once."""
    urls = read_table(spark, data_dir, "star_ledger").select(F.col("repos_url").alias("url"))
    stored = read_table(spark, data_dir, "repo_listings")
    responses = lookup_responses(urls, stored).select("url", "page", "status", "body")
    path = new_workspace(spark, "fetch_repo_listings") + "/listing_responses"
    append_table(responses, path, "0", sort_by=["url", "page"])
    return scan_table(spark, path, loads=["0"])


# --- all sources -----------------------------------------------------------------

def new_ledger_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ledger rows from the three feeds: webhooks, posted batches, loaded backfill runs."""
    prepare_session(spark)
    live = webhook_ledger_rows(read_table(spark, data_dir, "star_webhooks"))
    posted = LB.ingest_ledger_batches(read_table(spark, data_dir, "ledger_batches")).select(*LEDGER_COLUMNS)
    rows, _ = backfill_rows(read_table(spark, data_dir, "stargazer_pages"))
    backfilled = L.stargazers_to_ledger(
        rows.where(F.col("loaded")).select("starred_at", "login", "avatar_url", "repos_url")
    )
    return live, posted, backfilled


def union_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ledger plus the rows of all three feeds, duplicates included."""
    live, posted, backfilled = new_ledger_rows(spark, data_dir)
    return L.union_ledgers(read_table(spark, data_dir, "star_ledger"), live, posted, backfilled)


# --- reference SQL -----------------------------------------------------------------

# Star deliveries with the fields the event record rules check, and the reason a
# delivery is rejected (null when valid).
STAR_DELIVERIES_CTE = """
s AS (
    SELECT delivery_id, received_at,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS p
    FROM star_webhooks WHERE event_name = 'star'
), v AS (
    SELECT delivery_id, received_at, p,
           p->>'$.action' AS action, p->>'$.starred_at' AS sa,
           p->>'$.repository.full_name' AS repo_full_name,
           p->>'$.sender.login' AS sender_login, p->>'$.sender.avatar_url' AS sender_avatar_url,
           p->>'$.sender.repos_url' AS sender_repos_url
    FROM s
), d AS (
    SELECT *,
           CASE WHEN action = 'created'
                 AND regexp_full_match(sa, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                THEN CAST(try_strptime(sa, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMPTZ) END AS starred_at,
           CASE WHEN p IS NULL THEN 'bad_json'
                WHEN action IS NULL THEN 'no_action'
                WHEN repo_full_name IS NULL THEN 'no_repository'
                WHEN sender_login IS NULL OR sender_avatar_url IS NULL OR sender_repos_url IS NULL
                     THEN 'no_sender'
                WHEN action = 'created' AND (NOT regexp_full_match(COALESCE(sa, ''),
                         '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                         OR try_strptime(sa, '%Y-%m-%dT%H:%M:%SZ') IS NULL) THEN 'bad_starred_at'
           END AS reason
    FROM v
)"""

VALIDATE_STAR_EVENTS_SQL = "WITH " + STAR_DELIVERIES_CTE + """
SELECT delivery_id, received_at, reason FROM d WHERE reason IS NOT NULL
"""

INGEST_STAR_WEBHOOKS_SQL = "WITH " + STAR_DELIVERIES_CTE + """
SELECT delivery_id, received_at, action, starred_at, repo_full_name,
       sender_login, sender_avatar_url, sender_repos_url
FROM d WHERE reason IS NULL
"""

WEBHOOK_LEDGER_CTE = STAR_DELIVERIES_CTE + """, webhook_ledger AS (
    SELECT CASE WHEN action = 'created' THEN starred_at ELSE date_trunc('second', received_at) END AS starred_at,
           sender_login AS login, sender_avatar_url AS avatar_url, sender_repos_url AS repos_url,
           CAST(CASE WHEN action = 'created' THEN 1 ELSE -1 END AS BIGINT) AS stars_added
    FROM d WHERE reason IS NULL
)"""

WEBHOOKS_TO_LEDGER_SQL = "WITH " + WEBHOOK_LEDGER_CTE + " SELECT * FROM webhook_ledger"

# Elements of posted batches with the reason each is rejected (null when valid).
BATCH_RECORDS_CTE = """
b AS (
    SELECT batch_id, CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN body END AS arr
    FROM ledger_batches
), e AS (
    SELECT batch_id, unnest(from_json(arr, '["JSON"]')) AS el,
           CAST(generate_subscripts(from_json(arr, '["JSON"]'), 1) AS INTEGER) AS element
    FROM b WHERE arr IS NOT NULL
), r AS (
    SELECT batch_id, element,
           CASE WHEN el IS NOT NULL AND json_type(el) = 'OBJECT'
                 AND regexp_full_match(el->>'$.starred_at', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                THEN CAST(try_strptime(el->>'$.starred_at', '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMPTZ) END AS starred_at,
           el->>'$.login' AS login, el->>'$.avatar_url' AS avatar_url, el->>'$.repos_url' AS repos_url,
           CASE WHEN json_type(el, '$.stars_added') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(el->>'$.stars_added' AS BIGINT) END AS stars_added,
           el IS NOT NULL AND json_type(el) = 'OBJECT' AS is_obj
    FROM e
), checked AS (
    SELECT *, CASE WHEN NOT is_obj THEN 'not_object'
                   WHEN login IS NULL THEN 'no_login'
                   WHEN avatar_url IS NULL THEN 'no_avatar_url'
                   WHEN repos_url IS NULL THEN 'no_repos_url'
                   WHEN starred_at IS NULL THEN 'bad_starred_at'
                   WHEN stars_added IS NULL OR stars_added NOT IN (1, -1) THEN 'bad_stars_added'
              END AS reason
    FROM r
)"""

VALIDATE_LEDGER_BATCHES_SQL = "WITH " + BATCH_RECORDS_CTE + """
SELECT batch_id, element, reason FROM checked WHERE reason IS NOT NULL
UNION ALL
SELECT batch_id, CAST(NULL AS INTEGER) AS element, 'bad_json' AS reason FROM b WHERE arr IS NULL
"""

INGEST_LEDGER_BATCHES_SQL = "WITH " + BATCH_RECORDS_CTE + """
SELECT batch_id, starred_at, login, avatar_url, repos_url, stars_added FROM checked WHERE reason IS NULL
"""

# Backfill pages: earliest fetch per (run, page), page flags, each run's stop page
# and the stargazers kept before it. `{cutoff}` is a SQL expression over the
# run's pages (or NULL for no cutoff).
BACKFILL_CTE = """
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, page ORDER BY fetched_at, fetch_id) AS rn
        FROM stargazer_pages) WHERE rn = 1
), cutoffs AS (
    SELECT run_id, {cutoff} AS cutoff FROM stargazer_pages GROUP BY run_id
), parsed AS (
    SELECT f.run_id, f.repo_full_name, f.page, c.cutoff,
           CASE WHEN f.status = 200 AND json_valid(f.body) AND json_type(f.body) = 'ARRAY'
                THEN from_json(f.body, '["JSON"]') END AS els
    FROM firsts f JOIN cutoffs c ON f.run_id = c.run_id
), elements AS (
    SELECT run_id, page, e,
           CASE WHEN regexp_full_match(e->>'$.starred_at', '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
                THEN CAST(try_strptime(e->>'$.starred_at', '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMPTZ) END AS ts
    FROM (SELECT run_id, page, unnest(els) AS e FROM parsed WHERE els IS NOT NULL)
), page_flags AS (
    SELECT p.run_id, p.page, p.repo_full_name, p.cutoff,
           p.els IS NULL OR EXISTS (
               SELECT 1 FROM elements x WHERE x.run_id = p.run_id AND x.page = p.page
                 AND (x.e IS NULL OR json_type(x.e) <> 'OBJECT' OR x.ts IS NULL
                      OR (x.e->>'$.user.login') IS NULL)) AS failed,
           len(p.els) = 0 AS empty,
           p.cutoff IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM elements x WHERE x.run_id = p.run_id AND x.page = p.page
                 AND x.ts < p.cutoff) AS past
    FROM parsed p
), candidates AS (
    SELECT run_id, page, failed FROM page_flags WHERE failed OR COALESCE(empty, FALSE) OR past
    UNION ALL
    SELECT f.run_id, f.page + 1, FALSE FROM page_flags f
    WHERE NOT EXISTS (SELECT 1 FROM page_flags g WHERE g.run_id = f.run_id AND g.page = f.page + 1)
    UNION ALL
    SELECT run_id, 1, FALSE FROM page_flags GROUP BY run_id HAVING min(page) > 1
), stops AS (
    SELECT run_id, arg_min(page, (page, failed)) AS stop_page, arg_min(failed, (page, failed)) AS stop_failed
    FROM candidates GROUP BY run_id
), kept AS (
    SELECT f.run_id, f.repo_full_name, f.page, f.cutoff, s.stop_failed, x.ts AS starred_at,
           x.e->>'$.user.login' AS login, x.e->>'$.user.avatar_url' AS avatar_url,
           x.e->>'$.user.repos_url' AS repos_url
    FROM page_flags f
    JOIN stops s ON f.run_id = s.run_id
    JOIN elements x ON x.run_id = f.run_id AND x.page = f.page
    WHERE f.page < s.stop_page AND (f.cutoff IS NULL OR x.ts < f.cutoff)
)"""

READ_STARGAZER_PAGES_SQL = "WITH " + BACKFILL_CTE.format(cutoff="CAST(NULL AS TIMESTAMPTZ)") + """
SELECT run_id, repo_full_name, page, starred_at, login, avatar_url, repos_url FROM kept
"""

# Default cutoff of a run: 18:00:00 UTC on the day before its earliest fetch.
RUN_CUTOFF_SQL = "date_trunc('day', min(fetched_at)) - INTERVAL 6 HOURS"

BACKFILL_STARGAZERS_SQL = "WITH " + BACKFILL_CTE.format(cutoff=RUN_CUTOFF_SQL) + """
SELECT r.run_id, r.repo_full_name, r.cutoff,
       CASE WHEN s.stop_failed THEN 'failed' ELSE 'loaded' END AS status,
       CAST(CASE WHEN s.stop_failed THEN 0
                 ELSE (SELECT count(*) FROM kept k WHERE k.run_id = r.run_id) END AS BIGINT) AS rows_written
FROM (SELECT DISTINCT run_id, repo_full_name, cutoff FROM page_flags) r JOIN stops s ON r.run_id = s.run_id
"""

# The stored ledger plus the rows of all three feeds, as `all_ledger`.
UNION_LEDGERS_CTE = WEBHOOK_LEDGER_CTE + "," + BATCH_RECORDS_CTE + "," + BACKFILL_CTE.format(
    cutoff=RUN_CUTOFF_SQL) + """, all_ledger AS (
    SELECT starred_at, login, avatar_url, repos_url, stars_added FROM star_ledger
    UNION ALL SELECT * FROM webhook_ledger
    UNION ALL SELECT starred_at, login, avatar_url, repos_url, stars_added FROM checked WHERE reason IS NULL
    UNION ALL SELECT starred_at, login, avatar_url, repos_url, CAST(1 AS BIGINT) FROM kept WHERE NOT stop_failed
)"""

UNION_LEDGERS_SQL = "WITH " + UNION_LEDGERS_CTE + " SELECT * FROM all_ledger"

FETCH_STARGAZER_PAGES_SQL = """
WITH RECURSIVE firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, page ORDER BY fetched_at, fetch_id) AS nth
        FROM stargazer_pages) WHERE nth = 1
), answers AS (
    SELECT run_id, repo_full_name, page, status, body,
           COALESCE(status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) > 0, FALSE) AS more
    FROM firsts
), asked AS (
    SELECT r.run_id, r.repo_full_name, 1 AS page, COALESCE(a.status, 200) AS status,
           CASE WHEN a.run_id IS NULL THEN '[]' ELSE a.body END AS body, COALESCE(a.more, FALSE) AS more
    FROM (SELECT DISTINCT run_id, repo_full_name FROM stargazer_pages) r
    LEFT JOIN answers a ON a.run_id = r.run_id AND a.page = 1
    UNION ALL
    SELECT q.run_id, q.repo_full_name, q.page + 1, COALESCE(a.status, 200),
           CASE WHEN a.run_id IS NULL THEN '[]' ELSE a.body END, COALESCE(a.more, FALSE)
    FROM asked q LEFT JOIN answers a ON a.run_id = q.run_id AND a.page = q.page + 1
    WHERE q.more
)
SELECT run_id, repo_full_name, page, status, body FROM asked
"""

FETCH_REPO_LISTINGS_SQL = """
SELECT url, page, status, body FROM repo_listings
WHERE url IN (SELECT repos_url FROM star_ledger)
"""
