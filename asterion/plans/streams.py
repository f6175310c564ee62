"""Streaming jobs over the stored tables of a data folder.

Each job streams its input table's files through a pipeline, processes everything
available, and returns the finished table read from what the stream wrote. A job
called again with the same ``root`` goes on where it left off; without one it
starts afresh in a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from asterion.config import new_workspace, prepare_session
from asterion.plans.ingest import BATCH_RECORDS_CTE, WEBHOOK_LEDGER_CTE, backfill_ledger
from asterion.plans.projects import current_listings, deduped_projects
from asterion.sources.tables import finished_loads, read_table, stream_files, stream_table
from asterion.streaming import pipelines as S

def stream_ledger(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream star deliveries into ledger rows; return the rows the stream wrote."""
    prepare_session(spark)
    root = root or new_workspace(spark, "stream_ledger")
    S.stream_ledger(stream_table(spark, data_dir, "star_webhooks"), root)
    return S.read_ledger(spark, root)


def stream_ledger_batches(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream posted ledger batches into the ledger; return the rows written."""
    prepare_session(spark)
    root = root or new_workspace(spark, "stream_ledger_batches")
    S.stream_ledger_batches(stream_table(spark, data_dir, "ledger_batches"), root)
    return S.read_ledger(spark, root)


def stream_projects(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the ledger through enrichment against the stored listings."""
    prepare_session(spark)
    root = root or new_workspace(spark, "stream_projects")
    S.stream_projects(stream_table(spark, data_dir, "star_ledger"), current_listings(spark, data_dir), root)
    return S.read_projects(spark, root)


def stream_dedup_projects(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream project rows through deduplication; return the maintained table."""
    prepare_session(spark)
    root = root or new_workspace(spark, "stream_dedup_projects")
    S.stream_dedup_projects(stream_table(spark, data_dir, "stargazer_projects"), root)
    return S.read_projects_deduped(spark, root)


def _replayed_deduped(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """The deduplicated projects written as several files and read back as a stream."""
    path = f"{root}/deduped_input"
    deduped = deduped_projects(spark, data_dir)
    deduped.write.mode("ignore").parquet(path)  # a resumed stream goes on with the files it began
    return stream_files(spark, path, deduped.schema)


def stream_language_state(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream deduplicated projects into per-batch language states; return them merged."""
    prepare_session(spark)
    root = root or new_workspace(spark, "stream_language_state")
    S.stream_language_state(_replayed_deduped(spark, data_dir, root), root)
    return S.read_language_stats(spark, root)


def stream_developer_profiles(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream deduplicated projects into per-batch profile states; return the profiles."""
    prepare_session(spark)
    root = root or new_workspace(spark, "stream_developer_profiles")
    S.stream_developer_profiles(_replayed_deduped(spark, data_dir, root), root)
    return S.read_developer_profiles(spark, root)


def stream_daily_stars(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the ledger into daily partial sums; return the finished daily table."""
    prepare_session(spark)
    root = root or new_workspace(spark, "stream_daily_stars")
    S.stream_daily_stars(stream_table(spark, data_dir, "star_ledger"), root)
    return S.read_daily_stars(spark, root)


def stream_star_analytics(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the whole cascade from star deliveries; return the finished daily table."""
    prepare_session(spark)
    root = root or new_workspace(spark, "stream_star_analytics")
    listings = current_listings(spark, data_dir)
    S.stream_star_analytics(stream_table(spark, data_dir, "star_webhooks"), listings, root)
    return S.read_daily_stars(spark, root)


def stream_all_feeds(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the whole cascade for live deliveries, posted batches and backfill runs; return the
    developer profiles. The backfill is loaded once for each ``root``."""
    prepare_session(spark)
    root = root or new_workspace(spark, "stream_all_feeds")
    backfilled, load = f"{root}/backfilled", "stored_pages"
    if load not in finished_loads(spark, backfilled):
        backfill_ledger(read_table(spark, data_dir, "stargazer_pages"), backfilled, load)
    feeds = [stream_table(spark, data_dir, table) for table in ("star_webhooks", "ledger_batches")]
    S.stream_all_feeds(*feeds, current_listings(spark, data_dir), root)
    return S.read_developer_profiles(spark, root)


def map_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a record function to every star delivery: each valid ``star`` delivery
    becomes one compact record, other deliveries none."""
    from asterion.operators.records import map_records as _map_records

    webhooks = read_table(spark, data_dir, "star_webhooks").select("delivery_id", "event_name", "payload")
    return _map_records(webhooks, delivery_summary, DELIVERY_SUMMARY_SCHEMA)


DELIVERY_SUMMARY_SCHEMA = "delivery_id string, action string, sender_login string"


def delivery_summary(rec: dict) -> dict | None:
    """Record function: a ``star`` delivery's action and sender, or nothing."""
    import json

    if rec.get("event_name") != "star":
        return None
    try:
        body = json.loads(rec.get("payload") or "")
    except ValueError:
        return None
    if not isinstance(body, dict):
        return None
    sender = body.get("sender") if isinstance(body.get("sender"), dict) else {}
    return {"delivery_id": rec["delivery_id"], "action": body.get("action"), "sender_login": sender.get("login")}




# Reference SQL: the daily star table over the ledger rows of the valid deliveries.
STREAM_STAR_ANALYTICS_SQL = "WITH " + WEBHOOK_LEDGER_CTE + """, days AS (
    SELECT date_trunc('day', starred_at) AS date, SUM(stars_added) AS daily_stars
    FROM webhook_ledger GROUP BY 1
), acc AS (
    SELECT date, daily_stars, SUM(daily_stars) OVER (ORDER BY date) AS cumulative_stars FROM days
), spine AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS date FROM days HAVING count(*) > 0
)
SELECT s.date, CAST(COALESCE(a.daily_stars, 0) AS BIGINT) AS daily_stars,
       CAST(COALESCE(a.cumulative_stars, 0) AS BIGINT) AS cumulative_stars
FROM spine s LEFT JOIN acc a ON s.date = a.date
"""

# Reference SQL: the valid posted records, without their batch id.
STREAM_LEDGER_BATCHES_SQL = "WITH " + BATCH_RECORDS_CTE + """
SELECT starred_at, login, avatar_url, repos_url, stars_added FROM checked WHERE reason IS NULL
"""
