"""Dashboard summary jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from asterion.config import prepare_session
from asterion.plans.ingest import VALIDATE_LEDGER_BATCHES_SQL, VALIDATE_STAR_EVENTS_SQL
from asterion.plans.projects import VALIDATE_REPO_LISTINGS_SQL
from asterion.operators.summary import daily_star_churn as _churn
from asterion.operators.summary import key_metrics as _key_metrics
from asterion.operators.summary import rejects_summary as _rejects
from asterion.sources.tables import read_table


def key_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net stars of the ledger, distinct stargazer repositories and languages used."""
    prepare_session(spark)
    return _key_metrics(
        read_table(spark, data_dir, "star_ledger"), read_table(spark, data_dir, "stargazer_projects")
    )


KEY_METRICS_SQL = """
SELECT CAST(COALESCE((SELECT sum(stars_added) FROM star_ledger), 0) AS BIGINT) AS total_stars,
       CAST((SELECT count(*) FROM (SELECT DISTINCT stargazer_login, repo_name FROM stargazer_projects)) AS BIGINT) AS total_repos,
       CAST((SELECT count(DISTINCT language) FROM stargazer_projects) AS BIGINT) AS languages_used
"""


def daily_star_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stars given, withdrawn and net per day of the stored ledger."""
    prepare_session(spark)
    return _churn(read_table(spark, data_dir, "star_ledger"))


DAILY_STAR_CHURN_SQL = """
SELECT date_trunc('day', starred_at) AS day,
       CAST(count(*) FILTER (WHERE stars_added > 0) AS BIGINT) AS stars,
       CAST(count(*) FILTER (WHERE stars_added < 0) AS BIGINT) AS unstars,
       CAST(sum(stars_added) AS BIGINT) AS net_stars
FROM star_ledger GROUP BY 1
"""


def ingest_rejects_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much raw input each ingest path quarantines, and why."""
    from asterion.sources import ledger_batches as LB
    from asterion.sources import repo_listings as RL
    from asterion.sources import webhooks as WH

    return _rejects({
        "star_webhooks": WH.validate_star_events(read_table(spark, data_dir, "star_webhooks")),
        "ledger_batches": LB.validate_ledger_batches(read_table(spark, data_dir, "ledger_batches")),
        "repo_listings": RL.validate_repo_listings(read_table(spark, data_dir, "repo_listings")),
    })


INGEST_REJECTS_SUMMARY_SQL = (
    "WITH w AS (" + VALIDATE_STAR_EVENTS_SQL + "), b AS (" + VALIDATE_LEDGER_BATCHES_SQL
    + "), l AS (" + VALIDATE_REPO_LISTINGS_SQL + """)
SELECT 'star_webhooks' AS source, reason, CAST(count(*) AS BIGINT) AS rows FROM w GROUP BY reason
UNION ALL
SELECT 'ledger_batches', reason, CAST(count(*) AS BIGINT) FROM b GROUP BY reason
UNION ALL
SELECT 'repo_listings', reason, CAST(count(*) AS BIGINT) FROM l GROUP BY reason
""")
