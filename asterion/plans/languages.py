"""Language jobs over deduplicated projects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asterion.config import new_workspace, prepare_session
from asterion.operators import languages as LG
from asterion.operators import projects as P
from asterion.plans.projects import deduped_projects
from asterion.plans.sql import LANGUAGE_STATS_CTE, deduped_from, latest_from
from asterion.sources.tables import materialize_view, read_table

# Number of slices the merge job builds separate states for before merging them.
MERGE_SLICES = 4


def build_language_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored per-language partial state and return it."""
    state = LG.language_state(deduped_projects(spark, data_dir))
    path = new_workspace(spark, "language_state") + "/language_state"
    return materialize_view(state, path, order_by=["language"], name="language_state", global_order=True)


def merge_language_state(spark: SparkSession, data_dir: str, slices: int = MERGE_SLICES) -> DataFrame:
    """Build one state per slice of the deduplicated projects and merge them all.

    Slices are cut by a hash of the row key, so every row lands in exactly one.
    """
    deduped = deduped_projects(spark, data_dir)
    slice_of = F.pmod(F.xxhash64("stargazer_login", "repo_name", "starred_at"), F.lit(slices))
    parts = [LG.language_state(deduped.where(slice_of == i)) for i in range(slices)]
    states = parts[0]
    for part in parts[1:]:
        states = states.unionByName(part)
    return LG.merge_language_state(states)


MERGE_LANGUAGE_STATE_SQL = "WITH " + deduped_from("stargazer_projects") + "," + LANGUAGE_STATS_CTE + """
SELECT * FROM stats
"""


def language_developer_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Developers that each language gains, keeps and loses from month to month.

    Stores one mergeable state per language and month; any two periods can be compared from
    these alone (``operators.languages.turnover_between``)."""
    monthly = LG.monthly_developers(deduped_projects(spark, data_dir))
    path = new_workspace(spark, "language_developer_turnover") + "/monthly_developers"
    return LG.turnover_by_month(materialize_view(monthly, path, order_by=["month", "language"]))


LANGUAGE_DEVELOPER_TURNOVER_SQL = "WITH " + deduped_from("stargazer_projects") + """, active AS (
    SELECT DISTINCT language, date_trunc('month', starred_at) AS month, stargazer_login AS login FROM dd
), paired AS (
    SELECT COALESCE(n.language, b.language) AS language, COALESCE(n.month, b.month + INTERVAL 1 MONTH) AS month,
           n.login AS now, b.login AS before
    FROM active n FULL JOIN active b ON n.language = b.language AND n.login = b.login AND n.month = b.month + INTERVAL 1 MONTH
)
SELECT language, month, count(now) AS developers, count(*) FILTER (before IS NULL) AS new_developers,
       count(*) FILTER (now = before) AS returning_developers, count(*) FILTER (now IS NULL) AS lost_developers
FROM paired WHERE month <= (SELECT max(month) FROM active) GROUP BY language, month
"""


def ranked_languages(
    spark: SparkSession, data_dir: str, rank_by: str = "projects", sort_order: str = "descending", state: DataFrame | None = None
) -> DataFrame:
    """All languages ranked by one statistic; parameters are checked before reading.

    With a stored language ``state`` no project rows are read."""
    LG.validate_ranking(rank_by, sort_order)
    state = LG.language_state(deduped_projects(spark, data_dir)) if state is None else state
    return LG.ranked_languages(state, rank_by, sort_order)


RANKED_LANGUAGES_SQL = "WITH " + deduped_from("stargazer_projects") + "," + LANGUAGE_STATS_CTE + """
SELECT row_number() OVER (ORDER BY total_projects DESC, language ASC) AS position, *
FROM stats
"""


def ranked_languages_by_developers(spark: SparkSession, data_dir: str, state: DataFrame | None = None) -> DataFrame:
    """All languages ranked by distinct developers, fewest first."""
    return ranked_languages(spark, data_dir, "developers", "ascending", state)


RANKED_LANGUAGES_BY_DEVELOPERS_SQL = "WITH " + deduped_from("stargazer_projects") + "," + LANGUAGE_STATS_CTE + """
SELECT row_number() OVER (ORDER BY unique_developers ASC, language ASC) AS position, *
FROM stats
"""


def ranked_languages_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages ranked by project count over each stargazer's latest repository copies."""
    prepare_session(spark)
    latest = P.latest_projects(read_table(spark, data_dir, "stargazer_projects"))
    return LG.ranked_languages(LG.language_state(latest))


RANKED_LANGUAGES_LATEST_SQL = "WITH " + latest_from("stargazer_projects") + "," + LANGUAGE_STATS_CTE + """
SELECT row_number() OVER (ORDER BY total_projects DESC, language ASC) AS position, *
FROM stats
"""


def unique_developers_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct stargazers per language."""
    return LG.unique_developers(deduped_projects(spark, data_dir), exact=True)


UNIQUE_DEVELOPERS_EXACT_SQL = "WITH " + deduped_from("stargazer_projects") + """
SELECT language, CAST(count(DISTINCT stargazer_login) AS BIGINT) AS unique_developers
FROM dd GROUP BY language
"""


def unique_developers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-estimated distinct stargazers per language."""
    return LG.unique_developers(deduped_projects(spark, data_dir), exact=False)


def language_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's percentage of all deduplicated project rows."""
    return LG.language_share(deduped_projects(spark, data_dir))


LANGUAGE_SHARE_SQL = "WITH " + deduped_from("stargazer_projects") + """
SELECT language, 100.0 * count(*) / (SELECT count(*) FROM dd) AS percentage
FROM dd GROUP BY language
"""


def language_trends(spark: SparkSession, data_dir: str, interval: str = "month") -> DataFrame:
    """Monthly (or daily, weekly) language mix of the stargazers' deduplicated projects."""
    from asterion.functions.time import validate_interval

    validate_interval(interval)
    return LG.language_trends(deduped_projects(spark, data_dir), interval)


LANGUAGE_TRENDS_SQL = "WITH " + deduped_from("stargazer_projects") + """,
counts AS (
    SELECT date_trunc('month', starred_at) AS period, language, CAST(count(*) AS BIGINT) AS projects
    FROM dd GROUP BY 1, 2
)
SELECT period, language, projects,
       100.0 * projects / SUM(projects) OVER (PARTITION BY period) AS percentage
FROM counts
"""
