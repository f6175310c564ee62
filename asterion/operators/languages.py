"""Language statistics of the stargazers' own projects.

The per-language state is mergeable: counts and size sums add, and distinct
developers are kept as a theta sketch (exact up to 2^16 distinct logins per
language, about 1% error beyond), so states built per micro-batch or per data
slice merge into the same statistics as one pass over everything.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from asterion.functions.time import period_start
from asterion.schemas import LANGUAGE_STATS_COLUMNS

# Sketch size: 2^16 nominal entries.
SKETCH_LG_NOM_ENTRIES = 16

# Friendly ranking names and the statistic each one sorts by.
RANK_BY = {
    "projects": "total_projects",
    "total_size": "total_repo_size_kb",
    "average_size": "avg_repo_size_kb",
    "developers": "unique_developers",
}
SORT_ORDERS = ("ascending", "descending")


def language_state(deduped: DataFrame) -> DataFrame:
    """Partial state per language: ``language, total_projects, total_repo_size_kb, developer_state``."""
    return deduped.groupBy("language").agg(
        F.count(F.lit(1)).cast("long").alias("total_projects"),
        F.sum("repo_size_kb").cast("long").alias("total_repo_size_kb"),
        F.theta_sketch_agg("stargazer_login", SKETCH_LG_NOM_ENTRIES).alias("developer_state"),
    )


def combine_language_state(state: DataFrame) -> DataFrame:
    """Merge partial states into one state row per language (still mergeable)."""
    return state.groupBy("language").agg(
        F.sum("total_projects").cast("long").alias("total_projects"),
        F.sum("total_repo_size_kb").cast("long").alias("total_repo_size_kb"),
        F.theta_union_agg("developer_state", SKETCH_LG_NOM_ENTRIES).alias("developer_state"),
    )


def merge_language_state(state: DataFrame) -> DataFrame:
    """Finish any number of partial states into final statistics per language."""
    merged = state.groupBy("language").agg(
        F.sum("total_projects").cast("long").alias("total_projects"),
        F.sum("total_repo_size_kb").cast("long").alias("total_repo_size_kb"),
        F.theta_union_agg("developer_state", SKETCH_LG_NOM_ENTRIES).alias("_dev"),
    )
    return merged.select(
        "language", "total_projects", "total_repo_size_kb",
        (F.col("total_repo_size_kb") / F.col("total_projects")).cast("double").alias("avg_repo_size_kb"),
        F.theta_sketch_estimate("_dev").cast("long").alias("unique_developers"),
    ).select(*LANGUAGE_STATS_COLUMNS)


def unique_developers(deduped: DataFrame, exact: bool = False) -> DataFrame:
    """Distinct stargazers per language: exact, or estimated from a theta sketch."""
    if exact:
        agg = F.count_distinct("stargazer_login")
    else:
        agg = F.theta_sketch_estimate(F.theta_sketch_agg("stargazer_login", SKETCH_LG_NOM_ENTRIES))
    return deduped.groupBy("language").agg(agg.cast("long").alias("unique_developers"))


def monthly_developers(deduped: DataFrame) -> DataFrame:
    """Mergeable state of the developers that each language has in a month: ``language, month, developer_state``."""
    month = period_start(F.col("starred_at"), "month")
    return deduped.groupBy("language", month.alias("month")).agg(
        F.theta_sketch_agg("stargazer_login", SKETCH_LG_NOM_ENTRIES).alias("developer_state")
    )


def developer_turnover(pairs: DataFrame, *keys: str) -> DataFrame:
    """The ``keys`` of ``pairs`` with the developers there ``now``, and of them and those
    ``before`` the new, returning and lost ones. A null state stands for no developers."""
    before, now = F.col("before"), F.col("now")

    def count(state: Column) -> Column:
        return F.coalesce(F.theta_sketch_estimate(state), F.lit(0)).cast("long")

    def without(state: Column, other: Column) -> Column:
        return F.when(other.isNull(), state).otherwise(F.theta_difference(state, other))

    return pairs.select(
        *keys,
        count(now).alias("developers"),
        count(without(now, before)).alias("new_developers"),
        count(F.theta_intersection(now, before)).alias("returning_developers"),
        count(without(before, now)).alias("lost_developers"),
    )


def turnover_by_month(monthly: DataFrame) -> DataFrame:
    """Turnover of each language from every month to the next, up to the last month that has any row."""
    last = monthly.agg(F.max("month")).first()[0]
    none = F.lit(None).cast("binary")
    sides = F.array(
        F.struct(F.col("month"), F.col("developer_state").alias("now"), none.alias("before")),
        F.struct((F.col("month") + F.expr("INTERVAL 1 MONTH")).alias("month"), none.alias("now"), F.col("developer_state").alias("before")),
    )
    states = monthly.select("language", F.inline(sides)).where(F.col("month") <= F.lit(last))
    union = [F.theta_union_agg(side, SKETCH_LG_NOM_ENTRIES).alias(side) for side in ("now", "before")]
    return developer_turnover(states.groupBy("language", "month").agg(*union), "language", "month")


def turnover_between(monthly: DataFrame, before: tuple[datetime, datetime], now: tuple[datetime, datetime]) -> DataFrame:
    """Turnover of each language between two periods, each given by its first and last month."""

    def union(period: tuple[datetime, datetime]) -> Column:
        return F.theta_union_agg(F.when(F.col("month").between(*period), F.col("developer_state")), SKETCH_LG_NOM_ENTRIES)

    within = F.col("month").between(*before) | F.col("month").between(*now)
    pairs = monthly.where(within).groupBy("language").agg(union(before).alias("before"), union(now).alias("now"))
    return developer_turnover(pairs, "language")


def validate_ranking(rank_by: str, sort_order: str) -> str:
    """Check ``sort_order`` first, then ``rank_by``; return the statistic to sort by."""
    if sort_order not in SORT_ORDERS:
        raise ValueError(f"{sort_order!r} is no sort_order; choose from {sorted(SORT_ORDERS)}")
    if rank_by not in RANK_BY:
        raise ValueError(f"{rank_by!r} is no rank_by; choose from {sorted(RANK_BY)}")
    return RANK_BY[rank_by]


def ranked_languages(state: DataFrame, rank_by: str = "projects", sort_order: str = "descending") -> DataFrame:
    """All languages ranked by one statistic (ties by language), with ``position`` from 1."""
    metric = validate_ranking(rank_by, sort_order)
    stats = merge_language_state(state)
    key = F.col(metric).desc() if sort_order == "descending" else F.col(metric).asc()
    # One row per language: few enough to number in one task.
    ranked = stats.withColumn("position", F.row_number().over(Window.orderBy(key, F.col("language").asc())).cast("long"))
    return ranked.select("position", *LANGUAGE_STATS_COLUMNS)


def language_share(deduped: DataFrame) -> DataFrame:
    """Each language's percentage of all deduplicated project rows.

    The grand total is a sum over the per-language counts, one row per language,
    so the window that spans them all stays small.
    """
    from pyspark.sql import Window

    per_language = deduped.groupBy("language").agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy())
    return per_language.select(
        "language", (F.lit(100.0) * F.col("_n") / total).cast("double").alias("percentage")
    )


def language_trends(deduped: DataFrame, interval: str = "month") -> DataFrame:
    """Per period of the star time, each language's project rows and share in percent.

    Columns: ``period, language, projects, percentage``. The share is taken
    within the period; a period's languages are few, so the per-period total is
    a window over at most the number of languages.
    """
    from pyspark.sql import Window

    from asterion.functions.time import period_start

    counts = deduped.groupBy(
        period_start(F.col("starred_at"), interval).alias("period"), "language"
    ).agg(F.count(F.lit(1)).cast("long").alias("projects"))
    total = F.sum("projects").over(Window.partitionBy("period"))
    return counts.withColumn("percentage", (F.lit(100.0) * F.col("projects") / total).cast("double"))
