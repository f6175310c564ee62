"""Developer profiles: per stargazer, project count, watchers, top languages and
most-starred own repository.

``developer_profiles`` is two aggregations over one scan, with no join: first per
(stargazer, language), then per stargazer. The first stage is a mergeable state
(counts and sums add, the best repository is a ``min`` over a struct), which is
what the streaming maintenance stores per micro-batch.

``total_stars`` is the number of deduplicated project rows of the developer (a
row count, as the stored profiles have always defined it), not a star sum; the
watcher sum is the closer measure of popularity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asterion.operators.joins import keyed_join
from asterion.operators.ordering import add_position, top_k
from asterion.schemas import DEDUPED_COLUMNS, PROFILE_COLUMNS

# Friendly ranking names for the stargazer ranking and the profile column each sorts by.
RANK_BY = {
    "total_stars": "total_stars",
    "total_watchers": "total_watchers",
    "top_repo": "most_popular_repo_stars",
}
TOP_LANGUAGES = 3


def _best_repo() -> Column:
    # Smallest (-stars, name, description, language): most stars, then least by name.
    return F.struct(
        (-F.col("repo_stars")).alias("neg_stars"),
        F.col("repo_name").alias("name"),
        F.col("repo_description").alias("description"),
        F.col("language").alias("language"),
    )


def developer_totals(deduped: DataFrame) -> DataFrame:
    """``stargazer_login, total_stars`` (row count) ``, total_watchers``."""
    return deduped.groupBy("stargazer_login").agg(
        F.count(F.lit(1)).cast("long").alias("total_stars"),
        F.sum("repo_watchers").cast("long").alias("total_watchers"),
    )


def developer_language_counts(deduped: DataFrame) -> DataFrame:
    """``stargazer_login, language, lang_count``."""
    return deduped.groupBy("stargazer_login", "language").agg(
        F.count(F.lit(1)).cast("long").alias("lang_count")
    )


def developer_max_stars(deduped: DataFrame) -> DataFrame:
    """``stargazer_login, max_stars``: the highest repo star count per stargazer."""
    return deduped.groupBy("stargazer_login").agg(F.max("repo_stars").cast("long").alias("max_stars"))


def max_star_repos(deduped: DataFrame) -> DataFrame:
    """Every deduplicated row tied for its stargazer's highest star count (semi join)."""
    best = developer_max_stars(deduped).withColumnRenamed("stargazer_login", "_login")
    joined = keyed_join(
        deduped, best, "stargazer_login", "_login", "inner",
        extra_on=[("repo_stars", "max_stars")],
    )
    return joined.select(*DEDUPED_COLUMNS)


def most_popular_repo(deduped: DataFrame) -> DataFrame:
    """Per stargazer, the least (name, description, language) among its most-starred rows."""
    best = deduped.groupBy("stargazer_login").agg(F.min(_best_repo()).alias("_b"))
    return best.select(
        "stargazer_login",
        F.col("_b.name").alias("most_popular_repo"),
        (-F.col("_b.neg_stars")).cast("long").alias("most_popular_repo_stars"),
        F.col("_b.description").alias("most_popular_repo_description"),
        F.col("_b.language").alias("most_popular_repo_language"),
    )


def _ordered_languages(pairs: Column, k: int) -> Column:
    # pairs: array<struct<neg_count, language>>; most frequent first, ties by language.
    return F.transform(F.slice(F.array_sort(pairs), 1, k), lambda p: p["language"])


def top_languages(deduped: DataFrame, k: int = TOP_LANGUAGES) -> DataFrame:
    """Per stargazer, up to ``k`` languages, most rows first, ties by language."""
    if k < 1:
        raise ValueError("k must be at least 1")
    counts = developer_language_counts(deduped)
    return counts.groupBy("stargazer_login").agg(
        _ordered_languages(
            F.collect_list(F.struct((-F.col("lang_count")).alias("neg_count"), "language")), k
        ).alias("top_languages")
    )


def profile_state(deduped: DataFrame) -> DataFrame:
    """Mergeable first stage: one row per (stargazer, language).

    Columns: ``stargazer_login, language, lang_count, watchers, best`` where
    ``best`` is the struct ordering of the most popular repository.
    """
    return deduped.groupBy("stargazer_login", "language").agg(
        F.count(F.lit(1)).cast("long").alias("lang_count"),
        F.sum("repo_watchers").cast("long").alias("watchers"),
        F.min(_best_repo()).alias("best"),
    )


def merge_profile_state(state: DataFrame) -> DataFrame:
    """Combine states from several batches into one row per (stargazer, language)."""
    return state.groupBy("stargazer_login", "language").agg(
        F.sum("lang_count").cast("long").alias("lang_count"),
        F.sum("watchers").cast("long").alias("watchers"),
        F.min("best").alias("best"),
    )


def finish_profiles(state: DataFrame, k: int = TOP_LANGUAGES) -> DataFrame:
    """Second stage: one profile per developer from (merged) per-language states.

    A developer has at most one row per language here, so the language list
    collected per developer is bounded by the number of languages.
    """
    per_dev = state.groupBy("stargazer_login").agg(
        F.sum("lang_count").cast("long").alias("total_stars"),
        F.sum("watchers").cast("long").alias("total_watchers"),
        F.min("best").alias("_b"),
        _ordered_languages(
            F.collect_list(F.struct((-F.col("lang_count")).alias("neg_count"), "language")), k
        ).alias("top_languages"),
    )
    return per_dev.select(
        F.col("stargazer_login").alias("developer_login"),
        "total_stars",
        "total_watchers",
        "top_languages",
        F.col("_b.name").alias("most_popular_repo"),
        (-F.col("_b.neg_stars")).cast("long").alias("most_popular_repo_stars"),
        F.col("_b.description").alias("most_popular_repo_description"),
        F.col("_b.language").alias("most_popular_repo_language"),
    )


def developer_profiles(deduped: DataFrame) -> DataFrame:
    """One profile per developer (eight columns, unordered)."""
    return finish_profiles(profile_state(deduped))


PROFILE_ORDER = ["total_stars", "total_watchers", "most_popular_repo_stars", "developer_login"]


def sort_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles numbered in stored order: ascending by project count, watchers,
    top repo stars, then login."""
    return add_position(profiles, [F.col(c).asc() for c in PROFILE_ORDER])


def validate_stargazer_ranking(rank_by: str, limit: int) -> str:
    """Check the ranking parameters; return the profile column to sort by."""
    if rank_by not in RANK_BY:
        raise ValueError(f"{rank_by!r} is no rank_by; choose from {sorted(RANK_BY)}")
    if not isinstance(limit, int) or isinstance(limit, bool) or limit < 0:
        raise ValueError("limit must be a non-negative integer")
    return RANK_BY[rank_by]


def ranked_stargazers(
    profiles: DataFrame, rank_by: str = "total_stars", sort_desc: bool = True, limit: int = 10
) -> DataFrame:
    """The top (or bottom) ``limit`` profiles by one column, ties by login, numbered from 1."""
    metric = validate_stargazer_ranking(rank_by, limit)
    key = F.col(metric).desc() if sort_desc else F.col(metric).asc()
    return top_k(profiles, [key, F.col("developer_login").asc()], limit).select(
        "position", *PROFILE_COLUMNS
    )
