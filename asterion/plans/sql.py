"""Shared building blocks of the DuckDB reference SQL used to test the jobs.

The reference SQL restates each job in the plainest relational form (joins,
subqueries, exact distinct counts) so that it checks the Spark plans
independently. Fragments here are common table expressions other SQL reuses.
"""

# Deduplicated projects: per (repo_name, stargazer_login, starred_at) the copy
# greatest by (stars, watchers, size, language, description with null as '').
DEDUPED_CTE = """
dd AS (
    SELECT stargazer_login, repo_name, starred_at, repo_description, repo_size_kb,
           language, repo_stars, repo_watchers
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY repo_name, stargazer_login, starred_at
            ORDER BY repo_stars DESC, repo_watchers DESC, repo_size_kb DESC,
                     language DESC, repo_description DESC) AS rn
        FROM (SELECT stargazer_login, repo_name, starred_at,
                     COALESCE(repo_description, '') AS repo_description,
                     repo_size_kb, language, repo_stars, repo_watchers
              FROM {source})
    ) WHERE rn = 1
)"""

# Latest copy per (stargazer_login, repo_name).
LATEST_CTE = """
dd AS (
    SELECT stargazer_login, repo_name, starred_at, repo_description, repo_size_kb,
           language, repo_stars, repo_watchers
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY stargazer_login, repo_name
            ORDER BY starred_at DESC, repo_stars DESC, repo_watchers DESC, repo_size_kb DESC,
                     language DESC, repo_description DESC) AS rn
        FROM (SELECT stargazer_login, repo_name, starred_at,
                     COALESCE(repo_description, '') AS repo_description,
                     repo_size_kb, language, repo_stars, repo_watchers
              FROM {source})
    ) WHERE rn = 1
)"""

# Developer profiles over `dd`, in the join-and-subquery shape of the stored view.
PROFILES_CTE = """
totals AS (
    SELECT stargazer_login, count(*) AS total_stars, sum(repo_watchers) AS total_watchers
    FROM dd GROUP BY stargazer_login
), lang_counts AS (
    SELECT stargazer_login, language, count(*) AS lang_count FROM dd GROUP BY 1, 2
), langs AS (
    SELECT stargazer_login,
           list(language ORDER BY lang_count DESC, language ASC)[1:3] AS top_languages
    FROM lang_counts GROUP BY stargazer_login
), max_stars AS (
    SELECT stargazer_login, max(repo_stars) AS max_stars FROM dd GROUP BY stargazer_login
), popular AS (
    SELECT stargazer_login, repo_name, repo_stars, repo_description, language FROM (
        SELECT dd.*, row_number() OVER (
            PARTITION BY dd.stargazer_login
            ORDER BY repo_name, repo_description, language) AS rn
        FROM dd JOIN max_stars m
          ON dd.stargazer_login = m.stargazer_login AND dd.repo_stars = m.max_stars
    ) WHERE rn = 1
), profiles AS (
    SELECT t.stargazer_login AS developer_login,
           CAST(t.total_stars AS BIGINT) AS total_stars,
           CAST(t.total_watchers AS BIGINT) AS total_watchers,
           l.top_languages,
           p.repo_name AS most_popular_repo,
           CAST(p.repo_stars AS BIGINT) AS most_popular_repo_stars,
           p.repo_description AS most_popular_repo_description,
           p.language AS most_popular_repo_language
    FROM totals t
    LEFT JOIN langs l ON t.stargazer_login = l.stargazer_login
    LEFT JOIN popular p ON t.stargazer_login = p.stargazer_login
)"""

# Language statistics over `dd` with exact distinct developers.
LANGUAGE_STATS_CTE = """
stats AS (
    SELECT language,
           CAST(count(*) AS BIGINT) AS total_projects,
           CAST(sum(repo_size_kb) AS BIGINT) AS total_repo_size_kb,
           CAST(sum(repo_size_kb) AS DOUBLE) / count(*) AS avg_repo_size_kb,
           CAST(count(DISTINCT stargazer_login) AS BIGINT) AS unique_developers
    FROM dd GROUP BY language
)"""


def deduped_from(source: str) -> str:
    return DEDUPED_CTE.format(source=source)


def latest_from(source: str) -> str:
    return LATEST_CTE.format(source=source)
