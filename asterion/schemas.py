"""Explicit schemas for every record the library reads or writes.

Nothing is inferred: JSON payloads are parsed against these types, and derived
tables are declared here so batch and streaming paths agree on column order.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
B = T.BooleanType()
TS = T.TimestampType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Account object of a webhook sender, repository owner or stargazer (18 fields).
ACCOUNT = _struct(
    [("login", S), ("id", L), ("node_id", S), ("avatar_url", S), ("gravatar_id", S)]
    + [(f, S) for f in (
        "url html_url followers_url following_url gists_url starred_url "
        "subscriptions_url organizations_url repos_url events_url "
        "received_events_url type"
    ).split()]
    + [("site_admin", B)]
)

# Repository license (5 fields).
LICENSE = _struct([(f, S) for f in "key name spdx_id url node_id".split()])

# Organization that owns a repository; absent for user-owned repositories (12 fields).
ORGANIZATION = _struct(
    [("login", S), ("id", L)]
    + [(f, S) for f in (
        "node_id url repos_url events_url hooks_url issues_url members_url "
        "public_members_url avatar_url description"
    ).split()]
)

# Starred repository as a webhook carries it: 79 fields, in payload order.
_REPOSITORY_FIELDS = """
id long, node_id string, name string, full_name string, private boolean, owner account,
html_url string, description string, fork boolean, url string, forks_url string,
keys_url string, collaborators_url string, teams_url string, hooks_url string,
issue_events_url string, events_url string, assignees_url string, branches_url string,
tags_url string, blobs_url string, git_tags_url string, git_refs_url string,
trees_url string, statuses_url string, languages_url string, stargazers_url string,
contributors_url string, subscribers_url string, subscription_url string,
commits_url string, git_commits_url string, comments_url string,
issue_comment_url string, contents_url string, compare_url string, merges_url string,
archive_url string, downloads_url string, issues_url string, pulls_url string,
milestones_url string, notifications_url string, labels_url string,
releases_url string, deployments_url string, created_at string, updated_at string,
pushed_at string, git_url string, ssh_url string, clone_url string, svn_url string,
homepage string, size long, stargazers_count long, watchers_count long,
language string, has_issues boolean, has_projects boolean, has_downloads boolean,
has_wiki boolean, has_pages boolean, has_discussions boolean, forks_count long,
mirror_url string, archived boolean, disabled boolean, open_issues_count long,
license license, allow_forking boolean, is_template boolean,
web_commit_signoff_required boolean, topics array, visibility string, forks long,
open_issues long, watchers long, default_branch string
"""
_TYPES = {
    "long": L, "string": S, "boolean": B,
    "account": ACCOUNT, "license": LICENSE, "array": T.ArrayType(S),
}
REPOSITORY = _struct([
    (name, _TYPES[kind])
    for name, kind in (f.split() for f in _REPOSITORY_FIELDS.replace("\n", " ").split(",") if f.strip())
])

# Body of a `star` webhook delivery.
STAR_EVENT = _struct(
    [("action", S), ("starred_at", S), ("repository", REPOSITORY),
     ("organization", ORGANIZATION), ("sender", ACCOUNT)]
)

# The signed star ledger: +1 per star, -1 per unstar.
LEDGER = T.StructType([
    T.StructField("starred_at", TS, True),
    T.StructField("login", S, True),
    T.StructField("avatar_url", S, True),
    T.StructField("repos_url", S, True),
    T.StructField("stars_added", L, True),
])
LEDGER_COLUMNS = [f.name for f in LEDGER.fields]

# A ledger record as posted in a JSON array; the time is still text.
LEDGER_RECORD_JSON = _struct(
    [("starred_at", S), ("login", S), ("avatar_url", S), ("repos_url", S), ("stars_added", L)]
)

# One stargazer of a backfill page.
STARGAZER_JSON = _struct([("starred_at", S), ("user", ACCOUNT)])

# One repository of a user's listing page.
LISTING_REPO_JSON = _struct(
    [("id", L), ("node_id", S), ("name", S), ("full_name", S), ("private", B),
     ("html_url", S), ("description", S), ("fork", B), ("url", S),
     ("created_at", S), ("updated_at", S), ("pushed_at", S), ("homepage", S),
     ("size", L), ("stargazers_count", L), ("watchers_count", L), ("language", S),
     ("forks_count", L), ("archived", B), ("open_issues_count", L),
     ("topics", T.ArrayType(S)), ("visibility", S), ("default_branch", S)]
)

# One project row: a ledger row joined with one repository its stargazer owns.
PROJECT = T.StructType([
    T.StructField("starred_at", TS, True),
    T.StructField("stargazer_login", S, True),
    T.StructField("repo_name", S, True),
    T.StructField("repo_full_name", S, True),
    T.StructField("repo_description", S, True),
    T.StructField("repo_url", S, True),
    T.StructField("repo_stars", L, True),
    T.StructField("repo_watchers", L, True),
    T.StructField("language", S, True),
    T.StructField("repo_size_kb", L, True),
    T.StructField("created_at", TS, True),
    T.StructField("updated_at", TS, True),
])
PROJECT_COLUMNS = [f.name for f in PROJECT.fields]

# Deduplicated project rows, the input of the language and developer views.
DEDUPED_COLUMNS = [
    "stargazer_login", "repo_name", "starred_at", "repo_description",
    "repo_size_kb", "language", "repo_stars", "repo_watchers",
]

PROFILE_COLUMNS = [
    "developer_login", "total_stars", "total_watchers", "top_languages",
    "most_popular_repo", "most_popular_repo_stars",
    "most_popular_repo_description", "most_popular_repo_language",
]

LANGUAGE_STATS_COLUMNS = [
    "language", "total_projects", "total_repo_size_kb", "avg_repo_size_kb", "unique_developers",
]
