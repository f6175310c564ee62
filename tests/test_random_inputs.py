"""Operators against plain-Python versions on small random inputs (made up for the test)."""

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from asterion.operators import projects as P
from asterion.operators import timeseries as TS

BASE = dt.datetime(2024, 1, 29)
LEDGER_SCHEMA = "starred_at timestamp, login string, avatar_url string, repos_url string, stars_added long"
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

ledger_rows = st.lists(
    st.tuples(st.integers(0, 60 * 24 * 40), st.sampled_from(["a", "b", "c"]), st.sampled_from([1, -1])),
    max_size=25,
)


def _week(d):
    return d - dt.timedelta(days=d.weekday())


@SETTINGS
@given(ledger_rows, st.sampled_from(["day", "week", "month"]))
def test_stars_over_time_matches_python(spark, rows_, interval):
    data = [(BASE + dt.timedelta(minutes=m), u, "x", "y", s) for m, u, s in rows_]
    df = spark.createDataFrame(data, LEDGER_SCHEMA)
    got = [(r.period, r.stars_in_period, r.cumulative_stars) for r in TS.stars_over_time(df, interval=interval).collect()]

    def bucket(t):
        day = dt.datetime(t.year, t.month, t.day)
        if interval == "day":
            return day
        if interval == "week":
            return _week(day)
        return dt.datetime(t.year, t.month, 1)

    def step(p):
        if interval == "day":
            return p + dt.timedelta(days=1)
        if interval == "week":
            return p + dt.timedelta(days=7)
        return dt.datetime(p.year + p.month // 12, p.month % 12 + 1, 1)

    sums = defaultdict(int)
    for t, _, _, _, s in data:
        sums[bucket(t)] += s
    expected, total = [], 0
    if sums:
        p, hi = min(sums), max(sums)
        while p <= hi:
            total += sums.get(p, 0)
            expected.append((p, sums.get(p, 0), total))
            p = step(p)
    assert got == expected


project_rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b"]), st.sampled_from(["r1", "r2"]), st.integers(0, 2),
        st.integers(0, 3), st.integers(0, 3), st.sampled_from(["Go", "Rust", "Go "]),
        st.sampled_from([None, "", "x", "é"]),
    ),
    max_size=20,
)
PROJECT_SCHEMA = (
    "stargazer_login string, repo_name string, starred_at timestamp, repo_stars long, "
    "repo_watchers long, language string, repo_description string, repo_size_kb long"
)


@SETTINGS
@given(project_rows)
def test_dedup_matches_python(spark, rows_):
    data = [(u, r, BASE + dt.timedelta(days=d), s, w, lang, desc, 10) for u, r, d, s, w, lang, desc in rows_]
    df = spark.createDataFrame(data, PROJECT_SCHEMA)
    got = {(r.stargazer_login, r.repo_name, r.starred_at): (r.repo_stars, r.repo_watchers, r.language, r.repo_description)
           for r in P.dedup_projects(df).collect()}
    best = {}
    for u, r, t, s, w, lang, desc, size in data:
        cand = (s, w, size, lang, desc or "")
        key = (u, r, t)
        if key not in best or cand > best[key]:
            best[key] = cand
    assert got == {k: (v[0], v[1], v[3], v[4]) for k, v in best.items()}
