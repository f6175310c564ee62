"""Every ranking and bound parameter against a plain-Python ordering of the same rows."""

import datetime as dt
import itertools
from collections import defaultdict

import pytest

from asterion.operators import developers as D
from asterion.operators import languages as LG
from asterion.plans import developers, history, languages, projects


@pytest.fixture(scope="module")
def stats(spark, small_dir):
    deduped = projects.deduped_projects(spark, small_dir)
    return [r.asDict() for r in LG.merge_language_state(LG.language_state(deduped)).collect()]


@pytest.mark.parametrize("rank_by,sort_order", list(itertools.product(LG.RANK_BY, LG.SORT_ORDERS)))
def test_ranked_languages_orderings(spark, small_dir, stats, rank_by, sort_order):
    metric = LG.RANK_BY[rank_by]
    sign = -1 if sort_order == "descending" else 1
    expected = sorted(stats, key=lambda r: (sign * r[metric], r["language"].encode()))
    got = languages.ranked_languages(spark, small_dir, rank_by=rank_by, sort_order=sort_order)
    got = sorted((r.asDict() for r in got.collect()), key=lambda r: r["position"])
    assert [r["position"] for r in got] == list(range(1, len(expected) + 1))
    assert [r["language"] for r in got] == [r["language"] for r in expected]


@pytest.fixture(scope="module")
def profiles(spark, small_dir):
    deduped = projects.deduped_projects(spark, small_dir)
    return [r.asDict() for r in D.developer_profiles(deduped).collect()]


@pytest.mark.parametrize("rank_by,sort_desc,limit", [
    ("total_stars", True, 10), ("total_watchers", True, 5), ("top_repo", False, 7),
    ("total_stars", False, 1000), ("top_repo", True, 0),
])
def test_ranked_stargazers_orderings(spark, small_dir, profiles, rank_by, sort_desc, limit):
    metric = D.RANK_BY[rank_by]
    sign = -1 if sort_desc else 1
    expected = sorted(profiles, key=lambda r: (sign * r[metric], r["developer_login"].encode()))[:limit]
    got = developers.ranked_stargazers(spark, small_dir, rank_by=rank_by, sort_desc=sort_desc, limit=limit)
    got = sorted((r.asDict() for r in got.collect()), key=lambda r: r["position"])
    assert [r["developer_login"] for r in got] == [r["developer_login"] for r in expected]


@pytest.mark.parametrize("start,end,interval", [
    ("2022-03-01 00:00:00", "2022-09-30 00:00:00", "day"),
    ("2022-03-01 12:00:00", None, "week"),
    (None, "2023-01-01 00:00:00", "month"),
])
def test_stars_over_time_bounds(spark, small_dir, start, end, interval):
    ledger = spark.read.parquet(f"{small_dir}/star_ledger.parquet").collect()
    lo = dt.datetime.fromisoformat(start) if start else None
    hi = dt.datetime.fromisoformat(end) if end else None
    kept = [r for r in ledger if (lo is None or r.starred_at >= lo) and (hi is None or r.starred_at <= hi)]

    def bucket(t):
        d = dt.datetime(t.year, t.month, t.day)
        if interval == "week":
            return d - dt.timedelta(days=d.weekday())
        if interval == "month":
            return dt.datetime(t.year, t.month, 1)
        return d

    def step(p):
        if interval == "day":
            return p + dt.timedelta(days=1)
        if interval == "week":
            return p + dt.timedelta(days=7)
        return dt.datetime(p.year + p.month // 12, p.month % 12 + 1, 1)

    sums = defaultdict(int)
    for r in kept:
        sums[bucket(r.starred_at)] += r.stars_added
    expected, total, p = [], 0, min(sums)
    while p <= max(sums):
        total += sums.get(p, 0)
        expected.append((p, sums.get(p, 0), total))
        p = step(p)
    got = history.stars_over_time(spark, small_dir, start_date=start, end_date=end, interval=interval)
    assert [(r.period, r.stars_in_period, r.cumulative_stars) for r in got.collect()] == expected


def test_invalid_parameters_fail_before_reading(spark):
    missing = "/nonexistent/folder"
    with pytest.raises(ValueError):
        history.stars_over_time(spark, missing, interval="year")
    with pytest.raises(ValueError):
        languages.ranked_languages(spark, missing, sort_order="sideways")
    with pytest.raises(ValueError):
        developers.ranked_stargazers(spark, missing, rank_by="starred_repos")
    with pytest.raises(ValueError):
        developers.ranked_stargazers(spark, missing, limit=-1)
