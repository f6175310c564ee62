"""A six-event story run through every stage, with answers worked out by hand.

All accounts, repositories and deliveries here are made up for the test.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from asterion.operators import developers as D
from asterion.operators import languages as LG
from asterion.operators import projects as P
from asterion.operators import timeseries as TS
from asterion.sources import repo_listings as RL
from asterion.sources import webhooks as WH

WEBHOOK_SCHEMA = (
    "delivery_id string, hook_id long, target_id long, event_name string, "
    "received_at timestamp, payload string"
)
LISTING_SCHEMA = "fetch_id long, url string, page int, status int, fetched_at timestamp, body string"


def account(login):
    return {"login": login, "id": 1, "avatar_url": f"https://img.example/{login}",
            "repos_url": f"https://api.example/users/{login}/repos", "type": "User"}


def delivery(n, action, login, starred_at, received_at):
    payload = {"action": action, "starred_at": starred_at,
               "repository": {"id": 7, "name": "tracked", "full_name": "org/tracked"},
               "sender": account(login)}
    return (f"d{n}", 1, 7, "star", dt.datetime.fromisoformat(received_at), json.dumps(payload))


EVENTS = [
    delivery(1, "created", "ada", "2024-01-01T10:00:00Z", "2024-01-01 10:00:01"),
    delivery(2, "created", "bo", "2024-01-01T23:59:59Z", "2024-01-02 00:00:05"),
    delivery(3, "created", "cy", "2024-01-03T00:00:00Z", "2024-01-03 00:00:02"),
    delivery(4, "deleted", "bo", None, "2024-01-07 12:00:00"),
    delivery(5, "created", "bo", "2024-01-08T09:00:00Z", "2024-01-08 09:00:03"),
    delivery(6, "created", "ada", "2024-01-01T10:00:00Z", "2024-01-09 10:00:00"),
]


def repo(owner, name, description, language, size, stars, watchers):
    return {"name": name, "full_name": f"{owner}/{name}", "description": description,
            "html_url": f"https://example.org/{owner}/{name}", "stargazers_count": stars,
            "watchers_count": watchers, "language": language, "size": size,
            "created_at": "2020-01-01T00:00:00Z", "updated_at": "2023-06-01T00:00:00Z"}


LISTINGS = [
    (1, "https://api.example/users/ada/repos", 1, 200, dt.datetime(2024, 2, 1), json.dumps([
        repo("ada", "alpha", "first", "Python", 100, 50, 5),
        repo("ada", "beta", None, "Python", 300, 50, 7),
        repo("ada", "gamma", "third", "Rust", 40, 3, 1),
        repo("ada", "delta", "fourth", None, 10, 0, 0),
        repo("ada", "omega", "fifth", "Go", 60, 9, 2),
    ])),
    (2, "https://api.example/users/bo/repos", 1, 200, dt.datetime(2024, 2, 1), json.dumps([
        repo("bo", "kappa", None, "Rust", 200, 80, 8),
        repo("bo", "alpha", "same name", "", 30, 1, 1),
    ])),
    (3, "https://api.example/users/cy/repos", 1, 200, dt.datetime(2024, 2, 1), "[]"),
]


@pytest.fixture(scope="module")
def story(spark):
    webhooks = spark.createDataFrame(EVENTS, WEBHOOK_SCHEMA)
    ledger = WH.webhook_ledger_rows(webhooks)
    listings = P.current_listings(RL.usable_pages(spark.createDataFrame(LISTINGS, LISTING_SCHEMA)))
    projects = P.enrich_stargazers(ledger, listings)
    return ledger, projects


def test_row_counts(story):
    ledger, projects = story
    assert ledger.count() == 6
    assert projects.count() == 16
    assert P.dedup_projects(projects).count() == 11
    assert P.latest_projects(projects).count() == 7


def test_unstar_is_stamped_with_arrival(story):
    ledger, _ = story
    unstar = ledger.where("stars_added = -1").collect()
    assert [(r.login, r.starred_at) for r in unstar] == [("bo", dt.datetime(2024, 1, 7, 12, 0))]


def test_daily_series_fills_before_and_after_accumulating(story):
    ledger, _ = story
    got = [(r.period.day, r.stars_in_period, r.cumulative_stars)
           for r in TS.stars_over_time(ledger).collect()]
    assert got == [(1, 3, 3), (2, 0, 3), (3, 1, 4), (4, 0, 4), (5, 0, 4), (6, 0, 4), (7, -1, 3), (8, 1, 4)]
    view = [(r.date.day, r.daily_stars, r.cumulative_stars) for r in TS.daily_stars_view(ledger).collect()]
    assert view == [(1, 3, 3), (2, 0, 0), (3, 1, 4), (4, 0, 0), (5, 0, 0), (6, 0, 0), (7, -1, 3), (8, 1, 4)]


def test_weeks_and_months(story):
    ledger, _ = story
    weeks = [(r.period, r.stars_in_period, r.cumulative_stars)
             for r in TS.stars_over_time(ledger, interval="week").collect()]
    assert weeks == [(dt.datetime(2024, 1, 1), 3, 3), (dt.datetime(2024, 1, 8), 1, 4)]
    months = [(r.period, r.stars_in_period, r.cumulative_stars)
              for r in TS.stars_over_time(ledger, interval="month").collect()]
    assert months == [(dt.datetime(2024, 1, 1), 4, 4)]


def test_languages(story):
    _, projects = story
    ranked = LG.ranked_languages(LG.language_state(P.dedup_projects(projects)))
    got = [tuple(r) for r in ranked.orderBy("position").collect()]
    assert got == [
        (1, "Multiple Languages", 4, 100, 25.0, 2),
        (2, "Rust", 4, 640, 160.0, 2),
        (3, "Python", 2, 400, 200.0, 1),
        (4, "Go", 1, 60, 60.0, 1),
    ]


def test_developer_profiles(story):
    _, projects = story
    ranked = D.ranked_stargazers(D.developer_profiles(P.dedup_projects(projects)))
    got = [tuple(r) for r in ranked.orderBy("position").collect()]
    assert got == [
        (1, "bo", 6, 27, ["Multiple Languages", "Rust"], "kappa", 80, "", "Rust"),
        (2, "ada", 5, 15, ["Python", "Go", "Multiple Languages"], "alpha", 50, "first", "Python"),
    ]


def test_parameters_are_checked(story):
    ledger, projects = story
    with pytest.raises(ValueError, match="day, week, month"):
        TS.stars_over_time(ledger, interval="year")
    with pytest.raises(ValueError, match="total_stars"):
        D.ranked_stargazers(D.developer_profiles(P.dedup_projects(projects)), rank_by="avg_stars")
    with pytest.raises(ValueError):
        D.validate_stargazer_ranking("total_stars", -1)
    with pytest.raises(ValueError, match="ascending"):
        LG.validate_ranking("nope", "sideways")


def test_zero_limit_gives_no_rows(story):
    _, projects = story
    assert D.ranked_stargazers(D.developer_profiles(P.dedup_projects(projects)), limit=0).count() == 0


def test_bounds_are_inclusive(story):
    ledger, _ = story
    from asterion.operators.ledger import filter_before_cutoff, filter_date_range

    kept = filter_date_range(ledger, "2024-01-01 23:59:59", "2024-01-07 12:00:00")
    assert kept.count() == 3
    assert filter_before_cutoff(ledger, dt.datetime(2024, 1, 1, 23, 59, 59)).count() == 2
    empty = filter_date_range(ledger, "2030-01-01 00:00:00")
    assert TS.stars_over_time(empty).count() == 0
    assert TS.daily_stars_view(empty.where(F.lit(False))).count() == 0
