"""Validation and paging rules of the raw feeds. Payloads below are made up for the test."""

import datetime as dt
import json

from asterion.sources import ledger_batches as LB
from asterion.sources import stargazer_pages as SP
from asterion.sources import webhooks as WH

WEBHOOK_SCHEMA = (
    "delivery_id string, hook_id long, target_id long, event_name string, "
    "received_at timestamp, payload string"
)
T0 = dt.datetime(2024, 3, 1, 12, 0, 0, 500000)
SENDER = {"login": "ann", "avatar_url": "https://img.example/ann", "repos_url": "https://api.example/users/ann/repos"}
REPO = {"full_name": "org/tracked"}


def hook(i, payload, event="star"):
    body = payload if isinstance(payload, str) else json.dumps(payload)
    return (f"d{i}", 1, 7, event, T0, body)


def test_webhook_reasons(spark):
    rows = [
        hook(1, {"action": "created", "starred_at": "2024-03-01T11:00:00Z", "repository": REPO, "sender": SENDER}),
        hook(2, '{"action":"created","repository":{"full_name":"org/t"'),                       # truncated
        hook(3, {"starred_at": "2024-03-01T11:00:00Z", "repository": REPO, "sender": SENDER}),
        hook(4, {"action": "created", "starred_at": "2024-03-01T11:00:00Z", "sender": SENDER}),
        hook(5, {"action": "created", "starred_at": "2024-03-01T11:00:00Z", "repository": REPO}),
        hook(6, {"action": "created", "starred_at": "2024-03-01 11:00:00", "repository": REPO, "sender": SENDER}),
        hook(7, {"action": "created", "starred_at": "2023-02-30T11:00:00Z", "repository": REPO, "sender": SENDER}),
        hook(8, {"action": "created", "starred_at": None, "repository": REPO, "sender": SENDER}),
        hook(9, {"action": "edited", "starred_at": "2024-03-01T11:00:00Z", "repository": REPO, "sender": SENDER}),
        hook(10, {"action": "started", "repository": REPO, "sender": SENDER}, event="watch"),
        hook(11, "[1, 2]"),
        hook(12, {"action": "created", "starred_at": "2024-03-01T11:00:00Z", "repository": REPO,
                  "sender": {"login": "ann", "avatar_url": None, "repos_url": "x"}}),
    ]
    df = spark.createDataFrame(rows, WEBHOOK_SCHEMA)
    reasons = {r.delivery_id: r.reason for r in WH.validate_star_events(df).collect()}
    assert reasons == {
        "d2": "bad_json", "d3": "no_action", "d4": "no_repository", "d5": "no_sender",
        "d6": "bad_starred_at", "d7": "bad_starred_at", "d8": "bad_starred_at",
        "d11": "bad_json", "d12": "no_sender",
    }
    ledger = {(r.login, r.stars_added, r.starred_at) for r in WH.webhook_ledger_rows(df).collect()}
    # An action other than created is an unstar at the arrival time, whole seconds.
    assert ledger == {("ann", 1, dt.datetime(2024, 3, 1, 11, 0)), ("ann", -1, dt.datetime(2024, 3, 1, 12, 0))}
    accepted = WH.star_events(df).count()
    assert accepted + len(reasons) == 11  # every star delivery is accounted for once


def test_missing_organization_is_accepted(spark):
    payload = {"action": "created", "starred_at": "2024-03-01T11:00:00Z", "repository": REPO, "sender": SENDER}
    df = spark.createDataFrame([hook(1, payload)], WEBHOOK_SCHEMA)
    assert WH.star_events(df).count() == 1


def record(login="ann", starred_at="2024-03-01T11:00:00Z", stars=1, **extra):
    r = {"starred_at": starred_at, "login": login, "avatar_url": "a", "repos_url": "r", "stars_added": stars}
    r.update(extra)
    return r


def test_batch_reasons(spark):
    body = json.dumps([
        record(), record(stars=-1), record(login=None), record(starred_at="2024-03-01"),
        record(stars="1"), record(stars=2), 7, None,
        {"starred_at": "2024-03-01T11:00:00Z", "login": "x", "repos_url": "r", "stars_added": 1},
        {"starred_at": "2024-03-01T11:00:00Z", "login": "x", "avatar_url": "a", "stars_added": 1},
    ])
    df = spark.createDataFrame(
        [(1, T0, body), (2, T0, body[:40])], "batch_id long, posted_at timestamp, body string"
    )
    rejects = sorted((r.batch_id, r.element, r.reason) for r in LB.validate_ledger_batches(df).collect()
                     if r.element is not None)
    assert rejects == [
        (1, 3, "no_login"), (1, 4, "bad_starred_at"), (1, 5, "bad_stars_added"), (1, 6, "bad_stars_added"),
        (1, 7, "not_object"), (1, 8, "not_object"), (1, 9, "no_avatar_url"), (1, 10, "no_repos_url"),
    ]
    bad = [(r.batch_id, r.reason) for r in LB.validate_ledger_batches(df).collect() if r.element is None]
    assert bad == [(2, "bad_json")]
    valid = sorted(r.stars_added for r in LB.ingest_ledger_batches(df).collect())
    assert valid == [-1, 1]


PAGE_SCHEMA = (
    "fetch_id long, run_id long, repo_full_name string, page int, status int, "
    "fetched_at timestamp, body string"
)


def page_body(times):
    return json.dumps([{"starred_at": t, "user": {"login": f"u{i}", "avatar_url": "a", "repos_url": "r"}}
                       for i, t in enumerate(times)])


def pages_df(spark, pages):
    rows = [(i, run, "o/r", page, status, dt.datetime(2024, 5, 1, 0, 0, i), body)
            for i, (run, page, status, body) in enumerate(pages)]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_stop_rules(spark):
    early = page_body(["2024-01-01T00:00:00Z", "2024-01-02T00:00:00Z"])
    late = page_body(["2024-06-01T00:00:00Z"])
    df = pages_df(spark, [
        (1, 1, 200, early), (1, 2, 200, "[]"), (1, 3, 200, early),          # empty page 2
        (2, 1, 200, early), (2, 2, 200, late), (2, 3, 200, early),          # page 2 past cutoff
        (3, 1, 200, early), (3, 2, 403, '{"message":"quota"}'), (3, 3, 200, early),  # failed page 2
        (4, 1, 200, early), (4, 3, 200, early),                              # page 2 missing
        (5, 2, 200, early),                                                  # page 1 missing
    ])
    got = SP.read_stargazer_pages(df, dt.datetime(2024, 3, 1))
    per_run = {}
    for r in got.collect():
        per_run.setdefault(r.run_id, set()).add(r.page)
    assert per_run == {1: {1}, 2: {1}, 3: {1}, 4: {1}}
    stops = {r.run_id: (r.stop_page, r.stop_failed)
             for r in SP.stop_pages(SP.classify_pages(SP.earliest_fetches(df), None)).collect()}
    assert stops[3] == (2, True) and stops[1] == (2, False) and stops[5] == (1, False)


def test_cutoff_drops_rows_at_and_after(spark):
    body = page_body(["2024-02-29T23:59:59Z", "2024-03-01T00:00:00Z"])
    df = pages_df(spark, [(1, 1, 200, body), (1, 2, 200, "[]")])
    got = [r.starred_at for r in SP.read_stargazer_pages(df, "2024-03-01 00:00:00").collect()]
    assert got == [dt.datetime(2024, 2, 29, 23, 59, 59)]
    assert SP.read_stargazer_pages(df).count() == 2


def test_validate_records_names_the_first_missing_field(spark):
    from asterion.sources.validate import validate_records

    df = spark.createDataFrame(
        [("a", "x", 1), (None, "x", 2), ("b", None, 3), (None, None, 4)], "login string, url string, n long"
    )
    valid, rejected = validate_records(df, ["login", "url"])
    assert [r.n for r in valid.collect()] == [1]
    assert sorted((r.n, r.reason) for r in rejected.collect()) == [
        (2, "missing_login"), (3, "missing_url"), (4, "missing_login")]


def test_read_repo_listings_splits_rows_and_rejects(spark):
    from asterion.sources.repo_listings import read_repo_listings

    good = json.dumps([{"name": "n", "full_name": "u/n", "html_url": "h", "stargazers_count": 1,
                        "watchers_count": 1, "size": 3, "created_at": "2020-01-01T00:00:00Z",
                        "updated_at": "2020-01-02T00:00:00Z", "language": None}])
    df = spark.createDataFrame(
        [(1, "u", 1, 200, T0, good), (2, "v", 1, 404, T0, '{"message":"Not Found"}'), (3, "w", 1, 200, T0, "<html>")],
        "fetch_id long, url string, page int, status int, fetched_at timestamp, body string",
    )
    repos, rejects = read_repo_listings(df)
    assert [(r.url, r.language) for r in repos.collect()] == [("u", "Multiple Languages")]
    assert sorted((r.fetch_id, r.reason) for r in rejects.collect()) == [(2, "http_error"), (3, "bad_json")]
