"""Listings are fetched again only where they are missing or old, within a budget and without repeats."""

import datetime as dt
import io
import json
import urllib.error
from collections import Counter

import pytest

from asterion.plans import upkeep
from asterion.sources import fetch
from asterion.sources.repo_listings import usable_pages

NOW = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)


def test_refresh_matches_a_plain_walk(spark, small_dir):
    listings = spark.read.parquet(f"{small_dir}/repo_listings.parquet")
    stored = [r.asDict() for r in listings.collect()]
    usable = {r["fetch_id"] for r in usable_pages(listings).collect()}
    recent = {r["url"] for r in stored if r["page"] == 1 and r["fetch_id"] in usable and NOW - dt.timedelta(days=90) <= r["fetched_at"].astimezone() < NOW}
    remote = {}
    for r in sorted(stored, key=lambda r: (r["fetched_at"], r["fetch_id"])):
        if r["fetched_at"].astimezone() >= NOW:
            remote.setdefault((r["url"], r["page"]), (r["status"], r["body"]))
    urls = {r["repos_url"] for r in spark.read.parquet(f"{small_dir}/star_ledger.parquet").collect()}
    expected = []
    for url in urls - recent:
        page, more = 0, True
        while more:
            page += 1
            status, body = remote.get((url, page), (200, "[]"))
            expected.append((url, page, status, body))
            try:
                found = json.loads(body or "")
            except ValueError:
                found = None
            more = status == 200 and isinstance(found, list) and bool(found)
    assert Counter(map(tuple, upkeep.refresh_repo_listings(spark, small_dir).collect())) == Counter(expected)


def make_logged_api(log):
    """A stand-in API with two pages for every user, which notes its requests in a file."""

    def api(url, page):
        with open(log, "a") as out:
            out.write(f"{url} {page}\n")
        return 200, "[]" if page > 2 else json.dumps([{"name": f"r{page}"}])

    return api


def test_budget_holds_and_no_request_is_repeated(spark, scratch):
    urls = spark.createDataFrame([("u/a",), ("u/b",), ("u/a",), ("u/c",)], "url string")
    ask = fetch.asking(make_logged_api(f"{scratch}/log"), partitions=2)
    asked = lambda: open(f"{scratch}/log").read().split("\n")[:-1]
    fetch.fetch_all_pages(urls, ask, f"{scratch}/responses", budget=4)
    assert len(asked()) == 4
    got = fetch.fetch_all_pages(urls, ask, f"{scratch}/responses")
    assert sorted(asked()) == [f"u/{u} {page}" for u in "abc" for page in (1, 2, 3)]
    assert got.count() == 9
    fetch.fetch_all_pages(urls, ask, f"{scratch}/responses")
    assert len(asked()) == 9
    assert fetch.fetch_all_pages(urls.where("false"), ask, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("status, headers, wait", [
    (200, {}, None), (404, {}, None), (403, {}, None), (429, {}, 60), (403, {"Retry-After": "7"}, 7),
    (403, {"X-RateLimit-Remaining": "0", "X-RateLimit-Reset": "1030"}, 30), (403, {"X-RateLimit-Remaining": "12"}, None),
])
def test_wait_for_the_quota(status, headers, wait):
    assert fetch.quota_wait(status, headers, 1000.0) == wait


def test_refused_request_is_asked_again(monkeypatch):
    answers = [urllib.error.HTTPError("u", 429, "slow down", {"Retry-After": "3"}, io.BytesIO(b"")), urllib.error.HTTPError("u", 404, "", {}, io.BytesIO(b"no"))]
    waits = []

    def answer(*_, **__):
        raise answers.pop(0)

    monkeypatch.setattr(fetch.urllib.request, "urlopen", answer)
    monkeypatch.setattr(fetch.time, "sleep", waits.append)
    assert fetch.http_fetcher()("http://api.example.com/u", 1) == (404, "no")
    assert waits == [3.0]
