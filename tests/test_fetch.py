"""Listing fetch with a stand-in remote API (all responses are made up for the test)."""

import json

from asterion.sources.fetch import PAGE_SIZE, fetch_and_store, fetch_responses


def make_fake_api():
    """A stand-in remote API, built inside a function so executors receive it by value."""
    size = PAGE_SIZE

    def fake_api(url, page):
        if url.endswith("/gone"):
            return 404, '{"message":"Not Found"}'
        if url.endswith("/down"):
            return 0, "connection refused"
        sizes = {"/many": [size, size, 5], "/none": [0], "/full": [size, size], "/small": [20, 20]}
        counts = sizes[url[url.rindex("/"):]]
        n = counts[page - 1] if page <= len(counts) else 0
        return 200, json.dumps([{"name": f"r{page}-{i}"} for i in range(n)])

    return fake_api


def test_paging_stops_at_empty_or_failed_pages(spark):
    urls = spark.createDataFrame(
        [("u/many",), ("u/many",), ("u/none",), ("u/full",), ("u/small",), ("u/gone",), ("u/down",), (None,)], "url string"
    )
    got = sorted((r.url, r.page, r.status) for r in fetch_responses(urls, make_fake_api(), partitions=3).collect())
    assert got == [
        ("u/down", 1, 0),
        ("u/full", 1, 200), ("u/full", 2, 200), ("u/full", 3, 200),
        ("u/gone", 1, 404),
        ("u/many", 1, 200), ("u/many", 2, 200), ("u/many", 3, 200), ("u/many", 4, 200),
        ("u/none", 1, 200),
        ("u/small", 1, 200), ("u/small", 2, 200), ("u/small", 3, 200),
    ]


def test_fetched_pages_are_stored_once(spark, scratch):
    urls = spark.createDataFrame([("u/many",)], "url string")
    stored = fetch_and_store(urls, make_fake_api(), f"{scratch}/responses", "first")
    assert stored.count() == 4
    assert sorted(r.page for r in stored.collect()) == [1, 2, 3, 4]


def make_listing_api():
    """A stand-in listing API: every user owns two repositories (made up for the test)."""

    def listing_api(url, page):
        if page > 1:
            return 200, "[]"
        owner = url.rstrip("/").split("/")[-2]
        repos = [{"name": f"{owner}-{i}", "full_name": f"{owner}/{owner}-{i}", "html_url": f"h/{i}",
                  "stargazers_count": i, "watchers_count": i, "size": 10 * i, "language": None,
                  "created_at": "2020-01-01T00:00:00Z", "updated_at": "2021-01-01T00:00:00Z"}
                 for i in range(2)]
        return 200, json.dumps(repos)

    return listing_api


def test_live_enrichment_stream(spark, small_dir, scratch):
    from asterion.sources.tables import stream_files
    from asterion.streaming import pipelines as S

    ledger = spark.read.parquet(f"{small_dir}/star_ledger.parquet")
    ledger.repartition(3).write.parquet(f"{scratch}/in")
    stream = stream_files(spark, f"{scratch}/in", ledger.schema, files_per_batch=1)
    S.stream_projects_live(stream, make_listing_api(), f"{scratch}/out")
    projects = S.read_projects(spark, f"{scratch}/out")
    assert projects.count() == 2 * ledger.count()
    assert projects.where("language <> 'Multiple Languages'").count() == 0


def make_stargazer_api():
    """A stand-in API for stargazer pages (all responses are made up for the test)."""

    def stargazer_api(repo, page):
        if repo == "o/down" and page == 2:
            return 502, "<html>"
        if page > 2:
            return 200, "[]"
        user = {"login": f"u{page}", "avatar_url": "a", "repos_url": "r"}
        return 200, json.dumps([{"starred_at": f"2024-01-0{page}T00:00:00Z", "user": user}])

    return stargazer_api


def test_fetched_stargazer_pages_can_be_backfilled(spark, scratch):
    from asterion.plans import ingest

    wanted = spark.createDataFrame([(1, "o/up"), (1, "o/up"), (2, "o/down")], "run_id long, repo_full_name string")
    wanted.write.parquet(f"{scratch}/in/stargazer_pages.parquet")
    fetched = ingest.fetch_stargazer_pages(spark, f"{scratch}/in", make_stargazer_api(), f"{scratch}/out")
    assert sorted((r.run_id, r.page, r.status) for r in fetched.collect()) == [(1, 1, 200), (1, 2, 200), (1, 3, 200), (2, 1, 200), (2, 2, 502)]
    from asterion.sources.stargazer_pages import read_stargazer_pages
    from asterion.sources.tables import scan_table

    stars = read_stargazer_pages(scan_table(spark, f"{scratch}/out/stargazer_pages"))
    assert sorted((r.run_id, r.login) for r in stars.collect()) == [(1, "u1"), (1, "u2"), (2, "u1")]
