"""Tables kept up to date by additions equal full builds, whatever the order, split or restart."""

import contextlib
import datetime as dt
import glob
import io
import json
import os

import pytest
from pyspark.sql import functions as F

from asterion.operators import developers as D
from asterion.operators import languages as LG
from asterion.operators import projects as P
from asterion.operators import timeseries as TS
from asterion.plans import ingest, languages, projects, streams, upkeep
from asterion.plans.projects import current_listings
from asterion.schemas import LEDGER, LEDGER_COLUMNS
from asterion.sources.repo_listings import usable_pages
from asterion.sources.tables import append_table
from asterion.streaming import pipelines as S
from asterion.streaming import upkeep as U
from asterion.streaming.sinks import write_batch
from tests.helpers import duck, rows
from tests.test_streaming import forget_last_commit, split_into_files, stream_of


def assert_views_equal_full_builds(spark, root, ledger, listings):
    deduped = P.dedup_projects(P.enrich_stargazers(ledger, listings))
    assert rows(U.read_projects_deduped(spark, root)) == rows(deduped)
    profiles = S.read_developer_profiles(spark, root)
    assert rows(profiles) == rows(D.sort_profiles(D.developer_profiles(deduped)).select(*profiles.columns))
    assert rows(S.read_language_stats(spark, root)) == rows(LG.merge_language_state(LG.language_state(deduped)))
    assert rows(S.read_daily_stars(spark, root)) == rows(TS.daily_stars_view(ledger))


def listing(rows_, spark):
    """Current listings from (url, repository, stars, language) rows made up for the test."""
    fields = "url string, repo_full_name string, repo_name string, repo_stars long, language string"
    table = spark.createDataFrame([(u, f"ann/{n}", n, s, lang) for u, n, s, lang in rows_], fields)
    return table.select(
        "*", F.lit(None).cast("string").alias("repo_description"), F.lit("h").alias("repo_url"), F.col("repo_stars").alias("repo_watchers"),
        (F.col("repo_stars") * 10).alias("repo_size_kb"), F.current_timestamp().alias("created_at"), F.current_timestamp().alias("updated_at"),
    )


def star(login, url, day=1):
    return dt.datetime(2024, 1, day), login, "img", url, 1


def test_replaced_copies_move_between_languages(spark, scratch):
    listings = listing([("u/a", "x", 1, "Go"), ("u/a", "y", 5, "Go"), ("u/b", "x", 9, "Rust"), ("u/c", "x", 20, "Rust"), ("u/d", "z", 1, "Zig")], spark)
    parts = [
        [star("ann", "u/a"), star("bob", "u/d")],
        [star("ann", "u/b"), star("ann", "u/b", 2)],  # x moves from Go to Rust
        [star("ann", "u/c"), star("bob", "u/d", 3)],  # x stays in Rust with more stars
        [star("ann", "u/a")],  # nothing new
    ]
    for number, part in enumerate(parts):
        U.add_ledger_rows(spark.createDataFrame(part, LEDGER), listings, scratch, number)
        if number == 1:  # an attempt that is repeated takes the place of the first
            U.add_ledger_rows(spark.createDataFrame(part, LEDGER), listings, scratch, number)
    assert_views_equal_full_builds(spark, scratch, spark.createDataFrame(sum(parts, []), LEDGER), listings)
    sizes = [spark.read.parquet(f"{scratch}/projects_deduped/batch_id={n}").count() for n in range(4)]
    assert sizes[3] == 0 and sizes[2] == 2  # only changes are stored
    S.compact_pipeline(spark, scratch, through=2)
    assert_views_equal_full_builds(spark, scratch, spark.createDataFrame(sum(parts, []), LEDGER), listings)


def test_a_language_can_lose_its_last_project(spark, scratch):
    listings = listing([("u/a", "x", 1, "Go"), ("u/b", "x", 9, "Rust")], spark)
    parts = [[star("ann", "u/a")], [star("ann", "u/b")]]
    for number, part in enumerate(parts):
        U.add_ledger_rows(spark.createDataFrame(part, LEDGER), listings, scratch, number)
    assert [r["language"] for r in S.read_language_stats(spark, scratch).collect()] == ["Rust"]


def test_all_feeds_reach_all_tables(spark, small_dir, scratch):
    feeds = {name: spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("star_webhooks", "ledger_batches", "stargazer_pages")}
    for name in ("star_webhooks", "ledger_batches"):
        split_into_files(feeds[name], f"{scratch}/all/{name}", 2)
        os.makedirs(f"{scratch}/in/{name}")
    root, listings = f"{scratch}/out", current_listings(spark, small_dir)

    def run():
        streams = [stream_of(spark, f"{scratch}/in/{name}", feeds[name].schema) for name in ("star_webhooks", "ledger_batches")]
        S.stream_all_feeds(*streams, listings, root)

    def arrive(name, part):
        os.rename(f"{scratch}/all/{name}/part-00{part}", f"{scratch}/in/{name}/part-00{part}")

    arrive("star_webhooks", 2)
    run()
    ingest.backfill_ledger(feeds["stargazer_pages"], f"{root}/backfilled", "pages")
    arrive("ledger_batches", 1)
    arrive("ledger_batches", 2)
    arrive("star_webhooks", 1)
    run()
    forget_last_commit(f"{root}/_checkpoints/all_feeds")
    run()
    live, posted, backfilled = ingest.new_ledger_rows(spark, small_dir)
    ledger = live.unionByName(posted).unionByName(backfilled)
    assert rows(S.read_ledger(spark, root)) == rows(ledger)
    assert_views_equal_full_builds(spark, root, ledger, listings)


def test_refresh_takes_new_loads_only(spark, small_dir, scratch):
    ledger, listings = spark.read.parquet(f"{small_dir}/star_ledger.parquet").select(*LEDGER_COLUMNS), current_listings(spark, small_dir)
    halves = [ledger.where(F.pmod(F.xxhash64("login", "starred_at"), F.lit(2)) == half) for half in (0, 1)]
    append_table(halves[0], f"{scratch}/star_ledger", "a")
    assert U.refresh_views(spark, scratch, listings) == ["a"]
    append_table(halves[1], f"{scratch}/star_ledger", "b")
    # A refresh that was cut short has written some tables of the next part.
    write_batch(TS.daily_stars(halves[1]), f"{scratch}/daily_stars", 1)
    assert U.refresh_views(spark, scratch, listings) == ["b"]
    assert U.refresh_views(spark, scratch, listings) == []
    assert_views_equal_full_builds(spark, scratch, ledger, listings)


@pytest.mark.parametrize("job,sql", [
    (upkeep.refresh_derived_tables, upkeep.REFRESH_DERIVED_TABLES_SQL),
    (upkeep.resume_backfill, upkeep.RESUME_BACKFILL_SQL),
    (projects.enrich_stargazers_as_of, projects.ENRICH_STARGAZERS_AS_OF_SQL),
    (streams.stream_all_feeds, upkeep.STREAM_ALL_FEEDS_SQL),
    (languages.language_developer_turnover, languages.LANGUAGE_DEVELOPER_TURNOVER_SQL),
], ids=lambda v: getattr(v, "__name__", ""))
def test_jobs_match_reference_sql(spark, small_dir, job, sql):
    got = job(spark, small_dir)
    columns, expected = duck(small_dir, sql)
    assert got.columns == columns
    assert rows(got) == expected


def test_repeated_backfill_writes_nothing(spark, small_dir, scratch):
    pages = spark.read.parquet(f"{small_dir}/stargazer_pages.parquet")
    first = upkeep.backfill_uncovered(pages, scratch)
    stars = rows(S.read_ledger(spark, scratch))
    assert first.agg(F.sum("rows_written")).first()[0] == sum(stars.values()) > 0
    again = upkeep.backfill_uncovered(pages.withColumn("run_id", F.col("run_id") + 10**6), scratch)
    loaded_before = {r["repo_full_name"] for r in first.where("rows_written > 0").collect()}
    assert all(r["rows_written"] == 0 for r in again.collect() if r["repo_full_name"] in loaded_before)
    assert rows(S.read_ledger(spark, scratch)) == stars


def test_listings_as_of_each_star_match_a_plain_walk(spark):
    """Users, pages and stars are made up; pages are fetched again, drop and move repositories."""
    import random

    rng = random.Random(5)
    day = lambda n: dt.datetime(2023, 1, 1) + dt.timedelta(days=n)
    fetches = [(i, f"u/{rng.randrange(3)}", rng.randrange(1, 3), day(rng.randrange(0, 300, 7)), [rng.randrange(5) for _ in range(rng.randrange(4))]) for i in range(60)]
    repo = lambda n, i, e: {"name": f"r{n}", "full_name": f"o/r{n}", "html_url": "h", "stargazers_count": 1000 * i + e, "watchers_count": 1,
                            "size": 1, "created_at": "2020-01-01T00:00:00Z", "updated_at": "2021-01-01T00:00:00Z"}
    stored = [(i, url, page, 200, at, json.dumps([repo(n, i, e) for e, n in enumerate(names)])) for i, url, page, at, names in fetches]
    listings = spark.createDataFrame(stored, "fetch_id long, url string, page int, status int, fetched_at timestamp, body string")
    stars = [(day(rng.randrange(0, 330)), f"l{i % 4}", "img", f"u/{i % 4}", 1) for i in range(80)]
    stars += stars[:5]
    expected = []
    for at, login, _, url, _ in stars:
        pages, found = {}, {}
        for i, own, page, fetched, names in sorted(fetches, key=lambda f: (f[3], f[0])):
            if own == url and fetched <= at:
                pages[page] = (fetched, i, names)
        for fetched, i, names in sorted(pages.values()):
            found.update({n: (1000 * i + e, fetched) for e, n in enumerate(names)})
        expected += [(at, login, f"r{n}", stars_, fetched) for n, (stars_, fetched) in found.items()]

    got = P.enrich_stargazers_as_of(spark.createDataFrame(stars, LEDGER).repartition(3), usable_pages(listings))
    assert sorted(tuple(r) for r in got.select("starred_at", "stargazer_login", "repo_name", "repo_stars", "listed_at").collect()) == sorted(expected)
    assert P.enrich_stargazers_as_of(spark.createDataFrame([], LEDGER), usable_pages(listings)).count() == 0


def test_turnover_of_any_two_periods(spark):
    month = lambda n: dt.datetime(2024, n, 1)
    stars = [("Go", 1, "ann"), ("Go", 2, "bob"), ("Go", 2, "bob"), ("Go", 4, "bob"), ("Go", 5, "cid"), ("Rust", 2, "ann"), ("Rust", 6, "ann")]
    projects_ = spark.createDataFrame([(lang, month(n) + dt.timedelta(days=9), login) for lang, n, login in stars], "language string, starred_at timestamp, stargazer_login string")
    monthly = LG.monthly_developers(projects_)
    got = LG.turnover_between(monthly, (month(1), month(2)), (month(4), month(5)))
    assert sorted(map(tuple, got.collect())) == [("Go", 2, 1, 1, 1), ("Rust", 0, 0, 0, 1)]
    by_month = {(r["language"], r["month"].month): tuple(r)[2:] for r in LG.turnover_by_month(monthly).collect()}
    assert by_month[("Go", 2)] == (1, 1, 0, 1) and by_month[("Go", 3)] == (0, 0, 0, 1) and by_month[("Rust", 6)] == (1, 1, 0, 0)
    assert ("Rust", 7) not in by_month and ("Rust", 4) not in by_month
    assert LG.turnover_by_month(monthly.where("false")).count() == 0


@contextlib.contextmanager
def setting(spark, key, value):
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def test_listings_as_of_each_star_are_grouped_where_they_were_joined(spark, small_dir):
    pages = usable_pages(spark.read.parquet(f"{small_dir}/repo_listings.parquet"))
    plan = io.StringIO()
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), contextlib.redirect_stdout(plan):
        P.enrich_stargazers_as_of(spark.read.parquet(f"{small_dir}/star_ledger.parquet"), pages).explain()
    shuffles = [line for line in plan.getvalue().splitlines() if "Exchange" in line]
    assert shuffles and not [line for line in shuffles if "repo_full_name" in line]


def test_many_projects_of_few_stars_are_stored_by_several_tasks(spark, scratch):
    # Made up: 20 stars in one task, and 300 repositories for each of them.
    listings = listing([(f"u/{u}", f"r{n}", n, "Go") for u in range(20) for n in range(300)], spark)
    stars = spark.createDataFrame([star(f"ann{u}", f"u/{u}") for u in range(20)], LEDGER).coalesce(1)
    sizes = [setting(spark, f"spark.sql.adaptive.{key}", "4KB") for key in ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize")]
    with sizes[0], sizes[1]:
        U.add_ledger_rows(stars, listings, f"{scratch}/added", 0)
        S.projects_handler(f"{scratch}/streamed", listings)(stars, 0)
    for root in ("added", "streamed"):
        assert len(glob.glob(f"{scratch}/{root}/stargazer_projects/*/*/*.parquet")) > 1
        assert S.read_projects(spark, f"{scratch}/{root}").count() == 6000
