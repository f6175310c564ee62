"""Streams give the batch answer whatever the split, across restarts and replays."""

import glob
import os

from pyspark.sql import functions as F

from asterion.operators import developers as D
from asterion.operators import projects as P
from asterion.operators import timeseries as TS
from asterion.plans.projects import current_listings
from asterion.sources import webhooks as WH
from asterion.sources.tables import stream_files
from asterion.streaming import pipelines as S
from tests.helpers import rows


def split_into_files(df, path, parts):
    """Write ``df`` as ``parts`` files in reverse arrival order (out of order on purpose)."""
    ordered = df.withColumn("_k", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for k in range(parts):
        ordered.where(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(
            f"{path}/part-{parts - k:03d}"
        )
    return sorted(glob.glob(f"{path}/part-*/*.parquet"))


def forget_last_commit(checkpoint):
    """Drop the newest commit record (and its checksum) so a restart replays that batch."""
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def stream_of(spark, path, schema):
    return stream_files(spark, path + "/*", schema, files_per_batch=1)


def test_ledger_stream_equals_batch_with_restart(spark, small_dir, scratch):
    webhooks = spark.read.parquet(f"{small_dir}/star_webhooks.parquet")
    split_into_files(webhooks, f"{scratch}/in", 4)
    root = f"{scratch}/out"
    # First run sees only part of the input; the second resumes from the checkpoint.
    first = f"{scratch}/first"
    os.makedirs(first)
    for name in sorted(os.listdir(f"{scratch}/in"))[:2]:
        os.rename(f"{scratch}/in/{name}", f"{first}/{name}")
    S.stream_ledger(stream_files(spark, first + "/*", webhooks.schema, 1), root)
    for name in sorted(os.listdir(f"{scratch}/in")):
        os.rename(f"{scratch}/in/{name}", f"{first}/{name}")
    S.stream_ledger(stream_files(spark, first + "/*", webhooks.schema, 1), root)
    assert rows(S.read_ledger(spark, root)) == rows(WH.webhook_ledger_rows(webhooks))


def test_replayed_batch_changes_nothing(spark, small_dir, scratch):
    projects = spark.read.parquet(f"{small_dir}/stargazer_projects.parquet")
    split_into_files(projects, f"{scratch}/in", 3)
    root = f"{scratch}/out"
    S.stream_dedup_projects(stream_of(spark, f"{scratch}/in", projects.schema), root)
    # Forget that the last batch committed: the restart runs it again under the same id.
    forget_last_commit(f"{root}/_checkpoints/dedup")
    S.stream_dedup_projects(stream_of(spark, f"{scratch}/in", projects.schema), root)
    assert rows(S.read_projects_deduped(spark, root)) == rows(P.dedup_projects(projects))


def test_views_from_stream_equal_batch_builds(spark, small_dir, scratch):
    projects = spark.read.parquet(f"{small_dir}/stargazer_projects.parquet")
    deduped = P.dedup_projects(projects)
    split_into_files(deduped, f"{scratch}/in", 3)
    root = f"{scratch}/out"
    S.stream_developer_profiles(stream_of(spark, f"{scratch}/in", deduped.schema), root)
    S.stream_language_state(stream_of(spark, f"{scratch}/in", deduped.schema), root)
    expected = D.sort_profiles(D.developer_profiles(deduped))
    got = S.read_developer_profiles(spark, root)
    assert rows(got) == rows(expected.select(*got.columns))
    from asterion.operators import languages as LG

    assert rows(S.read_language_stats(spark, root)) == rows(LG.merge_language_state(LG.language_state(deduped)))


def test_daily_stream_counts_backdated_rows(spark, small_dir, scratch):
    ledger = spark.read.parquet(f"{small_dir}/star_ledger.parquet")
    split_into_files(ledger, f"{scratch}/in", 4)
    root = f"{scratch}/out"
    S.stream_daily_stars(stream_of(spark, f"{scratch}/in", ledger.schema), root)
    assert rows(S.read_daily_stars(spark, root)) == rows(TS.daily_stars_view(ledger))


def test_cascade_equals_batch(spark, small_dir, scratch):
    webhooks = spark.read.parquet(f"{small_dir}/star_webhooks.parquet")
    split_into_files(webhooks, f"{scratch}/in", 3)
    root = f"{scratch}/out"
    listings = current_listings(spark, small_dir)
    S.stream_star_analytics(stream_of(spark, f"{scratch}/in", webhooks.schema), listings, root)
    forget_last_commit(f"{root}/_checkpoints/cascade")
    S.stream_star_analytics(stream_of(spark, f"{scratch}/in", webhooks.schema), listings, root)

    ledger = WH.webhook_ledger_rows(webhooks)
    assert rows(S.read_ledger(spark, root)) == rows(ledger)
    projects = P.enrich_stargazers(ledger, listings)
    assert rows(S.read_projects(spark, root)) == rows(projects)
    deduped = P.dedup_projects(projects)
    assert rows(S.read_projects_deduped(spark, root)) == rows(deduped)
    expected = D.sort_profiles(D.developer_profiles(deduped))
    got = S.read_developer_profiles(spark, root)
    assert rows(got) == rows(expected.select(*got.columns))
    assert rows(S.read_daily_stars(spark, root)) == rows(TS.daily_stars_view(ledger))


def test_compaction_keeps_every_reader_exact(spark, small_dir, scratch):
    webhooks = spark.read.parquet(f"{small_dir}/star_webhooks.parquet")
    split_into_files(webhooks, f"{scratch}/in", 4)
    root = f"{scratch}/out"
    listings = current_listings(spark, small_dir)
    first = f"{scratch}/first"
    os.makedirs(first)
    names = sorted(os.listdir(f"{scratch}/in"))
    for name in names[:2]:
        os.rename(f"{scratch}/in/{name}", f"{first}/{name}")
    S.stream_star_analytics(stream_of(spark, first, webhooks.schema), listings, root)
    S.compact_pipeline(spark, root, through=1)
    for name in names[2:]:
        os.rename(f"{scratch}/in/{name}", f"{first}/{name}")
    S.stream_star_analytics(stream_of(spark, first, webhooks.schema), listings, root)

    ledger = WH.webhook_ledger_rows(webhooks)
    assert rows(S.read_ledger(spark, root)) == rows(ledger)
    deduped = P.dedup_projects(P.enrich_stargazers(ledger, listings))
    assert rows(S.read_projects_deduped(spark, root)) == rows(deduped)
    expected = D.sort_profiles(D.developer_profiles(deduped))
    got = S.read_developer_profiles(spark, root)
    assert rows(got) == rows(expected.select(*got.columns))
    from asterion.operators import languages as LG

    assert rows(S.read_language_stats(spark, root)) == rows(LG.merge_language_state(LG.language_state(deduped)))
    assert rows(S.read_daily_stars(spark, root)) == rows(TS.daily_stars_view(ledger))


def test_cascade_rebuilds_states_when_a_key_gets_a_greater_copy(spark, scratch):
    """Two deliveries for one stargazer and star time reach different listings, so
    the second batch carries a greater copy of a stored key. Accounts, listings
    and deliveries are made up for the test."""
    import datetime as dt
    import json

    from asterion.operators import languages as LG
    from asterion.sources import repo_listings as RL

    def repo(name, stars, language):
        return {"name": name, "full_name": f"ann/{name}", "html_url": f"h/{name}", "stargazers_count": stars,
                "watchers_count": stars, "size": 10, "language": language,
                "created_at": "2020-01-01T00:00:00Z", "updated_at": "2021-01-01T00:00:00Z"}

    listing_rows = [
        (1, "u/a", 1, 200, dt.datetime(2024, 1, 2), json.dumps([repo("x", 1, "Go"), repo("y", 3, "Go")])),
        (2, "u/b", 1, 200, dt.datetime(2024, 1, 2), json.dumps([repo("x", 9, "Rust")])),
    ]
    listings = P.current_listings(RL.usable_pages(spark.createDataFrame(
        listing_rows, "fetch_id long, url string, page int, status int, fetched_at timestamp, body string")))

    def delivery(n, repos_url):
        payload = {"action": "created", "starred_at": "2024-01-01T00:00:00Z",
                   "repository": {"full_name": "org/tracked"},
                   "sender": {"login": "ann", "avatar_url": "img", "repos_url": repos_url}}
        return (f"d{n}", 1, 7, "star", dt.datetime(2024, 1, 1, 0, 0, 1), json.dumps(payload))

    schema = "delivery_id string, hook_id long, target_id long, event_name string, received_at timestamp, payload string"
    root = f"{scratch}/out"
    handle = S.cascade_handler(root, listings)
    batches = [spark.createDataFrame([delivery(1, "u/a")], schema), spark.createDataFrame([delivery(2, "u/b")], schema)]
    for i, b in enumerate(batches):
        handle(b, i)

    all_projects = P.enrich_stargazers(WH.webhook_ledger_rows(batches[0].unionByName(batches[1])), listings)
    deduped = P.dedup_projects(all_projects)
    assert rows(S.read_projects_deduped(spark, root)) == rows(deduped)
    expected = D.sort_profiles(D.developer_profiles(deduped))
    got = S.read_developer_profiles(spark, root)
    assert rows(got) == rows(expected.select(*got.columns))
    assert rows(S.read_language_stats(spark, root)) == rows(LG.merge_language_state(LG.language_state(deduped)))


def test_snapshots_and_attempts(spark, scratch):
    from asterion.streaming.sinks import compact_batches, read_batches, write_batch

    path = f"{scratch}/t"
    for b in range(4):
        write_batch(spark.createDataFrame([(b, 1)], "b long, n long"), path, b)
    write_batch(spark.createDataFrame([(1, 5)], "b long, n long"), path, 1)  # a replayed attempt
    def total(df):
        return sorted((r.b, r.n) for r in df.collect())

    assert total(read_batches(spark, path)) == [(0, 1), (1, 5), (2, 1), (3, 1)]
    compact_batches(spark, path, 2, merge=lambda df: df.groupBy("b").agg(F.sum("n").alias("n")))
    assert total(read_batches(spark, path)) == [(0, 1), (1, 5), (2, 1), (3, 1)]
    assert total(read_batches(spark, path, before=2)) == [(0, 1), (1, 5)]
    assert total(read_batches(spark, path, before=4)) == [(0, 1), (1, 5), (2, 1), (3, 1)]
