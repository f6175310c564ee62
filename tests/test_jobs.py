"""Every job with reference SQL agrees with it on the small stored tables; jobs
without SQL are checked against a brute-force reading or a law."""

import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from asterion.plans import audiences, developers, history, ingest, languages, pipelines, projects, streams, summary
from tests.helpers import duck, norm, rows

WITH_SQL = [
    (history.stars_over_time, history.STARS_OVER_TIME_SQL),
    (history.period_stars, history.PERIOD_STARS_SQL),
    (history.fill_gaps, history.FILL_GAPS_SQL),
    (history.running_total, history.RUNNING_TOTAL_SQL),
    (history.build_daily_stars_view, history.BUILD_DAILY_STARS_VIEW_SQL),
    (projects.build_projects_deduped, projects.BUILD_PROJECTS_DEDUPED_SQL),
    (projects.latest_projects, projects.LATEST_PROJECTS_SQL),
    (projects.validate_repo_listings, projects.VALIDATE_REPO_LISTINGS_SQL),
    (projects.enrich_stargazers, projects.ENRICH_STARGAZERS_SQL),
    (languages.merge_language_state, languages.MERGE_LANGUAGE_STATE_SQL),
    (languages.ranked_languages, languages.RANKED_LANGUAGES_SQL),
    (languages.ranked_languages_latest, languages.RANKED_LANGUAGES_LATEST_SQL),
    (languages.unique_developers_exact, languages.UNIQUE_DEVELOPERS_EXACT_SQL),
    (languages.language_share, languages.LANGUAGE_SHARE_SQL),
    (developers.developer_totals, developers.DEVELOPER_TOTALS_SQL),
    (developers.developer_language_counts, developers.DEVELOPER_LANGUAGE_COUNTS_SQL),
    (developers.developer_max_stars, developers.DEVELOPER_MAX_STARS_SQL),
    (developers.max_star_repos, developers.MAX_STAR_REPOS_SQL),
    (developers.most_popular_repo, developers.MOST_POPULAR_REPO_SQL),
    (developers.top_languages, developers.TOP_LANGUAGES_SQL),
    (developers.build_developer_profiles, developers.BUILD_DEVELOPER_PROFILES_SQL),
    (developers.sort_profiles, developers.SORT_PROFILES_SQL),
    (developers.ranked_stargazers, developers.RANKED_STARGAZERS_SQL),
    (developers.ranked_stargazers_latest, developers.RANKED_STARGAZERS_LATEST_SQL),
    (summary.key_metrics, summary.KEY_METRICS_SQL),
    (ingest.validate_star_events, ingest.VALIDATE_STAR_EVENTS_SQL),
    (ingest.ingest_star_webhooks, ingest.INGEST_STAR_WEBHOOKS_SQL),
    (ingest.webhooks_to_ledger, ingest.WEBHOOKS_TO_LEDGER_SQL),
    (ingest.validate_ledger_batches, ingest.VALIDATE_LEDGER_BATCHES_SQL),
    (ingest.ingest_ledger_batches, ingest.INGEST_LEDGER_BATCHES_SQL),
    (pipelines.stars_over_time_by_repository, pipelines.STARS_OVER_TIME_BY_REPOSITORY_SQL),
    (summary.daily_star_churn, summary.DAILY_STAR_CHURN_SQL),
    (summary.ingest_rejects_summary, summary.INGEST_REJECTS_SUMMARY_SQL),
    (ingest.read_stargazer_pages, ingest.READ_STARGAZER_PAGES_SQL),
    (ingest.backfill_stargazers, ingest.BACKFILL_STARGAZERS_SQL),
    (ingest.union_ledgers, ingest.UNION_LEDGERS_SQL),
    (projects.parse_repo_listings, projects.PARSE_REPO_LISTINGS_SQL),
    (pipelines.stars_over_time_from_raw, pipelines.STARS_OVER_TIME_FROM_RAW_SQL),
    (pipelines.developer_profiles_from_listings, pipelines.DEVELOPER_PROFILES_FROM_LISTINGS_SQL),
    (pipelines.ranked_languages_from_listings, pipelines.RANKED_LANGUAGES_FROM_LISTINGS_SQL),
    (pipelines.rebuild_derived_tables, pipelines.REBUILD_DERIVED_TABLES_SQL),
    (streams.stream_star_analytics, streams.STREAM_STAR_ANALYTICS_SQL),
    (streams.stream_ledger_batches, streams.STREAM_LEDGER_BATCHES_SQL),
    (languages.language_trends, languages.LANGUAGE_TRENDS_SQL),
    (ingest.fetch_stargazer_pages, ingest.FETCH_STARGAZER_PAGES_SQL),
    (audiences.repository_star_ledger, audiences.REPOSITORY_STAR_LEDGER_SQL),
    (audiences.current_stargazers, audiences.CURRENT_STARGAZERS_SQL),
    (audiences.shared_stargazers, audiences.SHARED_STARGAZERS_SQL),
    (audiences.repository_audience_languages, audiences.REPOSITORY_AUDIENCE_LANGUAGES_SQL),
    (audiences.notable_new_stargazers, audiences.NOTABLE_NEW_STARGAZERS_SQL),
    (audiences.star_count_drift, audiences.STAR_COUNT_DRIFT_SQL),
    (audiences.stargazer_project_growth, audiences.STARGAZER_PROJECT_GROWTH_SQL),
]


@pytest.mark.parametrize("job,sql", WITH_SQL, ids=[j.__name__ for j, _ in WITH_SQL])
def test_job_matches_reference_sql(spark, small_dir, job, sql):
    df = job(spark, small_dir)
    cols, expected = duck(small_dir, sql)
    assert df.columns == cols
    assert rows(df) == expected


@pytest.mark.parametrize("job,sql", WITH_SQL, ids=[j.__name__ for j, _ in WITH_SQL])
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    """The same check on the copy of the tables with nulls, repeated rows and keys."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row copy of the tables")
    df = job(spark, odd)
    cols, expected = duck(odd, sql)
    assert df.columns == cols
    assert rows(df) == expected


def test_unique_developers_estimate_is_close(spark, small_dir):
    approx = {r.language: r.unique_developers for r in languages.unique_developers_approx(spark, small_dir).collect()}
    exact = {r.language: r.unique_developers for r in languages.unique_developers_exact(spark, small_dir).collect()}
    assert approx.keys() == exact.keys()
    for lang, n in exact.items():
        assert abs(approx[lang] - n) <= 0.02 * n


def _iso(text):
    if not isinstance(text, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None


def brute_force_backfill(pages, cutoff_of_run):
    """Walk each run's pages one by one, as a single-machine backfill would."""
    runs = {}
    for p in pages:
        runs.setdefault(p["run_id"], []).append(p)
    kept, status = [], {}
    for run, ps in runs.items():
        first = {}
        for p in sorted(ps, key=lambda p: (p["fetched_at"], p["fetch_id"])):
            first.setdefault(p["page"], p)
        cutoff = cutoff_of_run(ps)
        n, failed, out = 1, False, []
        while n in first:
            p = first[n]
            data = None
            if p["status"] == 200 and p["body"] is not None:
                try:
                    data = json.loads(p["body"])
                except ValueError:
                    data = None
            if not isinstance(data, list) or any(
                not isinstance(e, dict) or _iso(e.get("starred_at")) is None
                or not isinstance(e.get("user"), dict) or e["user"].get("login") is None
                for e in data
            ):
                failed = True
                break
            if not data:
                break
            rows_ = [(run, _iso(e["starred_at"]), e["user"]["login"]) for e in data]
            if cutoff is not None:
                rows_ = [r for r in rows_ if r[1] < cutoff]
                if not rows_:
                    break
            out.extend(rows_)
            n += 1
        status[run] = "failed" if failed else "loaded"
        kept.extend(out)
    return kept, status


def _pages(spark, data_dir):
    df = spark.read.parquet(os.path.join(data_dir, "stargazer_pages.parquet"))
    return [r.asDict() for r in df.collect()]


def test_read_stargazer_pages_matches_brute_force(spark, small_dir):
    pages = _pages(spark, small_dir)
    expected, _ = brute_force_backfill(pages, lambda ps: None)
    got = ingest.read_stargazer_pages(spark, small_dir).select("run_id", "starred_at", "login")
    assert sorted(tuple(norm(x) for x in r) for r in got.collect()) == sorted(expected)


def test_backfill_matches_brute_force(spark, small_dir):
    pages = _pages(spark, small_dir)

    def cutoff(ps):
        first = min(norm(p["fetched_at"]) for p in ps)
        return first.replace(hour=0, minute=0, second=0, microsecond=0) - dt.timedelta(hours=6)

    expected, status = brute_force_backfill(pages, cutoff)
    report = {r.run_id: (r.status, r.rows_written) for r in ingest.backfill_stargazers(spark, small_dir).collect()}
    counts = {}
    for run, _, _ in expected:
        counts[run] = counts.get(run, 0) + 1
    assert report == {run: (s, counts.get(run, 0) if s == "loaded" else 0) for run, s in status.items()}


def test_union_ledgers_law(spark, small_dir):
    live, posted, backfilled = ingest.new_ledger_rows(spark, small_dir)
    stored = spark.read.parquet(os.path.join(small_dir, "star_ledger.parquet"))
    parts = [stored, live, posted, backfilled]
    union = ingest.union_ledgers(spark, small_dir)
    assert union.count() == sum(p.count() for p in parts)
    total = union.agg(F.sum("stars_added")).first()[0]
    assert total == sum(p.agg(F.sum("stars_added")).first()[0] or 0 for p in parts)
    history_rows = pipelines.stars_over_time_from_raw(spark, small_dir).collect()
    assert history_rows[-1].cumulative_stars == total


def test_per_repository_history_adds_up(spark, small_dir):
    by_repo = pipelines.stars_over_time_by_repository(spark, small_dir)
    last = by_repo.groupBy("repo_full_name").agg(
        F.max_by("cumulative_stars", "day").alias("last"), F.sum("stars_in_period").alias("total")
    )
    assert last.where("last <> total").count() == 0
    ledger_total = ingest.webhooks_to_ledger(spark, small_dir).agg(F.sum("stars_added")).first()[0]
    assert by_repo.agg(F.sum("stars_in_period")).first()[0] == ledger_total


def test_end_to_end_profiles_equal_stepwise(spark, small_dir):
    from asterion.operators import developers as D
    from asterion.operators import projects as P

    enriched = projects.enriched_projects(spark, small_dir)
    expected = D.sort_profiles(D.developer_profiles(P.dedup_projects(enriched)))
    got = pipelines.developer_profiles_from_listings(spark, small_dir)
    assert rows(got) == rows(expected.select(*got.columns))


def test_rebuild_counts(spark, small_dir):
    counts = {r.table_name: r.row_count for r in pipelines.rebuild_derived_tables(spark, small_dir).collect()}
    assert counts["projects_deduped"] == projects.deduped_projects(spark, small_dir).count()
    assert counts["daily_stars_view"] == history.build_daily_stars_view(spark, small_dir).count()
    assert set(counts) == {"projects_deduped", "language_state", "developer_profiles", "daily_stars_view"}


def test_map_records_keeps_one_record_per_parsed_star_delivery(spark, small_dir):
    out = streams.map_records(spark, small_dir)
    stars = spark.read.parquet(os.path.join(small_dir, "star_webhooks.parquet")).where("event_name = 'star'")
    parsed = stars.where(F.json_object_keys("payload").isNotNull()).count()
    assert out.count() == parsed


def test_payloads_are_not_kept_in_memory(spark, small_dir, monkeypatch):
    kept = spark.sparkContext._jsc.getPersistentRDDs
    before, during = len(kept()), []

    def append(*args, **kwargs):
        out = append_table(*args, **kwargs)
        during.append(len(kept()))
        return out

    append_table = ingest.append_table
    monkeypatch.setattr(ingest, "append_table", append)
    assert ingest.ingest_star_webhooks(spark, small_dir).count()
    assert during and max(during) == before
