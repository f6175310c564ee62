"""Laws of the operators, and the shape of their physical plans."""

import pytest
from pyspark.sql import functions as F

from asterion.operators import developers as D
from asterion.operators import languages as LG
from asterion.operators import projects as P
from asterion.operators import timeseries as TS
from asterion.operators.joins import salted_join
from asterion.operators.ordering import add_position
from tests.helpers import rows


@pytest.fixture(scope="module")
def projects(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/stargazer_projects.parquet")


def test_dedup_is_idempotent_and_ignores_repeats(projects):
    once = P.dedup_projects(projects)
    assert rows(P.dedup_projects(once)) == rows(once)
    assert rows(P.dedup_projects(projects.unionByName(projects))) == rows(once)


@pytest.mark.parametrize("slices", [1, 3, 7])
def test_language_states_merge_to_one_answer(projects, slices):
    deduped = P.dedup_projects(projects)
    cut = F.pmod(F.xxhash64("stargazer_login", "repo_name", "starred_at"), F.lit(slices))
    parts = [LG.language_state(deduped.where(cut == i)) for i in range(slices)]
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    assert rows(LG.merge_language_state(merged)) == rows(LG.merge_language_state(LG.language_state(deduped)))


def test_profile_states_merge_to_one_answer(projects):
    deduped = P.dedup_projects(projects)
    cut = F.pmod(F.xxhash64("repo_name"), F.lit(3))
    states = D.profile_state(deduped.where(cut == 0))
    for i in (1, 2):
        states = states.unionByName(D.profile_state(deduped.where(cut == i)))
    merged = D.finish_profiles(D.merge_profile_state(states))
    assert rows(merged) == rows(D.developer_profiles(deduped))


def test_repartitioning_changes_nothing(projects):
    deduped = P.dedup_projects(projects)
    assert rows(D.developer_profiles(deduped.repartition(13))) == rows(D.developer_profiles(deduped))


def test_salted_join_equals_plain_join(spark, projects):
    probe = projects.select("stargazer_login", "repo_name", "starred_at")
    build = projects.groupBy(F.col("stargazer_login").alias("login")).agg(F.count(F.lit(1)).alias("n"))
    plain = probe.join(build, probe["stargazer_login"] == build["login"])
    # A tiny threshold salts every login with more than 20 rows.
    salted = salted_join(probe, build, "stargazer_login", "login", rows_per_salt=20)
    assert rows(salted.select(*plain.columns)) == rows(plain)


def test_positions_are_consecutive(spark, projects):
    numbered = add_position(projects.select("stargazer_login", "repo_name", "starred_at").distinct(),
                            ["stargazer_login", "repo_name", "starred_at"])
    got = [r.position for r in numbered.orderBy("stargazer_login", "repo_name", "starred_at").collect()]
    assert got == list(range(1, len(got) + 1))


def test_last_cumulative_is_the_sum(spark, small_dir):
    ledger = spark.read.parquet(f"{small_dir}/star_ledger.parquet")
    series = TS.stars_over_time(ledger, interval="week").collect()
    assert series[-1].cumulative_stars == ledger.agg(F.sum("stars_added")).first()[0]
    periods = [r.period for r in series]
    assert all((b - a).days == 7 for a, b in zip(periods, periods[1:]))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_use_take_ordered(spark, projects):
    profiles = D.developer_profiles(P.dedup_projects(projects))
    top = D.ranked_stargazers(profiles)
    top.collect()
    plan = _plan(top)
    assert "TakeOrderedAndProject" in plan
    for df in (top, LG.ranked_languages(LG.language_state(P.dedup_projects(projects)))):
        text = _plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "Join" not in _plan(profiles).replace("BroadcastHashJoin", "")


def test_date_filter_reaches_the_scan(spark, small_dir):
    from asterion.operators.ledger import filter_date_range

    ledger = spark.read.parquet(f"{small_dir}/star_ledger.parquet")
    plan = _plan(filter_date_range(ledger, "2022-01-01 00:00:00", "2022-12-31 00:00:00"))
    assert "PushedFilters: [IsNotNull(starred_at), GreaterThanOrEqual(starred_at" in plan


def test_positions_are_in_order_across_stored_files(spark, scratch):
    import glob

    import pyarrow.parquet as pq

    frame = spark.range(5000).select((F.col("id") * 7919 % 5003).alias("key")).repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        add_position(frame, ["key"]).write.parquet(f"{scratch}/numbered")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = [pq.read_table(f).to_pylist() for f in sorted(glob.glob(f"{scratch}/numbered/*.parquet"))]
    stored = [(r["position"], r["key"]) for rows in files for r in rows]
    assert len([f for f in files if f]) > 1
    assert [p for p, _ in stored] == list(range(1, 5001)) and [k for _, k in stored] == sorted(k for _, k in stored)


def test_salted_join_splits_a_key_far_hotter_than_the_rest(spark):
    probe = spark.range(3000).select(F.when(F.col("id") % 10 < 9, 0).otherwise(F.col("id")).alias("k"), F.col("id").alias("v"))
    build = spark.range(3000).select(F.col("id").alias("b"), (F.col("id") * 2).alias("w"))
    assert rows(salted_join(probe, build, "k", "b", rows_per_salt=7)) == rows(probe.join(build, F.col("k") == F.col("b")))


def test_positions_hold_when_the_numbered_frame_is_pruned_and_written(spark, data_root, scratch):
    """Numbering must not depend on which columns a consumer keeps (each branch of
    the plan may otherwise draw its own range boundaries)."""
    import os

    big = os.path.join(data_root, "sf0.1")
    if not os.path.isdir(big):
        pytest.skip("no sf0.1 tables")
    deduped = P.dedup_projects(spark.read.parquet(f"{big}/stargazer_projects.parquet"))
    profiles = D.developer_profiles(deduped)
    numbered = D.sort_profiles(profiles).select("position", "developer_login", "top_languages")
    numbered.write.parquet(f"{scratch}/numbered")
    got = {r.developer_login: r.position for r in spark.read.parquet(f"{scratch}/numbered").collect()}
    ordered = sorted(profiles.collect(), key=lambda r: (r.total_stars, r.total_watchers,
                                                        r.most_popular_repo_stars, r.developer_login.encode()))
    assert got == {r.developer_login: i + 1 for i, r in enumerate(ordered)}
