"""Derived tables kept current by adding only what new ledger rows change.

New ledger rows come as numbered parts: the micro-batches of a stream, or the loads that a
refresh finds. A part adds to every table below ``root``:

``daily_stars``
    its net stars per day;
``stargazer_projects``
    its ledger rows, enriched;
``projects_deduped``
    a change log: the project copies that are new or greater than the stored one, each with
    the copy it ``replaced``;
``language_state``, ``developer_state``
    mergeable states of the changes. A replaced copy can't be taken out of a sketch or a best
    repository, so the developers and languages that lost one get a whole new state, which
    ``replaces`` their earlier parts.

A part that is added again under its number supersedes its first attempt, so a cut-short or
replayed part changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asterion.operators import developers as D
from asterion.operators import languages as LG
from asterion.operators import projects as P
from asterion.operators import timeseries as TS
from asterion.operators.joins import keyed_join
from asterion.schemas import DEDUPED_COLUMNS, LEDGER_COLUMNS
from asterion.sources.tables import evenly_dealt, finished_loads, scan_table
from asterion.streaming.sinks import read_batches, write_batch

DEDUP_KEY = ["repo_name", "stargazer_login", "starred_at"]
COPY = ["repo_stars", "repo_watchers", "repo_size_kb", "language", "repo_description"]
DEDUPED = (
    "stargazer_login string, repo_name string, starred_at timestamp, repo_description string, "
    "repo_size_kb long, language string, repo_stars long, repo_watchers long"
)
LANGUAGE_STATE = "language string, total_projects long, total_repo_size_kb long, developer_state binary"
COVERED = "view string, load_id string, part long"
VIEWS = ("daily_stars", "projects_deduped", "language_state", "developer_state")


def table(root: str, name: str) -> str:
    """Folder of a maintained table."""
    return f"{root.rstrip('/')}/{name}"


def numbered(state: DataFrame, part: int, replaces: bool = False) -> DataFrame:
    """A part's states, marked with its number and whether they replace all earlier ones."""
    return state.withColumns({"part": F.lit(part).cast("long"), "replaces": F.lit(replaces)})


def in_force(parts: DataFrame, key: str) -> DataFrame:
    """The states of every ``key`` from its last replacement on."""
    last = parts.where("replaces").groupBy(F.col(key).alias("_key")).agg(F.max("part").alias("_last"))
    kept = keyed_join(parts, last, key, "_key", "left").where("_last IS NULL OR part > _last OR (part = _last AND replaces)")
    return kept.drop("_key", "_last", "part", "replaces")


def project_changes(spark: SparkSession, root: str, projects: DataFrame, part: int) -> DataFrame:
    """The deduplicated copies of ``projects`` that earlier parts don't hold, or hold in a lesser version.

    ``replaced`` is the stored version, or null. Earlier parts are read only within the star
    times of ``projects``.
    """
    bounds = projects.agg(F.min("starred_at").alias("first"), F.max("starred_at").alias("last")).first()
    earlier = read_batches(spark, table(root, "projects_deduped"), DEDUPED, before=part)
    within = earlier.where(F.col("starred_at").between(F.lit(bounds["first"]), F.lit(bounds["last"])))
    stored = P.dedup_projects(within).select(*DEDUP_KEY, F.struct(*COPY).alias("replaced"))
    changed = F.col("replaced").isNull() | (F.struct(*COPY) > F.col("replaced"))
    return P.dedup_projects(projects).join(stored, DEDUP_KEY, "left").where(changed).select(*DEDUPED_COLUMNS, "replaced")


def language_changes(changes: DataFrame, deduped: DataFrame, part: int) -> DataFrame:
    """The part's language states. Sums of a replaced copy are taken back; a language that
    lost a copy to another one is counted anew from ``deduped``, the whole table."""
    left = changes.where("replaced.language <> language").select("replaced.language").distinct()
    names = [r["language"] for r in left.collect()]  # a few languages at most
    given = changes.select("language", "stargazer_login", F.lit(1).alias("sign"), "repo_size_kb")
    taken = changes.where("replaced IS NOT NULL").select(
        "replaced.language", "stargazer_login", F.lit(-1).alias("sign"), "replaced.repo_size_kb"
    )
    added = given.unionByName(taken).where(~F.col("language").isin(names)).groupBy("language").agg(
        F.sum("sign").cast("long").alias("total_projects"),
        F.sum(F.col("sign") * F.col("repo_size_kb")).cast("long").alias("total_repo_size_kb"),
        F.theta_sketch_agg("stargazer_login", LG.SKETCH_LG_NOM_ENTRIES).alias("developer_state"),
    )
    if not names:
        return numbered(added, part)
    counted = LG.language_state(deduped.where(F.col("language").isin(names)))
    # A language without projects by now still needs a row to replace its earlier ones.
    none = deduped.sparkSession.createDataFrame([(name, 0, 0, None) for name in names], LANGUAGE_STATE)
    return numbered(added, part).unionByName(numbered(LG.combine_language_state(counted.unionByName(none)), part, replaces=True))


def developer_changes(changes: DataFrame, deduped: DataFrame, part: int) -> DataFrame:
    """The part's developer states. Developers with a replaced copy are counted anew from
    ``deduped``, the whole table."""
    touched = changes.where("replaced IS NOT NULL").select("stargazer_login").distinct()
    if touched.isEmpty():
        return numbered(D.profile_state(changes), part)
    added = D.profile_state(changes.join(touched, "stargazer_login", "left_anti"))
    counted = D.profile_state(deduped.join(touched, "stargazer_login", "left_semi"))
    return numbered(added, part).unionByName(numbered(counted, part, replaces=True))


def add_ledger_rows(ledger: DataFrame, listings: DataFrame, root: str, part: int) -> None:
    """Bring all derived tables below ``root`` up to date with the new rows ``ledger``.

    Every table is written before the next step reads it, so no step repeats the ones before.
    ``part`` must be greater than the numbers of all other parts, or that of the last one to
    take its place.
    """
    spark = ledger.sparkSession

    def write(rows: DataFrame, name: str, sort_by: list[str] | None = None) -> DataFrame:
        return spark.read.parquet(write_batch(rows, table(root, name), part, sort_by))

    write(TS.daily_stars(ledger), "daily_stars")
    enriched = evenly_dealt(P.enrich_stargazers(ledger, listings), "stargazer_login")
    projects = write(enriched, "stargazer_projects", ["stargazer_login"])
    changes = write(project_changes(spark, root, projects, part), "projects_deduped", DEDUP_KEY)
    deduped = read_projects_deduped(spark, root)
    write(language_changes(changes, deduped, part), "language_state")
    write(developer_changes(changes, deduped, part), "developer_state")


def refresh_views(spark: SparkSession, root: str, listings: DataFrame) -> list[str]:
    """Add the ledger loads that the derived tables below ``root`` don't cover yet; returns their ids.

    Only the new loads are read. What each table covers is recorded last, under the same part
    number, so a refresh that was cut short is made good by the next one.
    """
    covered = read_batches(spark, table(root, "covered_loads"), COVERED).select("load_id", "part").distinct().collect()
    known = {r["load_id"] for r in covered}
    loads = [load for load in finished_loads(spark, table(root, "star_ledger")) if load not in known]
    if loads:
        part = 1 + max((r["part"] for r in covered), default=-1)
        add_ledger_rows(scan_table(spark, table(root, "star_ledger"), loads).select(*LEDGER_COLUMNS), listings, root, part)
        rows = [(view, load, part) for view in VIEWS for load in loads]
        write_batch(spark.createDataFrame(rows, COVERED).coalesce(1), table(root, "covered_loads"), part)
    return loads


def read_projects_deduped(spark: SparkSession, root: str) -> DataFrame:
    """The deduplicated table: the greatest copy of every key."""
    return P.dedup_projects(read_batches(spark, table(root, "projects_deduped"), DEDUPED))


def read_language_state(spark: SparkSession, root: str) -> DataFrame:
    """One mergeable state per language that has projects."""
    parts = in_force(read_batches(spark, table(root, "language_state")), "language")
    return LG.combine_language_state(parts).where("total_projects > 0")


def read_developer_state(spark: SparkSession, root: str) -> DataFrame:
    """One mergeable state per developer and language."""
    return D.merge_profile_state(in_force(read_batches(spark, table(root, "developer_state")), "stargazer_login"))
