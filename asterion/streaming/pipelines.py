"""The streaming pipelines and the readers that finish their tables.

Table folders under a pipeline ``root``:

``star_ledger``, ``star_event_rejects``, ``ledger_rejects``, ``stargazer_projects``
    base rows, one ``batch_id=<N>/attempt=<version>`` folder per micro-batch
    attempt (readers take the newest attempt of each batch);
``projects_deduped``
    the project copies that a batch adds or replaces; readers take the greatest of each key;
``language_state``, ``developer_state``, ``daily_stars``
    mergeable partial states per batch; readers merge and finish them;
``backfilled``
    ledger rows of backfill runs on their way into the stream;
``current_listings``
    the enrichment lookup, written once when a pipeline starts;
``<table>/_snapshots``
    compacted or rebuilt states covering every batch up to an id;
``_checkpoints/<name>``
    stream progress, kept with the tables it describes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asterion.operators import developers as D
from asterion.operators import languages as LG
from asterion.operators import projects as P
from asterion.operators import timeseries as TS
from asterion.operators.ledger import event_star_columns, events_to_ledger
from asterion.schemas import DEDUPED_COLUMNS, LEDGER, LEDGER_COLUMNS, PROFILE_COLUMNS, PROJECT_COLUMNS
from asterion.sources import ledger_batches as LB
from asterion.sources import webhooks as WH
from asterion.sources.fetch import fetch_and_store
from asterion.sources.repo_listings import usable_pages
from asterion.sources.tables import append_table, evenly_dealt, finished_loads, kept, new_version, stream_files
from asterion.streaming import upkeep as U
from asterion.streaming.sinks import compact_batches, read_batches, run_stream, write_batch
from asterion.streaming.upkeep import DEDUP_KEY, read_projects_deduped

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def _checkpoint(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/_checkpoints/{name}"


# --- ledger ----------------------------------------------------------------------

def write_deliveries(batch: DataFrame, root: str, batch_id: int) -> str:
    """Parse a micro-batch of deliveries once; write its ledger rows and its rejects.

    Returns the folder holding this attempt's ledger rows.
    """
    with kept(WH.delivery_fields(batch).drop("payload")) as fields:
        rejects = fields.where(F.col("reason").isNotNull()).select("delivery_id", "received_at", "reason")
        write_batch(rejects, _path(root, "star_event_rejects"), batch_id)
        ledger = events_to_ledger(fields.where(F.col("reason").isNull()))
        return write_batch(ledger, _path(root, "star_ledger"), batch_id, ["starred_at"])


def ledger_handler(root: str):
    """foreachBatch body: valid deliveries to ledger rows, invalid ones to quarantine."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_deliveries(batch, root, batch_id)

    return handle


def stream_ledger(webhooks: DataFrame, root: str, available_now: bool = True):
    """Continuously turn star deliveries into signed ledger rows under ``root``."""
    return run_stream(webhooks, ledger_handler(root), _checkpoint(root, "ledger"), available_now)


def batches_handler(root: str):
    """foreachBatch body: valid posted records to the ledger, the rest to quarantine."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        with kept(batch) as posted:
            records = LB.ingest_ledger_batches(posted).select(*LEDGER_COLUMNS)
            write_batch(records, _path(root, "star_ledger"), f"posted-{batch_id}", ["starred_at"])
            write_batch(LB.validate_ledger_batches(posted), _path(root, "ledger_rejects"), batch_id)

    return handle


def stream_ledger_batches(batches: DataFrame, root: str, available_now: bool = True):
    """Feed posted ledger batches into the same ledger the live stream writes.

    Its parts are named ``batch_id=posted-<N>`` so a reader never mistakes one
    stream's micro-batch for a newer attempt at the other's.
    """
    return run_stream(batches, batches_handler(root), _checkpoint(root, "ledger_batches"), available_now)


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """All ledger rows written by the ledger streams."""
    return read_batches(spark, _path(root, "star_ledger"), LEDGER).select(*LEDGER_COLUMNS)


# --- projects --------------------------------------------------------------------

def store_listings(listings: DataFrame, root: str) -> DataFrame:
    """Write the enrichment lookup once for a pipeline and return it, read back."""
    folder = f"{_path(root, 'current_listings')}/build={new_version()}"
    listings.write.mode("errorifexists").parquet(folder)
    return listings.sparkSession.read.parquet(folder)


def projects_handler(root: str, listings: DataFrame):
    """foreachBatch body: enrich the batch's ledger rows with the stored listings."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        projects = P.enrich_stargazers(batch, listings)
        write_batch(evenly_dealt(projects, "stargazer_login"), _path(root, "stargazer_projects"), batch_id, ["stargazer_login"])

    return handle


def stream_projects(ledger: DataFrame, listings: DataFrame, root: str, available_now: bool = True):
    """Continuously enrich arriving ledger rows from a fixed listing table."""
    stored = store_listings(listings, root)
    return run_stream(ledger, projects_handler(root, stored), _checkpoint(root, "projects"), available_now)


def live_projects_handler(root: str, fetch, partitions: int | None = None):
    """foreachBatch body: fetch the listings of the batch's stargazers, then enrich.

    Each distinct ``repos_url`` of the batch is fetched once; the responses are
    stored before use, so nothing downstream calls the remote API again.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        urls = batch.select(F.col("repos_url").alias("url"))
        responses = fetch_and_store(
            urls, fetch, _path(root, "listing_responses"), f"{batch_id}-{new_version()}", partitions
        )
        pages = responses.select(
            F.xxhash64("url", "page").alias("fetch_id"), "url", "page", "status",
            F.current_timestamp().alias("fetched_at"), "body",
        )
        listings = P.current_listings(usable_pages(pages))
        projects = P.enrich_stargazers(batch, listings)
        write_batch(evenly_dealt(projects, "stargazer_login"), _path(root, "stargazer_projects"), batch_id, ["stargazer_login"])

    return handle


def stream_projects_live(ledger: DataFrame, fetch, root: str, available_now: bool = True):
    """Enrich arriving ledger rows with listings fetched fresh for each micro-batch."""
    return run_stream(ledger, live_projects_handler(root, fetch), _checkpoint(root, "projects_live"), available_now)


def read_projects(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, _path(root, "stargazer_projects")).select(*PROJECT_COLUMNS)


# --- deduplicated projects ---------------------------------------------------------

def changed_copies(projects: DataFrame) -> DataFrame:
    """The greatest copy of every key of a stream, each time that it becomes the greatest.

    The state of a key is its greatest copy with the time of the micro-batch that brought it
    first, so a copy seen before doesn't come out again.
    """
    now = F.unix_micros(F.current_timestamp())
    copy = [F.coalesce(c, F.lit("")).alias(c) if c == "repo_description" else F.col(c) for c in U.COPY]
    kept = projects.select(*DEDUP_KEY, F.struct(*copy, (-now).alias("since")).alias("copy")).groupBy(*DEDUP_KEY).agg(F.max("copy").alias("copy"))
    return kept.where(F.col("copy.since") == -now).select(*DEDUP_KEY, "copy.*").select(*DEDUPED_COLUMNS)


def stream_dedup_projects(projects: DataFrame, root: str, available_now: bool = True):
    """Keep the deduplicated projects table current as project rows arrive.

    The greatest copy of every key is kept in a state store on disk, for as long as the
    stream lives. So a micro-batch reads no earlier one, and rows of any age count.
    """
    spark = projects.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, _path(root, "projects_deduped"), batch_id, DEDUP_KEY)

    before = spark.conf.get(STATE_STORE_CONF)
    spark.conf.set(STATE_STORE_CONF, ON_DISK)
    try:
        return run_stream(changed_copies(projects), handle, _checkpoint(root, "dedup"), available_now, "update")
    finally:
        spark.conf.set(STATE_STORE_CONF, before)


# --- language state ----------------------------------------------------------------

def language_handler(root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(U.numbered(LG.language_state(batch), batch_id), _path(root, "language_state"), batch_id)

    return handle


def stream_language_state(deduped: DataFrame, root: str, available_now: bool = True):
    """Store a mergeable language state per micro-batch of deduplicated rows."""
    return run_stream(deduped, language_handler(root), _checkpoint(root, "languages"), available_now)


def read_language_stats(spark: SparkSession, root: str) -> DataFrame:
    """Merge every stored language state into final statistics."""
    return LG.merge_language_state(U.read_language_state(spark, root))


# --- developer profiles ------------------------------------------------------------

def profiles_handler(root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(U.numbered(D.profile_state(batch), batch_id), _path(root, "developer_state"), batch_id)

    return handle


def stream_developer_profiles(deduped: DataFrame, root: str, available_now: bool = True):
    """Store mergeable per-(developer, language) state per micro-batch."""
    return run_stream(deduped, profiles_handler(root), _checkpoint(root, "profiles"), available_now)


def read_developer_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Merge the stored states into one numbered profile per developer."""
    return D.sort_profiles(D.finish_profiles(U.read_developer_state(spark, root))).select("position", *PROFILE_COLUMNS)


# --- daily stars -------------------------------------------------------------------

def daily_handler(root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(TS.daily_stars(batch), _path(root, "daily_stars"), batch_id)

    return handle


def stream_daily_stars(ledger: DataFrame, root: str, available_now: bool = True):
    """Store per-batch daily net sums; backdated rows land in their own day."""
    return run_stream(ledger, daily_handler(root), _checkpoint(root, "daily"), available_now)


def read_daily_stars(spark: SparkSession, root: str) -> DataFrame:
    """Finish the stored partial sums into the daily star table."""
    parts = read_batches(spark, _path(root, "daily_stars"), "date timestamp, daily_stars long")
    return TS.finish_daily_sums(parts)


# --- the whole cascade ---------------------------------------------------------------

def checked_deliveries(webhooks: DataFrame) -> DataFrame:
    """Ledger rows of star deliveries, each with the ``reason`` it is rejected for, or null."""
    return WH.delivery_fields(webhooks).select(
        F.lit("live").alias("feed"), "delivery_id", "received_at", "reason", *_star_columns()
    )


def _star_columns() -> list:
    starred_at, stars_added = event_star_columns()
    sender = [F.col(f"sender_{c}").alias(c) for c in ("login", "avatar_url", "repos_url")]
    return [starred_at, *sender, stars_added]


def checked_records(batches: DataFrame) -> DataFrame:
    """Posted ledger records, each with the ``reason`` it is rejected for, or null."""
    return LB.batch_records(batches).select(F.lit("posted").alias("feed"), "batch_id", "element", "reason", *LEDGER_COLUMNS)


def cascade_step(checked: DataFrame, listings: DataFrame, root: str, batch_id: int) -> None:
    """Take one micro-batch of checked rows through the whole cascade.

    The rows are parsed once, on their way into ``arrivals``. Ledger, quarantine and derived
    tables are written from there.
    """
    arrivals = checked.sparkSession.read.parquet(write_batch(checked, _path(root, "arrivals"), batch_id))
    rejects = {"star_event_rejects": ["delivery_id", "received_at", "reason"], "ledger_rejects": ["batch_id", "element", "reason"]}
    for table, columns in rejects.items():
        if columns[0] in arrivals.columns:
            rejected = arrivals.where(F.col("reason").isNotNull() & F.col(columns[0]).isNotNull())
            write_batch(rejected.select(*columns), _path(root, table), batch_id)
    valid = arrivals.where("reason IS NULL").select(*LEDGER_COLUMNS)
    ledger = arrivals.sparkSession.read.parquet(write_batch(valid, _path(root, "star_ledger"), batch_id, ["starred_at"]))
    U.add_ledger_rows(ledger, listings, root, batch_id)


def cascade_handler(root: str, listings: DataFrame):
    """foreachBatch body of the cascade: deliveries -> ledger -> projects -> all views."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        cascade_step(checked_deliveries(batch), listings, root, batch_id)

    return handle


def stream_star_analytics(webhooks: DataFrame, listings: DataFrame, root: str, available_now: bool = True):
    """One checkpointed stream from star deliveries to the ledger, the project rows
    and all four derived tables."""
    stored = store_listings(listings, root)
    return run_stream(webhooks, cascade_handler(root, stored), _checkpoint(root, "cascade"), available_now)


def backfilled_rows(spark: SparkSession, root: str) -> DataFrame:
    """The ledger rows that backfills leave below ``root``, as a stream."""
    path = _path(root, "backfilled")
    if not finished_loads(spark, path):  # a file stream needs a folder to watch
        append_table(spark.createDataFrame([], LEDGER), path, "none")
    rows = stream_files(spark, f"{path}/load_id=*", LEDGER)
    return rows.select(F.lit("backfilled").alias("feed"), F.lit(None).cast("string").alias("reason"), *LEDGER_COLUMNS)


def stream_all_feeds(webhooks: DataFrame, batches: DataFrame, listings: DataFrame, root: str, available_now: bool = True):
    """One checkpointed stream from every feed to the ledger, the project rows and all four derived tables.

    ``webhooks`` and ``batches`` are streams of deliveries and posted batches. Backfills join in
    by leaving their rows in the ``backfilled`` folder below ``root``, before or while the stream runs.
    """
    stored = store_listings(listings, root)
    feeds = [checked_deliveries(webhooks), checked_records(batches), backfilled_rows(webhooks.sparkSession, root)]
    checked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feeds)
    return run_stream(checked, lambda batch, batch_id: cascade_step(batch, stored, root, batch_id), _checkpoint(root, "all_feeds"), available_now)


# --- compaction --------------------------------------------------------------------

def _daily_merge(parts: DataFrame) -> DataFrame:
    return parts.groupBy("date").agg(F.sum("daily_stars").cast("long").alias("daily_stars"))


# A snapshot's states carry the least number, so that later replacements still apply to them.
def _merged_languages(parts: DataFrame) -> DataFrame:
    return U.numbered(LG.combine_language_state(U.in_force(parts, "language")), -1)


def _merged_developers(parts: DataFrame) -> DataFrame:
    return U.numbered(D.merge_profile_state(U.in_force(parts, "stargazer_login")), -1)


# How each table's parts fold into a snapshot: None keeps rows as they are.
COMPACTION = {
    "arrivals": None,
    "star_ledger": None,
    "star_event_rejects": None,
    "ledger_rejects": None,
    "stargazer_projects": None,
    "projects_deduped": P.dedup_projects,
    "language_state": _merged_languages,
    "developer_state": _merged_developers,
    "daily_stars": _daily_merge,
}


def compact_pipeline(spark: SparkSession, root: str, through: int) -> list[str]:
    """Snapshot every table of a pipeline root up to committed batch ``through``.

    Returns the snapshot folders written; tables with nothing written are skipped.
    """
    written = []
    for table, merge in COMPACTION.items():
        path = _path(root, table)
        try:
            written.append(compact_batches(spark, path, through, merge))
        except FileNotFoundError:
            continue
    return written
