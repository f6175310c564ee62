"""Replay-safe micro-batch tables, without deleting anything.

Each attempt at a micro-batch writes a new ``batch_id=<N>/attempt=<version>``
folder. Readers take only the newest attempt of every batch, so a replayed batch
(same id after a failure or restart) supersedes its earlier attempt instead of
adding to it, and a failed attempt that never committed is simply not there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from asterion.sources.tables import latest_versions, new_version

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"


def write_batch(df: DataFrame, path: str, batch_id, sort_by: list[str] | None = None) -> str:
    """Write one attempt at a micro-batch's rows of a table; returns the folder written."""
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    folder = f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}/{ATTEMPT_COLUMN}={new_version()}"
    out.write.mode("errorifexists").parquet(folder)
    return folder


SNAPSHOTS = "_snapshots"


def _latest_snapshot(spark: SparkSession, root: str) -> tuple[int, str] | None:
    found = latest_versions(spark, f"{root}/{SNAPSHOTS}", "v", within="upto")
    if not found:
        return None
    upto = max(found, key=int)
    return int(upto), f"{root}/{SNAPSHOTS}/upto={upto}/v={found[upto]}"


def read_batches(spark: SparkSession, path: str, schema=None, before: int | None = None) -> DataFrame:
    """The newest attempt of every micro-batch of a table (only ids below ``before``).

    When the table has been compacted, the newest snapshot stands in for the
    batches it covers (unless ``before`` cuts into them: then the covered
    attempts, which are never deleted, are read instead). Returns an empty frame
    of ``schema`` when nothing was written yet.
    """
    root = path.rstrip("/")
    newest = latest_versions(spark, root, ATTEMPT_COLUMN, within=BATCH_COLUMN)
    snapshot = _latest_snapshot(spark, root)
    if snapshot is not None and before is not None and before <= snapshot[0]:
        snapshot = None
    covered = snapshot[0] if snapshot else -1
    folders = [snapshot[1]] if snapshot else []
    folders += [
        f"{root}/{BATCH_COLUMN}={b}/{ATTEMPT_COLUMN}={a}"
        for b, a in sorted(newest.items())
        if (before is None or (b.isdigit() and int(b) < before))
        and not (b.isdigit() and int(b) <= covered)
    ]
    if not folders:
        if schema is None:
            raise FileNotFoundError(f"no micro-batch written under {path}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*folders)


def run_stream(stream: DataFrame, handler, checkpoint: str, available_now: bool = True, output_mode: str = "append"):
    """Start ``stream`` with ``handler`` as its ``foreachBatch`` and the given checkpoint.

    With ``available_now`` the query processes everything available and stops;
    the call then waits for it and re-raises any failure.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def compact_batches(spark: SparkSession, path: str, through: int, merge=None) -> str:
    """Fold every committed micro-batch up to ``through`` into one snapshot.

    ``merge`` turns the union of the covered parts into an equivalent, smaller
    frame (for mergeable states: the merged state; for row tables: None keeps
    the rows). Later readers open one snapshot instead of one folder per batch.
    Only pass a ``through`` whose batch has committed; nothing is deleted.
    """
    root = path.rstrip("/")
    parts = read_batches(spark, root, before=through + 1)
    data = merge(parts) if merge else parts
    folder = f"{root}/{SNAPSHOTS}/upto={through:012d}/v={new_version()}"
    data.write.mode("errorifexists").parquet(folder)
    return folder
