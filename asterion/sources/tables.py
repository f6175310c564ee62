"""Stored tables: scan inputs, append base tables, (re)build derived tables.

Nothing here deletes files. Base tables are append-only: each append lands in
its own ``load_id=<id>`` folder, written once (task retries are absorbed by
Spark's commit protocol, so a load is either wholly there or absent). A derived
table is replaced by writing a new ``build=<version>`` folder and pointing the
catalog entry and readers at the newest build; earlier builds are left to the
storage's retention rules.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from asterion.config import table_path

LOAD_COLUMN = "load_id"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the stored input table ``name`` from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


@contextmanager
def kept(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` kept in memory and on disk for as long as the block runs, so that several writes work it out once."""
    df = df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def evenly_dealt(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` dealt anew to tasks of even size, by ``columns``.

    A join that gives many rows for each of its input leaves them all in the task that read
    the input. Dealt anew, they are sorted and stored in the same memory however many there are.
    """
    return df.hint("rebalance", *columns)


def append_table(
    df: DataFrame,
    path: str,
    load_id: str | int,
    sort_by: list[str] | None = None,
) -> str:
    """Append ``df`` to the base table at ``path`` as load ``load_id``.

    Returns the folder written. Rows are sorted within each file by ``sort_by``
    so that later range filters can skip row groups.
    """
    out = f"{path.rstrip('/')}/{LOAD_COLUMN}={load_id}"
    writer_df = df.sortWithinPartitions(*sort_by) if sort_by else df
    (writer_df.write.mode("errorifexists")
     .option("parquet.block.size", 64 * 1024 * 1024)
     .parquet(out))
    return out


def scan_table(spark: SparkSession, path: str, loads: list | None = None) -> DataFrame:
    """Read a base table written by :func:`append_table`, optionally only some loads.

    With ``loads`` only those folders are listed and read. The ``load_id``
    folder column is never returned.
    """
    root = path.rstrip("/")
    if loads is not None:
        return spark.read.parquet(*[f"{root}/{LOAD_COLUMN}={x}" for x in loads])
    return spark.read.option("basePath", root).parquet(root).drop(LOAD_COLUMN)


def new_version() -> str:
    """A folder version that sorts by creation time and never repeats."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_versions(spark: SparkSession, path: str, level: str, within: str | None = None) -> dict[str, str]:
    """Newest ``<level>=<version>`` folder under each ``<within>=<key>`` folder of ``path``.

    Returns ``{key: version}``; the key is ``""`` when ``within`` is None. A version counts
    once its write has ended, which Spark marks with a ``_SUCCESS`` file. Only folders are
    listed. A missing ``path`` has no versions; any other error is raised.
    """
    root = path.rstrip("/") + (f"/{within}=*" if within else "")
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{level}=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(pattern) or []
    newest: dict[str, str] = {}
    for status in found:
        folder = status.getPath().getParent()
        version = folder.getName().partition("=")[2]
        key = folder.getParent().getName().partition("=")[2] if within else ""
        newest[key] = max(version, newest.get(key, ""))
    return newest


def finished_loads(spark: SparkSession, path: str) -> list[str]:
    """Ids of the loads of a base table whose write has ended; none for a missing ``path``."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{LOAD_COLUMN}=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(pattern) or []
    return sorted(status.getPath().getParent().getName().partition("=")[2] for status in found)


def materialize_view(
    df: DataFrame,
    path: str,
    order_by: list[str] | None = None,
    name: str | None = None,
    global_order: bool = False,
) -> DataFrame:
    """Make ``df`` the newest build of the derived table at ``path``; return it, read back.

    ``global_order`` sorts the whole table (for small, aggregated views whose
    readers expect stored order); otherwise rows are sorted within files only,
    which needs no extra shuffle. Input that is already range-partitioned on
    ``order_by`` (as numbered profiles are) is stored in global order either way. With ``name`` the table is also registered in
    the session catalog, so ``drop_view`` can remove it from there.
    """
    spark = df.sparkSession
    if order_by:
        df = df.orderBy(*order_by) if global_order else df.sortWithinPartitions(*order_by)
    build = f"{path.rstrip('/')}/build={new_version()}"
    df.write.mode("errorifexists").parquet(build)
    if name:
        if spark.catalog.tableExists(name):  # repointed in one step, so readers always find the table
            spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{build}'")
            spark.catalog.refreshTable(name)
        else:
            spark.catalog.createTable(name, path=build, source="parquet")
    out = spark.read.parquet(build)
    return out.orderBy(*order_by) if order_by and global_order else out


def read_view(spark: SparkSession, path: str) -> DataFrame:
    """The newest build of the derived table at ``path``."""
    newest = latest_versions(spark, path, "build")
    if not newest:
        raise FileNotFoundError(f"no build of a derived table under {path}")
    return spark.read.parquet(f"{path.rstrip('/')}/build={newest['']}")


def drop_view(spark: SparkSession, name: str) -> None:
    """Drop a derived table from the session catalog.

    The table is registered as external, so its builds are left in place for the
    storage's own retention rules.
    """
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read the stored table ``name`` of a data folder as a stream of its files."""
    path = table_path(data_dir, name)
    # As a pattern the path covers a table stored as one file and one stored as a folder of files.
    folder, _, file = path.rpartition("/")
    return stream_files(spark, f"{folder}/{{{file}}}", spark.read.parquet(path).schema, files_per_batch)


def stream_files(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Read a folder of Parquet files as a stream, ``files_per_batch`` files per micro-batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
