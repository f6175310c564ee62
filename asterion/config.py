"""Session conventions shared by every job.

Times are UTC everywhere: day, week and month buckets are UTC calendar periods.
Stored tables live under a shared folder. The folder is read from the session's
``spark.checkpoint.dir`` (or ``asterion.warehouse.dir`` when a caller wants a
different root), so that executors on every host see the same files and lineage
can be cut by writing a table rather than by holding data in memory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "asterion.warehouse.dir"


def prepare_session(spark: SparkSession) -> None:
    """Session settings every job relies on.

    The time zone is pinned to UTC so calendar buckets are UTC periods, and
    written timestamps use the Parquet microsecond type, whose min/max
    statistics let later time-range filters skip row groups (the legacy INT96
    type gets no filter pushdown).
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names for this session."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir (or "
            f"{WAREHOUSE_CONF}) to a location every executor can reach."
        )
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for stored base and derived tables."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/asterion"


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return f"{warehouse_root(spark)}/{job}/{uuid.uuid4().hex}"


def table_path(sf_dir: str, name: str) -> str:
    """Location of a stored input table inside a data folder."""
    return f"{sf_dir.rstrip('/')}/{name}.parquet"
