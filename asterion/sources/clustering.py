"""Merge the many small loads of a base table into few files, each close in time and key.

Rows are dealt to a grid of cells, by time one way and by key the other, with about as many
rows in each row or column of the grid. The cells are stored along a Z-shaped curve, so that
neighbours share a file. A filter on a time or on a key then finds it in few files, and
Parquet's own statistics skip the others.

A merge never touches the loads. It writes all rows once more as a new build beside them,
after a note of the loads that the build covers. Readers take the newest finished build and
the loads that it doesn't cover, so they see every row once at any moment, and a merge that
was cut short is simply not there.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from asterion.sources.tables import LOAD_COLUMN, finished_loads, latest_versions, new_version

ROWS_PER_FILE = 4_000_000
#: Rows that the borders of the grid are taken from. They decide about file sizes only.
BORDER_ROWS = 20_000


def _parts(spark: SparkSession, path: str) -> tuple[str | None, list[str], list[str]]:
    """The newest finished build of a table, the loads that it covers, and all others."""
    build = latest_versions(spark, f"{path}_clustered", "build").get("")
    noted = spark.read.parquet(f"{path}_clustered_loads/build={build}").collect() if build else []
    covered = {r[LOAD_COLUMN] for r in noted}
    return build, sorted(covered), [load for load in finished_loads(spark, path) if load not in covered]


def scan_clustered(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a base table, merged or not."""
    path = path.rstrip("/")
    build, _, others = _parts(spark, path)
    folders = [f"{path}_clustered/build={build}"] if build else []
    return spark.read.parquet(*folders, *[f"{path}/{LOAD_COLUMN}={load}" for load in others])


def _place(value: Column, borders: list) -> Column:
    """How many of the ``borders`` lie at or below ``value``."""
    return sum((F.when(value >= F.lit(border), 1).otherwise(0) for border in borders), F.lit(0))


def _cell(rows: DataFrame, columns: tuple[str, str], bits: int) -> Column:
    """Place on the curve: the bits of a row's place by both columns in turn."""
    share = min(1.0, BORDER_ROWS / max(1, rows.count()))
    sample = rows.select(*columns).sample(share, seed=1).collect()
    cell = F.lit(0)
    for turn, column in enumerate(columns):
        values = sorted(r[column] for r in sample if r[column] is not None)
        borders = sorted({values[len(values) * i >> bits] for i in range(1, 1 << bits)}) if values else []
        place = _place(F.col(column), borders)
        for bit in range(bits):
            cell = cell + F.shiftleft(F.shiftright(place, bit).bitwiseAND(1), 2 * bit + 1 - turn)
    return cell


def cluster_loads(spark: SparkSession, path: str, time_col: str, key_col: str, rows_per_file: int = ROWS_PER_FILE) -> list[str]:
    """Merge all finished loads of the base table at ``path``; returns the ids of those that no build covered before.

    Without new loads nothing is written.
    """
    path = path.rstrip("/")
    _, covered, others = _parts(spark, path)
    if not others:
        return []
    rows = scan_clustered(spark, path)
    files = max(1, math.ceil(rows.count() / rows_per_file))
    version = new_version()
    note = spark.createDataFrame([(load,) for load in [*covered, *others]], f"{LOAD_COLUMN} string")
    note.coalesce(1).write.parquet(f"{path}_clustered_loads/build={version}")
    bits = math.ceil(math.log2(files) / 2)
    placed = rows.withColumn("_cell", _cell(rows, (time_col, key_col), bits))
    dealt = placed.repartitionByRange(files, "_cell", time_col, key_col).sortWithinPartitions("_cell", key_col, time_col)
    dealt.drop("_cell").write.parquet(f"{path}_clustered/build={version}")
    return others
