"""Equi-joins that stay balanced when one key holds a large share of the rows.

A plain hash join sends every row of a key to one task. When a key is hot (a
bot account starring hundreds of times and owning hundreds of repositories),
that task does most of the work. ``salted_join`` finds the hot keys of the
probe side with one partial aggregation, spreads each hot key's probe rows over
several salts by a deterministic hash of the row, and copies the matching build
rows once per salt. Cold keys join as usual. The result is the same multiset as
the plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Probe rows per salt for a hot key.
ROWS_PER_SALT = 200_000


def hot_keys(df: DataFrame, key: str, rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Keys of ``df`` with more than ``rows_per_salt`` rows and their salt count."""
    counts = df.groupBy(F.col(key).alias("_hot_key")).count().where(F.col("count") > rows_per_salt)
    return counts.select("_hot_key", F.ceil(F.col("count") / F.lit(rows_per_salt)).cast("int").alias("_salts"))


def salted_join(
    probe: DataFrame,
    build: DataFrame,
    probe_key: str,
    build_key: str,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    extra_on: list[tuple[str, str]] | None = None,
) -> DataFrame:
    """``probe JOIN build ON probe[probe_key] = build[build_key]`` with hot keys salted.

    ``extra_on`` adds more (probe column, build column) equalities. ``how`` is
    ``inner`` or ``left`` (probe side kept). Both sides keep all their columns;
    build column names must differ from probe column names.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    hot = hot_keys(probe, probe_key, rows_per_salt)
    row_hash = F.xxhash64(*[F.col(c) for c in probe.columns])
    p = (
        probe.join(hot, probe[probe_key] == hot["_hot_key"], "left")
        .withColumn(
            "_salt",
            F.when(F.col("_salts").isNull(), F.lit(0))
            .otherwise(F.pmod(row_hash, F.col("_salts")))
            .cast("int"),
        )
        .drop("_hot_key", "_salts")
    )
    b = (
        build.join(hot, build[build_key] == hot["_hot_key"], "left")
        .withColumn(
            "_salt",
            F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - F.lit(1))),
        )
        .drop("_hot_key", "_salts")
        .withColumnRenamed("_salt", "_bsalt")
    )
    cond = (p[probe_key] == b[build_key]) & (p["_salt"] == b["_bsalt"])
    for pc, bc in extra_on or []:
        cond = cond & (p[pc] == b[bc])
    return p.join(b, cond, how).drop("_salt", "_bsalt")


def keyed_join(
    probe: DataFrame,
    build: DataFrame,
    probe_key: str,
    build_key: str,
    how: str = "inner",
    extra_on: list[tuple[str, str]] | None = None,
) -> DataFrame:
    """Join on differently named keys where the build side has one row per key.

    No hint is given: adaptive execution measures both sides, broadcasts a small build
    side and splits hot keys of the probe side.
    """
    cond = probe[probe_key] == build[build_key]
    for pc, bc in extra_on or []:
        cond = cond & (probe[pc] == build[bc])
    return probe.join(build, cond, how)
