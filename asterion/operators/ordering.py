"""Global row numbering without funnelling every row through one task.

``row_number()`` over an unpartitioned window moves the whole input into a
single task. ``add_position`` instead range-partitions and sorts on the key, lets Spark
number the rows of each partition, and adds to each partition the number of rows
in those before it. Rows stay in order across partitions, so files written from
them are in order too. Only one row per range (a few hundred at most) is
combined centrally, so the step scales with the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def add_position(df: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """Add ``name`` = 1, 2, 3 ... in ``order`` (which must be a strict total order)."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # The checkpoint fixes every row's range: planned twice, the exchange could sample other bounds.
    ranged = (
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_range", F.shiftright("_id", 33))
    )
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_range", (F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")).alias("_offset"))
    # One row per range partition: bounded by the partition count, safe to broadcast.
    numbered = ranged.join(F.broadcast(offsets), "_range")
    local = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return numbered.withColumn(name, (F.col("_offset") + local).cast("long")).drop("_range", "_id", "_offset")


def top_k(df: DataFrame, order: list[Column | str], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    head = df.orderBy(*order_cols).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order_cols)).cast("long"))
