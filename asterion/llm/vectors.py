"""Vectors of whole numbers, and sums over them that are exact at any number of tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Whole numbers that one unit of a component is cut into.
STEPS = 256


def whole_vectors(embeddings: DataFrame, vector_col: str, largest: int, **keep: Column) -> DataFrame:
    """The columns ``keep`` and ``x``: every component c as floor(256 * c).

    Rows whose vector is null or empty, or holds null or non-finite components, are left
    out. Whole numbers beyond ``largest`` either way are held there. Raises ValueError
    where the vectors left differ in length.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = (F.size(vector) > 0) & ~F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    limit = F.lit(float(largest))
    whole = F.transform(vector, lambda c: F.floor(F.greatest(-limit, F.least(limit, c * F.lit(float(STEPS))))))
    return embeddings.where(F.coalesce(usable, F.lit(False))).select(*[c.alias(name) for name, c in keep.items()], whole.alias("x"))


def vector_length(vectors: DataFrame) -> int:
    """The one length of the vectors ``x``; 0 where there are none."""
    least, most = vectors.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    if least != most:
        raise ValueError(f"vectors must have one length, found {least} to {most} components")
    return most or 0


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as a matrix with one row each."""
    return np.asarray(column.flatten()).reshape(len(column), -1)


def add_up(df: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], whole: bool = True) -> list:
    """Sum of the flat arrays that ``part`` gives for the batches of ``df``; empty without rows.

    Every task adds up its own batches first, and Spark adds up the tasks: as exact whole
    numbers of up to 38 digits, or as doubles. Only the sums reach the driver.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = part(batch) if total is None else total + part(batch)
        if total is not None:
            values = pa.array([Decimal(int(v)) for v in total], pa.decimal128(38, 0)) if whole else pa.array(total, pa.float64())
            yield pa.record_batch([pa.array(np.arange(len(total)), pa.int32()), values], names=["place", "value"])

    kind = "decimal(38,0)" if whole else "double"
    sums = df.mapInArrow(add, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).collect()
    return [int(r["value"]) if whole else r["value"] for r in sorted(sums, key=lambda r: r["place"])]
