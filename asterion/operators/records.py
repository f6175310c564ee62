"""Apply a user's record function to every row, on a batch or a stream.

The function receives one record as a dict and returns a dict, a list of dicts,
or None. Records travel to Python in Arrow batches, so the per-record call is the
only row-at-a-time step. Values arrive as plain Python ones: a null is None, whole
numbers keep all their digits, times carry their zone, and maps are dicts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def map_records(
    df: DataFrame,
    fn: Callable[[dict], dict | list[dict] | None],
    schema: T.StructType | str,
) -> DataFrame:
    """Map each record of ``df`` to zero, one or several records of ``schema``.

    A field that a returned record lacks is null; one that ``schema`` lacks is ignored."""
    out_schema = schema if isinstance(schema, T.StructType) else df.sparkSession.createDataFrame([], schema).schema
    kinds = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[dict] = []
            for rec in batch.to_pylist(maps_as_pydicts="strict"):
                res = fn(rec)
                if res is None:
                    continue
                out.extend(res if isinstance(res, list) else [res])
            yield pa.RecordBatch.from_pylist(out, schema=kinds)

    return df.mapInArrow(run, out_schema)
