"""Pack documents into fixed-length training sequences, best fit first.

Only the number of pieces of each length decides how well they pack, and there are at
most ``capacity`` lengths. So one small histogram is packed centrally, and every piece
then looks up its place by its length and its number among the pieces of that length:

* pieces above a third of the capacity share a sequence with at most one other such
  piece: the longest one left takes the longest partner that still fits;
* shorter pieces, longest first, go where they leave the smallest gap.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from asterion.llm.storage import stored
from asterion.llm.token_ids import default_tokenizer, word_encoder

CAPACITY = 2048
SEPARATOR = np.zeros(1, "<u4").tobytes()

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, number long"


@dataclass(frozen=True)
class Run:
    """``count`` pieces of one length: the first goes to ``sequence``, each next one to the next sequence."""

    length: int
    count: int
    sequence: int
    offset: int


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Place ``counts[length]`` pieces of every length; the runs of a length come in piece order."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    third = capacity // 3
    runs: list[Run] = []
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by free room: (first sequence, how many)
    used = 0
    for length in range(capacity, third, -1):
        while left[length]:
            partners = np.flatnonzero(left[third + 1 : min(length, capacity - length) + 1])
            partner = third + 1 + int(partners[-1]) if len(partners) else 0
            if partner == length:
                count = max(1, int(left[length]) // 2)
                partner = partner if left[length] > 1 else 0
                if not partner and len(partners) > 1:
                    partner = third + 1 + int(partners[-2])
            else:
                count = int(min(left[length], left[partner])) if partner else int(left[length])
            runs.append(Run(length, count, used, 0))
            left[length] -= count
            if partner:
                runs.append(Run(partner, count, used, length))
                left[partner] -= count
            gaps[capacity - length - partner].append((used, count))
            used += count
    for length in range(third, 0, -1):
        room = length
        while left[length]:
            while room <= capacity and not gaps[room]:
                room += 1
            if room > capacity:  # open as many sequences as the rest of this length fills
                count = -(-int(left[length]) // (capacity // length))
                gaps[capacity].append((used, count))
                used += count
                room = capacity
            first, free = gaps[room].pop()
            count = min(free, int(left[length]))
            if count < free:
                gaps[room].append((first + count, free - count))
            runs.append(Run(length, count, first, capacity - room))
            left[length] -= count
            gaps[room - length].append((first, count))
            room = length
    return runs


def cut_pieces(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, capacity: int) -> DataFrame:
    """Encode every text and cut those longer than ``capacity``; the first piece takes what is over."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = word_encoder(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch[0].to_pylist(), batch[1], strict=True):
                ids = encoder.encode(text.as_py() or "") + SEPARATOR
                total = len(ids) // 4
                start, end = 0, total % capacity or capacity
                for piece in range(-(-total // capacity)):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end]), task, int(seen[end - start])))
                    seen[end - start] += 1
                    start, end = end, end + capacity
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[f"c{i}" for i in range(7)])

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(cut, PIECES)


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
    capacity: int = CAPACITY,
) -> DataFrame:
    """One row per piece with its place: ``sequence_id`` and ``offset``.

    A document is its token ids followed by id 0, so a null or empty text is one piece of
    length 1. Sequences hold no gaps before their last piece. Repeated rows are packed as
    often as they occur. Further columns: ``doc_id``, ``piece`` (from 0), ``start`` (ids of
    the document before the piece), ``length`` and ``ids_crc32`` (of the piece's
    little-endian unsigned 32-bit ids).
    """
    spark = docs.sparkSession
    pieces = stored(cut_pieces(docs, id_col, text_col, tokenizer or default_tokenizer(), capacity), "pieces")
    per_task = stored(pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("count")), "piece_counts")
    counts = {r["length"]: r["count"] for r in per_task.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    by_length: dict[int, list[Run]] = {}
    for run in plan_sequences(counts, capacity):
        by_length.setdefault(run.length, []).append(run)
    ends = {n: np.cumsum([r.count for r in runs]) for n, runs in by_length.items()}
    places = {n: np.array([(r.sequence, r.offset) for r in runs]) for n, runs in by_length.items()}
    plan = spark.sparkContext.broadcast((ends, places))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends, places = plan.value
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            sequence, offset = np.empty_like(length), np.empty_like(length)
            for n in np.unique(length).tolist():
                at = np.flatnonzero(length == n)
                run = np.searchsorted(ends[n], number[at], "right")
                first, offset[at] = places[n][run].T
                sequence[at] = first + number[at] - np.concatenate([[0], ends[n]])[run]
            columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.record_batch([*columns, pa.array(sequence), pa.array(offset)], names=[f"c{i}" for i in range(7)])

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = per_task.select("task", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    numbered = pieces.join(first, ["task", "length"]).withColumn("number", F.col("number") + F.col("first"))
    return numbered.drop("task", "first").mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
