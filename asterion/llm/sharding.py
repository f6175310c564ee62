"""Deal documents to shards on a hash ring, with the same number of rows in each.

Every shard has many places on the ring, and a document belongs to the next place
clockwise from the hash of its id. A shard holds its share of the rows and no more: what it
has no room for goes on clockwise to the next shard with room. So a shard more or less
moves few documents, while no shard has more than one row above another.

Who goes where depends only on how many documents hash to each arc of the ring. There is a
fixed number of arcs, so their counts are dealt centrally, and every document looks up its
shard by its arc and its number in it.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from asterion.llm.storage import stored

SHARDS = 16
PLACES = 256
ARC_BITS = 16
RUNS = "arc int, first long, last long, shard int, slot long"


def ring(shards: int, places: int = PLACES) -> list[tuple[int, int]]:
    """(arc, shard) of every place on the ring, clockwise. A shard's places never depend on the others."""

    def arc(shard: int, place: int) -> int:
        return int.from_bytes(hashlib.blake2b(f"{shard}/{place}".encode(), digest_size=8).digest()) >> (64 - ARC_BITS)

    return sorted((arc(shard, place), shard) for shard in range(shards) for place in range(places))


def deal_arcs(counts: dict[int, int], shards: int = SHARDS) -> list[tuple[int, int, int, int, int]]:
    """Runs (arc, first, last, shard, slot): rows ``first`` to ``last`` of an arc, by number, go to
    ``shard``, the first of them to ``slot`` there."""
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    size = list(room)
    places = ring(shards)
    starts = [arc for arc, _ in places]
    waiting = [(arc, 0, counts[arc], bisect_left(starts, arc)) for arc in sorted(counts)]
    runs = []
    while waiting:  # all documents knock at their own shard before any goes on
        onward = []
        for arc, first, rows, place in waiting:
            shard = places[place % len(places)][1]
            taken = min(rows, room[shard])
            if taken:
                runs.append((arc, first, first + taken - 1, shard, size[shard] - room[shard]))
                room[shard] -= taken
            if rows > taken:
                onward.append((arc, first + taken, rows - taken, place + 1))
        waiting = onward
    return runs


def shard_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``law``, ``shard``, ``slot`` (its place in the shard, from 0), ``grown_shard``.

    ``law`` is ``rows``: the shards' numbers of rows differ by one at most. ``grown_shard`` is
    null, as a further shard also shifts a few documents among the others. A null text counts as
    empty. Rows that repeat an id start at the same shard and each take a slot of their own; the
    null id is an id like any other. Other columns are ignored, and no documents give no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    place = F.xxhash64(F.col(id_col))
    rows = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            place.alias("place"),
            F.shiftrightunsigned(place, 64 - ARC_BITS).cast("int").alias("arc"),
        ),
        "ring_places",
    )
    runs = deal_arcs({r["arc"]: r["count"] for r in rows.groupBy("arc").count().collect()}, shards)
    order = Window.partitionBy("arc").orderBy("place", "doc_id", "text_crc32", "size")
    numbered = rows.withColumn("number", F.row_number().over(order) - 1)
    plan = F.broadcast(docs.sparkSession.createDataFrame(runs, RUNS))  # at most a few runs for each of 2**ARC_BITS arcs
    return numbered.join(plan, (numbered["arc"] == plan["arc"]) & F.col("number").between(F.col("first"), F.col("last"))).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        (F.col("slot") + F.col("number") - F.col("first")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
