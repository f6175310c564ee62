"""Connected components of a table of links, by hanging neighbours onto the least one.

Each task first joins the links that it reads itself, so that only one link for each of its
nodes is left. Then in each round every node hangs its neighbours onto the least among them
and itself, until every component is one star around its least node. Nothing is gathered on
the driver or in one task. The least neighbours are stored before links join them, so that
adaptive execution can split the join where one node holds many links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asterion.llm.storage import stored

#: Links that a task joins at once; it joins more of them part by part.
LINKS_AT_ONCE = 1 << 20


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links as one star for each component: every other node with its least node.

    A node that is only linked to itself keeps that link.
    """
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    least = np.arange(len(nodes))
    while (least[left] != least[right]).any():
        x, y = least[left], least[right]
        np.minimum.at(least, np.maximum(x, y), np.minimum(x, y))
        while (least[least] != least).any():
            least = least[least]
    keep = least != np.arange(len(nodes))
    keep[left[left == right]] = True
    return nodes[keep], nodes[least[keep]]


def _joined_by_task(links: DataFrame) -> DataFrame:
    """The links (a, b) with those that one task reads joined to stars."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def joined() -> pa.RecordBatch:
            a, b = (np.concatenate([batch[c].to_numpy() for batch in waiting]) for c in "ab")
            return pa.record_batch([pa.array(x) for x in stars(a, b)], names=["a", "b"])

        for batch in batches:
            waiting.append(batch)
            if sum(x.num_rows for x in waiting) >= LINKS_AT_ONCE:
                yield joined()
                waiting.clear()
        if waiting:
            yield joined()

    return links.select(F.col("a").cast("long"), F.col("b").cast("long")).mapInArrow(join, "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its least node.

    Links may repeat, run either way or join a node to itself; a node whose only link is to
    itself is a component of its own. No links give no rows. The result is a stored table.
    """
    while True:
        links = stored(_joined_by_task(links), "links")
        both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l")).select("l.*")
        # A node has its place if it is the least of its neighbours or has one neighbour only, which is less.
        least, most = F.min("b"), F.max(F.nullif("b", "a"))
        nodes = both.groupBy("a").agg(F.least("a", least).alias("least"), ((least >= F.col("a")) | (least == most)).alias("placed"))
        nodes = stored(nodes, "least_neighbours")
        if nodes.where("not placed").isEmpty():
            return nodes.select(F.col("a").alias("node"), F.col("least").alias("component"))
        links = stored(both.join(nodes, "a").where("b <> least or a = b").select(F.col("b").alias("a"), F.col("least").alias("b")), "links")
