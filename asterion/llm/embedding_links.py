"""Link embeddings above a cosine threshold, exactly, by dual traversal of cover trees.

On the unit sphere a cosine of at least t means a distance of at most sqrt(2 - 2t).
Equal vectors are counted once. The rest are dealt to blocks of bounded size, and every
block gets a cover tree: levels of centres with halving radii, each centre covering its
children. Two blocks are compared from the top down. A pair of nodes is dropped when
even their nearest members must lie too far apart, and taken whole when their farthest
members are near enough; only the pairs between are compared vector by vector.

A block pair reports the number of partners of each vector and links that connect the
same vectors as all its pairs do, so a large cluster never turns into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asterion.llm.components import connected_components
from asterion.llm.storage import stored

COSINE = 0.95
BLOCK_ROWS = 6000
RADII = (0.5, 0.25, 0.125)
#: Distances this close to a bound are settled by comparing vectors.
SLACK = 1e-6
ROWS_AT_ONCE = 1024


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between unit vectors."""
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


def cover_levels(vectors: np.ndarray) -> np.ndarray:
    """For every level the centre that covers each vector; centres of a level are centres of all finer ones."""
    levels = np.empty((len(RADII), len(vectors)), np.int32)
    centres = np.zeros(0, np.int64)
    for level, radius in enumerate(RADII):
        covered = np.full(len(vectors), -1)
        covered[centres] = centres
        for at in range(0, len(vectors), ROWS_AT_ONCE):
            rows = np.arange(at, min(at + ROWS_AT_ONCE, len(vectors)))
            if len(centres):
                far = distances(vectors[rows], vectors[centres])
                nearest = far.argmin(1)
                near = (far[np.arange(len(rows)), nearest] <= radius) & (covered[rows] < 0)
                covered[rows[near]] = centres[nearest[near]]
            rows = rows[covered[rows] < 0]
            inner = distances(vectors[rows], vectors[rows]) <= radius
            new = []
            for i, row in enumerate(rows):
                if covered[row] < 0:
                    new.append(row)
                    free = inner[i] & (covered[rows] < 0)
                    covered[rows[free]] = row
                    covered[row] = row
            centres = np.concatenate([centres, np.array(new, np.int64)])
        levels[level] = covered
    for level in range(len(RADII) - 2, -1, -1):  # a node's members are those of its children
        levels[level] = levels[level][levels[level + 1]]
    return levels


@dataclass
class Node:
    """A centre with the rows it covers and the distance of the farthest."""

    centre: int
    radius: float
    rows: np.ndarray


def nodes_of(vectors: np.ndarray, covered: np.ndarray, rows: np.ndarray) -> list[Node]:
    """The nodes of one level among ``rows``."""
    order = rows[np.argsort(covered[rows], kind="stable")]
    groups = np.split(order, np.flatnonzero(np.diff(covered[order])) + 1) if len(order) else []
    nodes = []
    for group in groups:
        centre = int(covered[group[0]])
        radius = float(distances(vectors[group], vectors[[centre]]).max()) if len(group) > 1 else 0.0
        nodes.append(Node(centre, radius, group))
    return nodes


class Links:
    """Counts partners and keeps the links that joined two groups of rows."""

    def __init__(self, rows: int, weights: np.ndarray):
        self.partners, self.weights = np.zeros(rows, np.int64), weights
        self.group, self.joined = np.arange(rows), []

    def join(self, row: int, others: np.ndarray) -> None:
        for group in np.unique(self.group[others]).tolist():
            if group != self.group[row]:
                self.joined.append((row, int(others[self.group[others] == group][0])))
                self.group[self.group == group] = self.group[row]

    def add(self, a: np.ndarray, b: np.ndarray, linked: np.ndarray | None = None) -> None:
        """Link rows ``a`` with rows ``b``, all of them or where ``linked`` says so."""
        if linked is None:
            self.partners[a] += self.weights[b].sum()
            self.partners[b] += self.weights[a].sum()
            self.join(int(a[0]), b)
            self.join(int(b[0]), a)
            return
        self.partners[a] += linked @ self.weights[b]
        self.partners[b] += self.weights[a] @ linked
        for i in np.flatnonzero(linked.any(1)):
            self.join(int(a[i]), b[linked[i]])


def compare(vectors: np.ndarray, levels: np.ndarray, left: np.ndarray, right: np.ndarray, cosine: float, found: Links, same: bool) -> None:
    """Traverse the trees of the rows ``left`` and ``right`` together."""
    reach = float(np.sqrt(2 - 2 * cosine))

    def visit(level: int, a_rows: np.ndarray, b_rows: np.ndarray, same: bool) -> None:
        if level == len(RADII) or len(a_rows) * len(b_rows) <= 64:
            for at in range(0, len(a_rows), ROWS_AT_ONCE):
                part = a_rows[at : at + ROWS_AT_ONCE]
                linked = vectors[part] @ vectors[b_rows].T >= cosine
                if same:  # each pair once
                    linked &= part[:, None] < b_rows[None, :]
                found.add(part, b_rows, linked)
            return
        a_nodes = nodes_of(vectors, levels[level], a_rows)
        b_nodes = a_nodes if same else nodes_of(vectors, levels[level], b_rows)
        b_centres, b_radii = vectors[[n.centre for n in b_nodes]], np.array([n.radius for n in b_nodes])
        for at in range(0, len(a_nodes), ROWS_AT_ONCE):
            part = a_nodes[at : at + ROWS_AT_ONCE]
            apart = distances(vectors[[n.centre for n in part]], b_centres)
            bounds = np.array([n.radius for n in part])[:, None] + b_radii[None, :]
            for i, j in zip(*np.nonzero(apart - bounds <= reach + SLACK), strict=True):
                if same and at + i > j:
                    continue
                a, b, own = part[i], b_nodes[j], same and at + i == j
                if not own and apart[i, j] + bounds[i, j] <= reach - SLACK:
                    found.add(a.rows, b.rows)
                elif not own or len(a.rows) > 1:
                    visit(level + 1, a.rows, b.rows, own)

    visit(0, left, right, same)


def _build(block: pd.DataFrame) -> pd.DataFrame:
    vectors = np.frombuffer(b"".join(block["vector"]), np.float64).reshape(len(block), -1)
    return block.assign(covers=[row.tobytes() for row in np.ascontiguousarray(cover_levels(vectors).T)], place=np.arange(len(block)))


def link_embeddings(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``n_links`` counts the other vectors within the threshold, ``component_id`` is the least
    id that links lead to, and a vector is kept if that is its own. Null, empty and zero
    vectors, and those with null or non-finite components, link with nothing. Vectors of
    different lengths are never linked. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    raw = embeddings.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    length = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    usable = F.coalesce(~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & (length > 0), F.lit(False))
    rows = stored(raw.select("vec_id", F.when(usable, F.transform("v", lambda x: x + 0.0)).alias("v")), "vectors")
    classes = stored(
        rows.where("v is not null").groupBy("v").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("weight")), "vector_classes"
    )
    sizes = {r["size"]: r["count"] for r in classes.groupBy(F.size("v").alias("size")).count().collect()}
    blocks = F.coalesce(*[F.when(F.size("v") == s, F.lit(-(-n // BLOCK_ROWS))) for s, n in sizes.items()], F.lit(1))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            unit = (np.array(v, float) / np.abs(v).max() for v in batch["v"])
            yield batch.assign(vector=[(u / np.linalg.norm(u)).tobytes() for u in unit]).drop(columns="v")

    dealt = classes.select("rep", "weight", F.size("v").alias("size"), F.pmod(F.xxhash64("rep"), blocks).cast("int").alias("block"), blocks.alias("blocks"), "v")
    packed = dealt.mapInPandas(pack, "rep long, weight long, size int, block int, blocks int, vector binary")
    trees = stored(
        packed.groupBy("size", "block").applyInPandas(_build, "rep long, weight long, size int, block int, blocks int, vector binary, covers binary, place int"),
        "cover_trees",
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = trees.select("*", other).select(
        "rep", "weight", "size", "block", "vector", "covers", "place", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )

    def traverse(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["block", "place"])
        vectors = np.frombuffer(b"".join(group["vector"]), np.float64).reshape(len(group), -1)
        levels = np.frombuffer(b"".join(group["covers"]), np.int32).reshape(len(group), -1).T.copy()
        first = int((group["block"] == group["low"].iloc[0]).sum())
        levels[:, first:] += first
        rep = group["rep"].to_numpy()
        found = Links(len(group), group["weight"].to_numpy())
        same = first == len(group)
        left = np.arange(first)
        compare(vectors, levels, left, left if same else np.arange(first, len(group)), cosine, found, same)
        counted = np.flatnonzero(found.partners)
        ends = np.array(found.joined, int).reshape(-1, 2)
        return pd.DataFrame(
            {
                "a": np.concatenate([rep[counted], rep[ends[:, 0]]]),
                "b": np.concatenate([rep[counted], rep[ends[:, 1]]]),
                "partners": np.concatenate([found.partners[counted], np.zeros(len(ends), int)]),
            }
        )

    found = stored(pairs.groupBy("size", "low", "high").applyInPandas(traverse, "a long, b long, partners long"), "vector_links")
    partners = found.where("partners > 0").groupBy(F.col("a").alias("rep")).agg(F.sum("partners").alias("partners"))
    components = connected_components(found.where("partners = 0").select("a", "b")).withColumnRenamed("node", "rep")
    result = stored(
        classes.join(partners, "rep", "left")
        .join(components, "rep", "left")
        .select("v", (F.col("weight") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"), F.coalesce("component", "rep").alias("component_id")),
        "vector_components",
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(result, "v", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )
