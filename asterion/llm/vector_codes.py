"""Compress vectors to a few bytes: one codebook entry for each of their equal parts.

The codebooks are fitted by assigning every part to its nearest entry and moving every
entry to the mean of its parts. Metric trees over the parts save most of the comparisons.
They are built from the middle out: each anchor takes the parts nearest to it, anchors are
joined in pairs up to one root, and large ones are divided in the same way. Every ball
keeps the number and the sum of its parts. On the way down, a ball inherits the entries
that can still be nearest to any of its parts and drops those that another entry beats
everywhere in it. Once a single entry is left, it owns the ball and takes its stored sum,
without a look at the parts inside.

Vectors are taken in blocks, each with its own trees. These are built once, stored, and
used in every round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asterion.llm.storage import stored
from asterion.llm.vectors import add_up, matrix, vector_length, whole_vectors

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Squared distances within a part of up to 64 components fit in 63 bits.
LARGEST = 2**27
BLOCK_ROWS = 8192
#: Balls with fewer rows are not divided further.
LEAF_ROWS = 128
#: Share of the squared scale within which distances in doubles are not trusted.
SLACK = 1e-12


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance between every row of ``a`` and every row of ``b``."""
    return ((a[:, None] - b[None]) ** 2).sum(2)


@dataclass
class Tree:
    """Balls over the rows of one part, the root first.

    ``order`` lists the rows so that those of any ball follow each other.
    """

    order: np.ndarray
    balls: np.ndarray

    @staticmethod
    def ball_type(width: int) -> np.dtype:
        return np.dtype([("first", "i4"), ("rows", "i4"), ("left", "i4"), ("right", "i4"), ("radius", "f8"), ("sum", "i8", (width,))])


def anchors(points: np.ndarray, wanted: int) -> list[np.ndarray]:
    """Rows of up to ``wanted`` anchors. Each new anchor is the row farthest from its own, and takes all rows nearer to it."""
    owner, far = np.zeros(len(points), int), squared(points, points[:1])[:, 0]
    for anchor in range(1, wanted):
        new = int(far.argmax())
        if not far[new]:
            break
        apart = squared(points, points[[new]])[:, 0]
        nearer = apart < far
        owner[nearer], far[nearer] = anchor, apart[nearer]
    order = np.argsort(owner, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(owner[order])) + 1)


def build_tree(points: np.ndarray) -> Tree:
    """The tree of the rows of ``points``."""
    shapes: list[tuple[np.ndarray, int, int]] = []  # rows, left and right ball; -1 for none

    def divide(rows: np.ndarray) -> int:
        groups = anchors(points[rows].astype(float), int(len(rows) ** 0.5)) if len(rows) > LEAF_ROWS else [rows]
        if len(groups) == 1:
            shapes.append((rows, -1, -1))
            return len(shapes) - 1
        balls = [divide(rows[g]) for g in groups]
        centres = np.array([points[shapes[b][0]].mean(0) for b in balls])
        radii = np.array([np.sqrt(squared(points[shapes[b][0]], c[None]).max()) for b, c in zip(balls, centres, strict=True)])
        joint = np.sqrt(squared(centres, centres)) + radii[:, None] + radii[None]
        np.fill_diagonal(joint, np.inf)
        for _ in range(len(balls) - 1):  # the two whose common ball is smallest
            a, b = divmod(int(joint.argmin()), len(balls))
            both = np.concatenate([shapes[balls[a]][0], shapes[balls[b]][0]])
            shapes.append((both, balls[a], balls[b]))
            weights = len(shapes[balls[a]][0]) / len(both)
            centres[a] = weights * centres[a] + (1 - weights) * centres[b]
            radii[a] = joint[a, b] / 2
            balls[a] = len(shapes) - 1
            joint[b], joint[:, b] = np.inf, np.inf
            left = np.isfinite(joint[a])
            joint[a, left] = joint[left, a] = np.sqrt(squared(centres[left], centres[[a]])[:, 0]) + radii[left] + radii[a]
        return len(shapes) - 1

    root = divide(np.arange(len(points)))
    order = shapes[root][0]
    place = np.empty(len(points), np.int64)
    place[order] = np.arange(len(points))
    balls = np.zeros(len(shapes), Tree.ball_type(points.shape[1]))
    for i, (rows, left, right) in enumerate(shapes):
        total = points[rows].sum(0)
        radius = np.sqrt(squared(points[rows], (total / len(rows))[None]).max())
        balls[len(shapes) - 1 - i] = (place[rows[0]], len(rows), *(len(shapes) - 1 - s if s >= 0 else -1 for s in (left, right)), radius, total)
    return Tree(order.astype(np.int32), balls)


def nearest(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The nearest entry of every row, the first of equally near ones."""
    return squared(points, entries).argmin(1)


def settle(tree: Tree, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Balls that one entry owns with that entry, and the remaining rows with theirs."""
    apart = np.sqrt(squared(entries.astype(float), entries.astype(float)))
    scale = max(1, int(np.abs(entries).max()), int(np.abs(points).max()))
    at, candidates = np.zeros(1, int), np.ones((1, len(entries)), bool)
    owned, owners, single, singles = [], [], [], []
    while len(at):
        balls = tree.balls[at]
        far = squared(balls["sum"] / balls["rows"][:, None], entries)
        best = np.where(candidates, far, np.inf).argmin(1)
        lead = far - far[np.arange(len(at)), best][:, None]
        candidates &= lead <= 2 * balls["radius"][:, None] * apart[best] * (1 + SLACK) + SLACK * scale * scale
        one = candidates.sum(1) == 1
        leaf = balls["left"] < 0
        owned.append(at[one])
        owners.append(best[one])
        for ball, some in zip(balls[~one & leaf], candidates[~one & leaf], strict=True):
            rows, options = tree.order[ball["first"] : ball["first"] + ball["rows"]], np.flatnonzero(some)
            single.append(rows)
            singles.append(options[nearest(points[rows], entries[options])])
        inner = ~one & ~leaf
        at, candidates = np.concatenate([balls["left"][inner], balls["right"][inner]]), np.concatenate([candidates[inner]] * 2)
    none = np.zeros(0, int)
    return np.concatenate(owned), np.concatenate(owners), np.concatenate([none, *single]), np.concatenate([none, *singles])


def entry_sums(tree: Tree, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Per entry the sum of its rows, followed by their number."""
    balls, owners, rows, singles = settle(tree, points, entries)
    sums = np.zeros((len(entries), points.shape[1] + 1), np.int64)
    np.add.at(sums[:, :-1], owners, tree.balls["sum"][balls])
    np.add.at(sums[:, -1], owners, tree.balls["rows"][balls])
    np.add.at(sums[:, :-1], singles, points[rows])
    np.add.at(sums[:, -1], singles, 1)
    return sums


def entry_of_rows(tree: Tree, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The entry of every row."""
    balls, owners, rows, singles = settle(tree, points, entries)
    found = np.empty(len(points), np.int64)
    found[rows] = singles
    for ball, owner in zip(tree.balls[balls], owners, strict=True):
        found[tree.order[ball["first"] : ball["first"] + ball["rows"]]] = owner
    return found


def _blocks(batch: pa.RecordBatch, parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list[Tree]]]:
    """The stored blocks of a batch: their points by part, and the parts' trees."""
    for row in range(len(batch)):
        at = {name: batch.column(name)[row] for name in ("vectors", "orders", "balls")}
        orders = [np.frombuffer(order.as_buffer(), np.int32) for order in at["orders"]]
        points = np.frombuffer(at["vectors"].as_buffer(), np.int32).reshape(len(orders[0]), parts, -1).transpose(1, 0, 2)
        kind = Tree.ball_type(points.shape[2])
        trees = [Tree(o, np.frombuffer(b.as_buffer(), kind)) for o, b in zip(orders, at["balls"], strict=True)]
        yield batch.slice(row, 1), points.astype(np.int64), trees


def store_trees(vectors: DataFrame, parts: int) -> DataFrame:
    """One row per block of the vectors ``x``, with the columns ``ids`` and ``labels`` as arrays and a tree for each part."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                block = batch.slice(at, BLOCK_ROWS)
                x = matrix(block.column("x"))
                trees = [build_tree(points) for points in np.split(x, parts, axis=1)]
                ends = pa.array([0, len(block)], pa.int32())
                yield pa.record_batch(
                    [
                        pa.ListArray.from_arrays(ends, block.column("vec_id")),
                        pa.ListArray.from_arrays(ends, block.column("label")),
                        pa.array([x.astype(np.int32).tobytes()]),
                        pa.array([[t.order.tobytes() for t in trees]]),
                        pa.array([[t.balls.tobytes() for t in trees]]),
                    ],
                    names=["ids", "labels", "vectors", "orders", "balls"],
                )

    ids, labels = (vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label"))
    kinds = f"ids array<{ids}>, labels array<{labels}>, vectors binary, orders array<binary>, balls array<binary>"
    return stored(vectors.mapInArrow(build, kinds), "part_trees")


def fit_codebooks(blocks: DataFrame, codebooks: np.ndarray, rounds: int) -> np.ndarray:
    """Move the entries (part, entry, component) to the mean of their parts, ``rounds`` times."""
    parts, entries, width = codebooks.shape
    for _ in range(rounds):
        before = codebooks

        def sums(batch: pa.RecordBatch, codebooks: np.ndarray = before) -> np.ndarray:
            found = np.zeros((parts, entries, width + 1), np.int64)
            for _, points, trees in _blocks(batch, parts):
                found += [entry_sums(t, p, c) for t, p, c in zip(trees, points, codebooks, strict=True)]
            return found.ravel()

        total = np.array(add_up(blocks, sums), object).reshape(parts, entries, width + 1)
        used = total[:, :, -1] > 0
        codebooks = before.copy()
        codebooks[used] = (total[used][:, :-1] // total[used][:, -1:]).astype(np.int64)
    return codebooks


def compress_vectors(
    embeddings: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> DataFrame:
    """One row per vector: ``vec_id``, ``code``, ``error``, ``label_error``, ``codebooks_sha256``.

    Every component c counts as floor(256 * c). The first codebooks are the parts of the
    ``entries`` vectors with the smallest ids (all vectors, if they are fewer). A part belongs
    to its nearest entry, of equally near ones to the first. ``code`` holds two hexadecimal
    digits for each part, ``error`` is the squared distance between the vector and its code, and
    ``label_error`` the sum of ``error`` over all vectors with the same label; null is a label too.
    ``codebooks_sha256`` is the hash of all components of the final entries, in decimal.

    Rows whose vector is null or empty or holds null or non-finite components are left out;
    repeated rows stay, and other columns are ignored. No vectors give no rows. Vectors of
    different lengths, or of one that ``parts`` does not divide, raise ValueError; whole
    components beyond 2**27 are held there.
    """
    if not 1 <= entries <= 256:
        raise ValueError(f"a code has two digits, so a codebook has 1 to 256 entries, not {entries}")
    spark = embeddings.sparkSession
    rows = stored(whole_vectors(embeddings, vector_col, LARGEST, vec_id=F.col(id_col), label=F.col(label_col)), "whole_vectors")
    length = vector_length(rows)
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    kept = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, label {rows.schema['label'].dataType.simpleString()}"
    if not length:
        return spark.createDataFrame([], f"{kept}, code string, error long, label_error long, codebooks_sha256 string").drop("label")
    first = np.array([r["x"] for r in rows.orderBy("vec_id", "x").limit(entries).collect()], np.int64)
    blocks = store_trees(rows, parts)
    codebooks = fit_codebooks(blocks, first.reshape(len(first), parts, -1).transpose(1, 0, 2), rounds)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, points, trees in _blocks(batch, parts):
                codes = np.array([entry_of_rows(t, p, c) for t, p, c in zip(trees, points, codebooks, strict=True)])
                error = sum(((p - c[code]) ** 2).sum(1) for p, c, code in zip(points, codebooks, codes, strict=True))
                text = [row.tobytes().hex() for row in codes.T.astype(np.uint8)]
                columns = [block.column("ids").flatten(), block.column("labels").flatten(), pa.array(text), pa.array(error)]
                yield pa.record_batch(columns, names=["vec_id", "label", "code", "error"])

    coded = stored(blocks.mapInArrow(encode, f"{kept}, code string, error long"), "vector_codes")
    # Stored, so that adaptive execution can split the join where one label holds many rows.
    per_label = stored(coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")), "label_errors")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
