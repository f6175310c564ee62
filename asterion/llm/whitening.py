"""Whiten embeddings: project them on the main axes of their covariance, scaled to variance 1.

The covariance is summed up by Spark in whole numbers, so it is exact. Its eigenvectors
start in single precision and are then corrected by matrix multiplications alone, in
extended precision (Ogita and Aishima). Each correction about doubles the number of right
digits, except among eigenvalues too close to tell apart at that stage. Such a cluster
spans the right space but in some other basis, so the small matrix of the cluster alone is
solved, and the correction goes on from there.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asterion.llm.storage import stored
from asterion.llm.vectors import add_up, matrix, vector_length, whole_vectors

COMPONENTS = 4
LARGEST = 2**30
MOST_CORRECTIONS = 30
#: Eigenvalues below this share of their sum are taken for zero.
NO_VARIANCE = 1e-16


def products(y: np.ndarray) -> np.ndarray:
    """Exact sums of the products of every two columns of whole numbers below 2**31, flat.

    Halves of 15 bits keep every sum within the whole numbers that a double holds.
    """
    high, low = (half.astype(float) for half in np.divmod(y, 1 << 15))
    both, mixed, lows = ((a.T @ b).astype(np.int64).astype(object) for a, b in ((high, high), (high, low), (low, low)))
    return ((both << 30) + ((mixed + mixed.T) << 15) + lows).ravel()


def covariance(numerators: list[int], divisor: int) -> np.ndarray:
    """The quotients in extended precision."""
    near = [value / divisor for value in numerators]
    rest = [float(Fraction(value, divisor) - Fraction(n)) for value, n in zip(numerators, near, strict=True)]
    width = int(len(near) ** 0.5)
    return (np.array(near, np.longdouble) + np.array(rest, np.longdouble)).reshape(width, width)


def _clusters(values: np.ndarray, apart: np.ndarray) -> list[np.ndarray]:
    """Places of eigenvalues that no gap above ``apart`` parts from the next one."""
    order = np.argsort(values)
    groups = np.split(order, np.flatnonzero(np.diff(values[order]) > apart) + 1)
    return [g for g in groups if len(g) > 1]


def eigenvectors(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors as columns, in extended precision."""
    size = np.abs(symmetric).max()
    if not size:
        return np.zeros(len(symmetric), np.longdouble), np.eye(len(symmetric), dtype=np.longdouble)
    a = symmetric / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    one = np.eye(len(a), dtype=np.longdouble)
    noise = np.finfo(np.longdouble).eps * len(a) ** 2
    for _ in range(MOST_CORRECTIONS):
        skew, seen = one - x.T @ x, x.T @ a @ x
        values = np.diag(seen) / (1 - np.diag(skew))
        off = seen - np.diag(values)
        unsure = max(noise, 2 * (np.linalg.norm(off.astype(float)) + np.linalg.norm(a.astype(float)) * np.linalg.norm(skew.astype(float))))
        gaps = values[None, :] - values[:, None]
        told = np.abs(gaps) > unsure
        turn = np.where(told, (seen + values[None, :] * skew) / np.where(told, gaps, 1), 0)
        correction = (skew + turn - turn.T) / 2  # a turn keeps right angles, also where a small gap magnifies its error
        x = x + x @ correction
        turned = False
        for cluster in _clusters(values, unsure):
            space = x[:, cluster]
            inner = space.T @ a @ space - values[cluster].mean() * (space.T @ space)
            if np.abs(inner).max() > noise:
                turned = True
                x[:, cluster] = space @ np.linalg.eigh((inner / np.abs(inner).max()).astype(float))[1]
        if not turned and unsure <= noise:
            break
    values = np.diag(x.T @ a @ x)
    order = np.argsort(-values, kind="stable")
    return values[order] * size, x[:, order]


def whiten(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: ``vec_id``, ``component`` (from 1), ``n``,
    ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    Every component c of a vector counts as x = floor(256 * c). The covariance is that of
    the ``n`` different vectors x, so copies don't weigh more. ``deviation`` is the squared
    distance of n * x from the sum of those vectors, null where it exceeds a long.
    ``whitened`` is the vector's place on the component, ``explained`` the component's share
    of the variance. ``identity_error`` tells how far the covariance of the whitened vectors
    is from the identity. Components without any variance have null ``whitened``.

    Rows whose vector is null or empty or holds null or non-finite components are left out;
    repeated rows stay, and other columns are ignored. No vectors give no rows. Vectors of
    different lengths raise ValueError; values of x beyond 2**30 are held there.
    """
    rows = stored(whole_vectors(embeddings, vector_col, LARGEST, vec_id=F.col(id_col)), "whole_vectors")
    width = vector_length(rows)
    schema = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double"
    if not width:
        return rows.sparkSession.createDataFrame([], f"{schema}, identity_error double")
    fit = stored(rows.select("x").distinct(), "distinct_vectors")

    n, *totals = add_up(fit, lambda batch: np.append(len(batch), matrix(batch.column(0)).sum(0)))
    centre = np.array([(2 * total + n) // (2 * n) for total in totals])  # the nearest whole mean
    rest = [total - n * int(c) for total, c in zip(totals, centre, strict=True)]
    scatter = add_up(fit, lambda batch: products(matrix(batch.column(0)) - centre))
    v = covariance([n * s - rest[i // width] * rest[i % width] for i, s in enumerate(scatter)], n * n)
    values, vectors = eigenvectors(v)
    kept = min(components, width)
    varied = int((values[:kept] > NO_VARIANCE * np.trace(v)).sum())
    mean = np.array([r / n for r in rest])
    axes = (vectors[:, :varied] / np.sqrt(values[:varied])).astype(float)
    explained = (values[:kept] / np.trace(v)).astype(float) if varied else np.full(kept, np.nan)

    def project(column: pa.Array) -> np.ndarray:
        return (matrix(column) - centre - mean) @ axes

    def spread(batch: pa.RecordBatch) -> np.ndarray:
        z = project(batch.column(0))
        return np.concatenate([z.sum(0), (z.T @ z).ravel()])

    sums = np.array(add_up(fit, spread, whole=False)) / n if varied else np.zeros(0)
    means, squares = sums[:varied], sums[varied:].reshape(varied, varied)
    error = float(np.abs(squares - np.outer(means, means) - np.eye(varied)).max()) if varied else None

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = sum(r * r for r in rest)
        for batch in batches:
            y = matrix(batch.column("x")) - centre
            most = max(1, int(np.abs(y).max(initial=0)))
            kind = np.int64 if width * most * max(most, *map(abs, rest)) < 2**62 else object
            y = y.astype(kind)
            squares, along = (y * y).sum(1).astype(object), (y @ np.array(rest, kind)).astype(object)
            deviation = [d if d < 2**63 else None for d in n * n * squares - 2 * n * along + offset]
            places = np.full((len(batch), kept), np.nan)
            places[:, :varied] = project(batch.column("x"))
            each, component = np.repeat(np.arange(len(batch)), kept), np.tile(np.arange(kept), len(batch))
            yield pa.record_batch(
                [
                    batch.column("vec_id").take(pa.array(each)),
                    pa.array(component + 1, pa.int32()),
                    pa.array(np.full(len(each), n), pa.int64()),
                    pa.array(deviation, pa.int64()).take(pa.array(each)),
                    pa.array(places.ravel(), from_pandas=True),
                    pa.array(explained[component], from_pandas=True),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained"],
            )

    return rows.mapInArrow(describe, schema).withColumn("identity_error", F.lit(error).cast("double"))
