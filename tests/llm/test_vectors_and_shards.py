"""Vector codes, whitening and shards against plain numpy and Python, on rows made up here."""

import hashlib
import zlib

import numpy as np
import pytest

from asterion.llm import sharding, vector_codes, whitening

EMBEDDINGS = "vec_id long, embedding array<float>, label string, code string, x int"


def clustered(rows, width, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.3, (12, width))
    return (centres[rng.integers(0, 12, rows)] + rng.normal(0, 0.02, (rows, width))).astype(np.float32)


def odd_embeddings(spark, vectors):
    """The vectors with labels, repeated rows, unusable rows and columns that share names with the operators' own."""
    rows = [(i, v.tolist(), None if i % 5 == 0 else f"l{i % 3}", "x", None) for i, v in enumerate(vectors)]
    rows += rows[:3] + [(900 + i, v.tolist(), "copy", None, 1) for i, v in enumerate(vectors[:40])]
    width = len(vectors[0])
    bad = [None, [], [None] + [0.5] * (width - 1), [float("nan")] * width, [float("inf")] + [0.1] * (width - 1)]
    unusable = [(2000 + i, v, "l0", None, None) for i, v in enumerate(bad)]
    return spark.createDataFrame(rows + unusable, EMBEDDINGS).repartition(3), rows


def whole(rows):
    return np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(np.int64)


def test_vector_codes_match_plain_rounds(spark):
    df, rows = odd_embeddings(spark, clustered(300, 32))
    x = whole(rows)
    first = sorted(range(len(rows)), key=lambda i: (rows[i][0], x[i].tolist()))[:64]
    parts = np.split(x, 16, axis=1)
    books = [p[first].copy() for p in parts]
    for _ in range(2):
        for part, book in zip(parts, books, strict=True):
            owner = vector_codes.nearest(part, book)
            for entry in set(owner.tolist()):
                book[entry] = part[owner == entry].sum(0) // (owner == entry).sum()
    codes = np.array([vector_codes.nearest(p, b) for p, b in zip(parts, books, strict=True)])
    error = sum(((p - b[c]) ** 2).sum(1) for p, b, c in zip(parts, books, codes, strict=True))
    labels = [r[2] for r in rows]
    by_label = {label: int(sum(e for e, own in zip(error, labels, strict=True) if own == label)) for label in set(labels)}
    digest = hashlib.sha256(",".join(str(v) for b in books for v in b.ravel()).encode()).hexdigest()
    expected = [(r[0], bytes(c.tolist()).hex(), int(e), by_label[r[2]], digest) for r, c, e in zip(rows, codes.T, error, strict=True)]
    assert sorted(map(tuple, vector_codes.compress_vectors(df).collect())) == sorted(expected)


def test_trees_settle_every_row_and_own_balls():
    points = np.floor(256 * clustered(6000, 4, seed=1)).astype(np.int64)
    points[2000:4000] = points[0]  # a third of all rows are copies
    tree = vector_codes.build_tree(points)
    entries = np.concatenate([points[[5, 5]], points[:30:3]])  # the first two are equally near to everything
    assert sorted(tree.order.tolist()) == list(range(len(points)))
    owner = vector_codes.nearest(points, entries)
    assert (vector_codes.entry_of_rows(tree, points, entries) == owner).all()
    sums = vector_codes.entry_sums(tree, points, entries)
    assert all((sums[e] == np.append(points[owner == e].sum(0), (owner == e).sum())).all() for e in range(len(entries)))
    far = np.array([[0, 0, 0, 0], [900, 900, 900, 900]])
    balls, owners, rows, _ = vector_codes.settle(tree, points, far)
    assert balls.tolist() == [0] and owners.tolist() == [0] and not len(rows)  # the root is owned at once


def test_vector_codes_reject_uneven_vectors(spark):
    df = spark.createDataFrame([(1, [0.5] * 10, "a")], "vec_id long, embedding array<double>, label string")
    with pytest.raises(ValueError, match="10 components"):
        vector_codes.compress_vectors(df)
    mixed = df.union(spark.createDataFrame([(2, [0.5] * 16, "a")], df.schema))
    with pytest.raises(ValueError, match="one length"):
        vector_codes.compress_vectors(mixed)
    assert vector_codes.compress_vectors(df.where("false")).count() == 0


def test_eigenvectors_tell_clustered_values_apart():
    rng = np.random.default_rng(2)
    values = np.array([7, 5 + 1e-9, 5, 5 - 2e-9, 3, 3, 1e-3, 0], np.longdouble)
    basis = np.linalg.qr(rng.normal(size=(8, 8)))[0].astype(np.longdouble)
    for _ in range(4):  # orthogonal beyond double precision
        basis = basis @ (1.5 * np.eye(8, dtype=np.longdouble) - 0.5 * basis.T @ basis)
    matrix = basis @ np.diag(values) @ basis.T
    found, vectors = whitening.eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(found - values).max() < 1e-16
    assert np.abs(vectors.T @ vectors - np.eye(8)).max() < 1e-17
    for i in (0, 6, 7):
        assert abs(abs(vectors[:, i] @ basis[:, i]) - 1) < 1e-15
    for i in (1, 2, 3):  # 1e-9 apart: known to nine digits less
        assert abs(abs(vectors[:, i] @ basis[:, i]) - 1) < 1e-12


def test_whitened_vectors_match_numpy(spark):
    df, rows = odd_embeddings(spark, clustered(300, 16, seed=3))
    x = whole(rows)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    centred = fit - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    got = whitening.whiten(df).toPandas()
    assert len(got) == 4 * len(rows) and set(got["n"]) == {n} and got["identity_error"].max() < 1e-12
    for component in range(1, 5):
        part = got[got["component"] == component].sort_values(["vec_id", "whitened"])
        order = sorted(range(len(rows)), key=lambda i: rows[i][0])
        assert part["vec_id"].tolist() == [rows[i][0] for i in order]
        assert part["deviation"].tolist() == ((n * x - total) ** 2).sum(1)[order].tolist()
        assert np.allclose(part["explained"], values[-component] / values.sum(), rtol=1e-10)
        expected = ((x - total / n) @ axes[:, -component] / np.sqrt(values[-component]))[order]
        assert min(np.abs(part["whitened"] - expected).max(), np.abs(part["whitened"] + expected).max()) < 1e-10


def test_whitening_without_variance_and_beyond_long(spark):
    schema = "vec_id long, embedding array<double>"
    same = whitening.whiten(spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], schema)).collect()
    assert [(r["vec_id"], r["component"], r["n"], r["deviation"], r["whitened"]) for r in sorted(same)] == [
        (i, c, 1, 0, None) for i in (1, 2) for c in (1, 2)
    ]
    wide = whitening.whiten(spark.createDataFrame([(1, [4e6, 0.0]), (2, [-4e6, 0.0]), (3, [0.0, 0.0])], schema)).collect()
    deviation = {r["vec_id"]: r["deviation"] for r in wide}
    assert deviation == {1: None, 2: None, 3: 0}  # (3 * 1.024e9) ** 2 exceeds a long
    assert whitening.whiten(spark.createDataFrame([(1, None)], schema)).count() == 0


def test_products_are_exact():
    y = np.array([[2**31 - 1, -(2**31) + 1], [12345, -1], [-(2**30), 2**30]])
    assert whitening.products(y).reshape(2, 2).tolist() == (y.astype(object).T @ y.astype(object)).tolist()


def test_shards_hold_equal_rows_without_gaps(spark):
    texts = [None, "", "é😀", "same", "same"] + [f"text {i}" for i in range(500)]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(7, "repeated id", 2, None)] * 300 + [(None, "no id", 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int, place string").repartition(3)
    got = sharding.shard_documents(docs).collect()
    text_of = {(r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows}
    assert len(got) == len(rows) and {(r["doc_id"], r["size"], r["text_crc32"]) for r in got} == text_of
    slots = {s: sorted(r["slot"] for r in got if r["shard"] == s) for s in range(16)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert {len(found) for found in slots.values()} <= {len(rows) // 16, len(rows) // 16 + 1}
    assert sharding.shard_documents(docs.where("false")).count() == 0
    again = sharding.shard_documents(docs.repartition(5)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_another_shard_moves_few_documents():
    rng = np.random.default_rng(4)
    counts = dict(zip(*(v.tolist() for v in np.unique(rng.integers(0, 2**16, 100_000), return_counts=True)), strict=True))

    def shard_of(shards):
        runs = sharding.deal_arcs(counts, shards)
        return {(arc, row): shard for arc, first, last, shard, _ in runs for row in range(first, last + 1)}

    before, after = shard_of(16), shard_of(17)
    moved = [row for row in before if before[row] != after[row]]
    assert len(before) == len(after) == 100_000
    assert len(moved) < 0.1 * len(before)  # 1/17 have to move
