"""Vector codes and nearest neighbours against brute force; the vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallyspark.llm import neighbour_graph, vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, block int, vector int, n int"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    found = [(i * 3 % 1999, (centres[i % 12] + rng.normal(size=16) * 0.7).tolist(), i % 5 or None) for i in range(1500)]
    found += [(5000 + i, found[40][1], 1) for i in range(600)]  # a large group of equal vectors
    nan, inf = float("nan"), float("inf")
    odd = [None, [None] + [1.0] * 15, [nan] * 16, [inf] + [0.0] * 15, [0.0] * 16, [1.0, 2.0], []]
    found += [(7000 + i * 20, v, 2) for i, v in enumerate(odd)]
    found.append(found[7])  # a row present twice
    return [(i, v and [x if x is None else float(np.float32(x)) for x in v], label, "x", 1, 2, 3) for i, v, label in found]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _whole(vector):
    return vector is not None and len(vector) == 16 and all(x is not None and math.isfinite(x) for x in vector)


def test_codes_equal_a_plain_search(vectors, rows):
    kept = sorted((r for r in rows if _whole(r[1])), key=lambda r: (r[0], r[1]))
    values = np.floor(np.array([r[1] for r in kept]) * 4096).astype(np.int64).reshape(len(kept), 8, 2)
    books = values[:16].transpose(1, 0, 2).copy()
    far = lambda: ((values[:, :, None] - books[None]) ** 2).sum(axis=3)
    for _ in range(6):
        which = far().argmin(axis=2)
        for j in range(8):
            for e in range(16):
                mine = values[which[:, j] == e, j]
                if len(mine):
                    books[j, e] = mine.sum(axis=0) // len(mine)
    want = sorted(zip([r[0] for r in kept], far().argmin(axis=2).tolist(), far().min(axis=2).sum(axis=1).tolist()))
    codes, found = vector_codes.compress(vectors)
    assert (found == books).all()
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in codes.collect()) == want


def test_pivots_spare_most_comparisons():
    rng = np.random.default_rng(4)
    entries = rng.integers(-4000, 4000, (16, 8))
    part = entries[rng.integers(0, 16, 5000)] + rng.integers(-300, 300, (5000, 8))
    pivots = vector_codes.choose_pivots(entries, 4)
    which, best, computed = vector_codes.nearest(part, vector_codes.squared(part, pivots), entries, pivots)
    plain = vector_codes.squared(part, entries)
    assert (which == plain.argmin(axis=1)).all() and (best == plain.min(axis=1)).all()
    assert computed < 0.25 * plain.size


def test_codes_of_few_or_no_vectors(spark, vectors):
    codes, books = vector_codes.compress(vectors.limit(0))
    assert codes.count() == 0 and books.size == 0
    few = spark.createDataFrame([(1, [1.0] * 9, None), (2, [2.0] * 9, None)], "vec_id bigint, embedding array<double>, label int")
    codes, books = vector_codes.compress(few)
    assert books.shape == (8, 2, 2) and {tuple(r["code"]) for r in codes.collect()} == {(0,) * 5 + (0,) * 3, (1,) * 5 + (0,) * 3}
    with pytest.raises(Exception, match="must lie within"):
        vector_codes.compress(spark.createDataFrame([(1, [1e9] * 8, 1)], few.schema))


def _nearest(rows, query, k=20):
    """The ``k`` nearest others of a query: (id, score)."""
    score = {i: float(np.dot(np.array(v, float), np.array(query[1], float))) for i, v, *_ in rows if _whole(v) and any(v) and i != query[0]}
    return sorted(score.items(), key=lambda x: (-round(x[1], 9), x[0]))[:k]


def test_neighbours(vectors, rows):
    asked = {r[0]: r for r in rows if r[0] % 20 == 0 and _whole(r[1]) and any(r[1])}
    # Small blocks, so that most of the vectors are reached through the graph only.
    index = neighbour_graph.build(vectors, block_rows=128)
    got = {}
    for q, rank, i, score in sorted(map(tuple, neighbour_graph.search(index, vectors.where("vec_id % 20 = 0"), block_rows=32).collect())):
        got.setdefault(q, []).append((i, score))
        assert rank == len(got[q])
    assert got.keys() == asked.keys() and all(len(found) == 20 for found in got.values())
    hits = 0
    for q, found in got.items():
        want = _nearest(rows, asked[q])
        hits += len({i for i, _ in want} & {i for i, _ in found})
        assert [round(s, 6) for _, s in found] == sorted((round(s, 6) for _, s in found), reverse=True)
    assert hits >= 0.95 * 20 * len(got)
    equal = next(r for r in rows if r[0] == 5000)
    assert [i for i, _ in got[5000]] == [i for i, _ in _nearest(rows, equal)]


def test_neighbours_of_few_or_no_vectors(vectors):
    empty = neighbour_graph.build(vectors.limit(0))
    assert neighbour_graph.search(empty, vectors).count() == 0
    few = vectors.where("vec_id in (0, 3, 6)")
    found = neighbour_graph.search(neighbour_graph.build(few), few.where("vec_id = 0")).collect()
    assert [r["rank"] for r in found] == [1, 2] and {r["vec_id"] for r in found} == {3, 6}
