"""Operators on vectors against searches of all pairs, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescope.llm import near_vectors, neighbours

SCHEMA = "vec_id long, embedding array<float>, vector string"
ODD = [
    (5000, None, ""),
    (5050, [0.0] * 16, ""),
    (5100, [float("nan")] * 16, ""),
    (5150, [None] + [1.0] * 15, ""),
    (5200, [float("inf")] * 16, ""),
    (5250, [1.0] * 3, ""),
]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 16))
    near = centres[rng.integers(40, size=500)] + 0.12 * rng.standard_normal((500, 16))
    return np.concatenate([rng.standard_normal((900, 16)), near, near[:50], np.tile(centres[:1], (100, 1))]).astype(np.float32)


def _table(spark, x):
    return spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(x)] + ODD, SCHEMA)


def _cosines(x):
    x = x.astype(np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return x @ x.T


@pytest.mark.parametrize("block", [2048, 40])
def test_links_equal_a_search_of_all_pairs(spark, vectors, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    linked = _cosines(vectors) >= 0.9
    component = np.arange(len(vectors))
    while True:
        smallest = np.where(linked, component[None, :], len(vectors)).min(axis=1)
        if (smallest == component).all():
            break
        component = smallest
    found = {r.vec_id: r for r in near_vectors.with_links(_table(spark, vectors).drop("vector")).collect()}
    links = np.array([found[i].n_links for i in range(len(vectors))])
    true = linked.sum(axis=1) - 1
    assert (links <= true).all() and links.sum() >= 0.99 * true.sum()
    assert np.mean([found[i].component_id == c for i, c in enumerate(component)]) > 0.99
    assert all(found[i].n_links == 0 and found[i].component_id == i for i, _, _ in ODD)


def test_search_finds_nearly_all_neighbours(spark, vectors):
    near = _cosines(vectors)
    np.fill_diagonal(near, -2)
    found = neighbours.nearest_vectors(_table(spark, vectors), F.col("vec_id") % 50 == 0).collect()
    hits = 0
    for query in range(0, len(vectors), 50):
        rows = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5]
        assert all(r.score == pytest.approx(near[query, r.vec_id]) for r in rows)
        limit = np.sort(near[query])[-5] - 1e-12
        hits += sum(near[query, r.vec_id] >= limit for r in rows)
    assert hits >= 0.9 * 5 * len(range(0, len(vectors), 50))
    assert {r.query_id for r in found} == set(range(0, len(vectors), 50))


def test_vectors_of_each_length_are_compared(spark):
    rng = np.random.default_rng(6)
    long, short = rng.standard_normal((30, 16)), rng.standard_normal((12, 8))
    short[6:] = short[:6] * 2
    rows = [(i, v.tolist()) for i, v in enumerate([*long, *short])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in near_vectors.with_links(table).collect()}
    assert all(found[30 + i].n_links >= 1 and found[36 + i].component_id <= 30 + i for i in range(6))
    assert all(found[i].component_id >= 30 for i in range(30, 42))
    nearest = neighbours.nearest_vectors(table, F.lit(True)).collect()
    assert len(nearest) == 5 * 42
    assert all((r.query_id < 30) == (r.vec_id < 30) for r in nearest)
    assert {r.query_id: r.vec_id for r in nearest if r["rank"] == 1 and r.query_id >= 36} == {36 + i: 30 + i for i in range(6)}


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert near_vectors.with_links(empty).count() == 0
    assert neighbours.nearest_vectors(empty, F.lit(True)).count() == 0
