"""Clusters around centroids against a plain version, on vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from salescope.llm import centroids

ODD = [None, [1.0] * 3, [float("nan")] + [0.0] * 3, [None] + [1.0] * 3, [float("inf")] + [0.0] * 3, []]


def _plain(rows, clusters, rounds):
    """(id, cluster, distance) of each row, measuring every distance."""
    points = [(i, [math.floor(1024 * v) for v in x]) for i, x in rows]
    order = sorted(points, key=lambda p: (hashlib.sha256(f"3:{p[0]}".encode()).hexdigest(), p[1]))
    centres = [x for _, x in order[:clusters]]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        own = [nearest(x)[1] for _, x in points]
        for k in range(len(centres)):
            members = [x for (_, x), c in zip(points, own) if c == k]
            if members:
                centres[k] = [sum(v) // len(members) for v in zip(*members)]
    return [(i, nearest(x)[1], nearest(x)[0]) for i, x in points], centres


@pytest.mark.parametrize("clusters, n", [(8, 400), (3, 400), (8, 5), (1, 1)])
def test_clusters_equal_a_plain_version(spark, clusters, n):
    rng = np.random.default_rng(n + clusters)
    x = np.concatenate([rng.standard_normal((n, 4)), np.round(rng.standard_normal((n, 4)))]).astype(np.float32)[:n]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += rows[:3] + [(9000, rows[0][1])]
    # columns that bear the names of the operator's own ones
    odd = [(i, v) for i, v in enumerate(ODD, 5000)]
    table = spark.createDataFrame(
        [(i, v, "r", "p", "c", i) for i, v in rows + odd],
        "vec_id long, embedding array<float>, row string, point string, CLUSTER string, x long",
    )
    found = centroids.clustered(table, clusters, rounds=4, size=4).collect()
    expected, centres = _plain(rows, clusters, 4)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found) == sorted(expected)
    assert all((r.row, r.point, r.x) == ("r", "p", r.vec_id) and r.centroid == centres[r.cluster] for r in found)
    for r in found:
        assert r.inertia == sum(d for _, _, d in expected)
        assert r.cluster_inertia == sum(d for _, c, d in expected if c == r.cluster)


def test_no_vectors_give_no_rows(spark):
    table = spark.createDataFrame([(i, v) for i, v in enumerate(ODD)], "vec_id long, embedding array<float>")
    assert centroids.clustered(table, size=4).collect() == []
    assert centroids.clustered(table.limit(0)).count() == 0


def test_components_without_exact_distance_fail(spark):
    table = spark.createDataFrame([(1, [1e30] * 4)], "vec_id long, embedding array<float>")
    with pytest.raises(Exception, match="no exact distance"):
        centroids.clustered(table, size=4).count()
