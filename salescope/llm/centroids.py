"""Clusters of vectors around centroids, in exact whole numbers.

Every vector's distances to a few fixed pivots are measured once and stored with it. By the
triangle inequality, a centroid is at least as far from a vector as their distances to any
pivot differ. In each round that bound rules centroids out; only those that remain are
measured exactly. A round sends the centroids to the tasks and gets sums for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.shared import with_new, written
from salescope.llm.vectors import matrix

#: Components are turned into whole numbers of this fraction.
SCALE = 1024
#: Whole components up to this size have squared distances that fit 64 bits, at 64 of them.
LARGEST = 1 << 27
#: Pivots, and the vectors among which they are chosen.
PIVOTS, CANDIDATES = 8, 256
#: Far above the rounding error of a distance, far below 1.
SLACK = 1e-3


def _whole(column: pa.Array) -> np.ndarray:
    x = np.floor(matrix(column).astype(np.float64) * SCALE)
    if len(x) and np.abs(x).max() > LARGEST:
        raise ValueError(f"components beyond {LARGEST // SCALE} have no exact distance")
    return x.astype(np.int64)


def _squared(difference: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", difference, difference)


def _to_pivots(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([_squared(x - p) for p in pivots], axis=1).astype(np.float64))


def nearest(
    x: np.ndarray, away: np.ndarray, centroids: np.ndarray, centroids_away: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid, ties to the smaller.

    ``away`` and ``centroids_away`` are distances to the pivots.
    """
    bound = np.stack([np.abs(away - c).max(axis=1) for c in centroids_away], axis=1)
    cluster = bound.argmin(axis=1)
    distance = _squared(x - centroids[cluster])
    for c, centroid in enumerate(centroids):
        left = np.flatnonzero((np.maximum(bound[:, c] - SLACK, 0) ** 2 <= distance) & (cluster != c))
        exact = _squared(x[left] - centroid)
        better = (exact < distance[left]) | ((exact == distance[left]) & (c < cluster[left]))
        cluster[left[better]], distance[left[better]] = c, exact[better]
    return cluster, distance


def _spread(candidates: np.ndarray) -> np.ndarray:
    """A few of the candidates that lie far from each other."""
    chosen, total = [0], np.zeros(len(candidates))
    while len(chosen) < min(PIVOTS, len(candidates)):
        total += _to_pivots(candidates, candidates[chosen[-1:]])[:, 0]
        total[chosen] = -1
        chosen.append(int(total.argmax()))
    return candidates[chosen]


def clustered(
    vectors: DataFrame,
    clusters: int = 8,
    rounds: int = 10,
    size: int = 64,
    seed: int = 3,
    column: str = "embedding",
    vec_id: str = "vec_id",
) -> DataFrame:
    """The rows of ``vectors`` that can be compared, each with its cluster.

    Components count as whole 1024ths, rounded down. Rows whose vector is null, has not
    exactly ``size`` components, or holds null or non-finite ones are left out; components
    beyond 131,072 raise an error. The first centroids are the vectors whose ids have the
    smallest hashes, fewer than ``clusters`` if there are fewer vectors; equal rows count
    each. Then, ``rounds`` times, every centroid moves to the mean of its vectors, rounded
    down; one without vectors stays.

    New columns: ``cluster``, ``distance`` (squared, to the centroid), ``cluster_inertia``
    and ``inertia`` (distances added up over the cluster and over all rows), and
    ``centroid``. They replace columns of the same names; all others stay.
    """
    finite = F.forall(column, lambda v: F.coalesce(F.abs(v) < F.lit(float("inf")), F.lit(False)))
    usable = vectors.where((F.size(column) == size) & finite)

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(vec_id).cast("string"), F.lit(""))), 256)
    first = (
        usable.select(order.alias("order"), F.col(column).alias("vector"))
        .orderBy("order", "vector")
        .limit(max(CANDIDATES, clusters))
        .toArrow()["vector"]
        .combine_chunks()
    )
    candidates = _whole(first) if len(first) else np.zeros((0, size), np.int64)
    centroids, pivots = candidates[:clusters], _spread(candidates) if len(candidates) else candidates

    @F.arrow_udf("x array<int>, away array<double>")
    def measured(column: pa.Array) -> pa.Array:
        x = _whole(column)
        lists = [
            pa.ListArray.from_arrays(np.arange(0, v.size + 1, v.shape[1], dtype=np.int32), v.ravel())
            for v in (x.astype(np.int32), _to_pivots(x, pivots))
        ]
        return pa.StructArray.from_arrays(lists, ["x", "away"])

    stored = written(usable.select(F.struct("*").alias("row"), measured(column).alias("point")))

    def sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
        """For each centroid and place: the sum of components; then the count and distances."""
        total = np.zeros((len(centroids), size + 2), np.int64)
        for batch in batches:
            x = matrix(batch["x"]).astype(np.int64)
            cluster, distance = nearest(x, matrix(batch["away"]), centroids, _to_pivots(centroids, pivots))
            for c in np.unique(cluster):
                own = cluster == c
                total[c] += np.r_[x[own].sum(axis=0), own.sum(), distance[own].sum()]
        cluster, place = np.indices(total.shape, np.int32)
        columns = [pa.array(v.ravel()) for v in (cluster, place, total)]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "place", "part"])

    def added(centroids: np.ndarray) -> list[list[int]]:
        total = [[0] * (size + 2) for _ in centroids]
        parts = stored.select("point.*").mapInArrow(lambda x: sums(x, centroids), "cluster int, place int, part long")
        for row in parts.groupBy("cluster", "place").agg(F.sum("part").alias("sum")).collect():
            total[row.cluster][row.place] = row["sum"]
        return total

    for _ in range(rounds if len(centroids) else 0):
        moved = [
            [s // total[size] for s in total[:size]] if total[size] else old.tolist()
            for old, total in zip(centroids, added(centroids))
        ]
        if np.array_equal(moved, centroids):
            break  # further rounds would change nothing
        centroids = np.array(moved, np.int64)
    inertia = [total[-1] for total in added(centroids)] if len(centroids) else []

    @F.arrow_udf("cluster int, distance long")
    def found(x: pa.Array, away: pa.Array) -> pa.Array:
        cluster, distance = nearest(
            matrix(x).astype(np.int64), matrix(away), centroids, _to_pivots(centroids, pivots)
        )
        return pa.StructArray.from_arrays([pa.array(cluster.astype(np.int32)), pa.array(distance)], ["cluster", "distance"])

    def of_cluster(values: list, kind: str):
        return F.get(F.lit(values).cast(f"array<{kind}>") if values else F.lit(None).cast(f"array<{kind}>"), F.col("found.cluster"))

    return with_new(
        stored.select("row", found("point.x", "point.away").alias("found")),
        vectors.columns,
        F.col("found.cluster").alias("cluster"),
        F.col("found.distance").alias("distance"),
        of_cluster(inertia, "bigint").alias("cluster_inertia"),
        F.lit(sum(inertia)).cast("long").alias("inertia"),
        of_cluster(centroids.tolist(), "array<bigint>").alias("centroid"),
    )


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every vector under ``root``, with a digest of its centroid."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    return clustered(vectors).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256")
    )
