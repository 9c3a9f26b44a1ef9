"""Near-duplicate embedding vectors by randomised-rotation binary codes.

Vectors meet in buckets: each of several tables hashes a vector by the sides of random
planes on which it lies. In a bucket, inner products are first estimated from binary codes:
the signs of a randomly rotated vector, with a stored factor that makes the estimate
unbiased. Only pairs whose confidence bound reaches the limit are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.shared import connected, keeps_columns, written
from salescope.llm.vectors import by_length, matrix, runs, unit, usable

LEAST = 0.9
#: Chance that a pair just at the limit meets in no table.
MISSED = 0.005
#: Vectors expected in a bucket, and those compared at once; fuller buckets are split.
EXPECTED, BLOCK = 256, 2048
#: Standard deviations by which an estimate may fall short of the true inner product.
DEVIATIONS = 5


def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(1).standard_normal((size, size)))[0]


def _coded(batches: Iterator[pa.RecordBatch], tables: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Adds bucket keys, the binary code and its factor to (node, copies, vector)."""
    for batch in by_length(batches):
        x = unit(matrix(batch["vector"]))
        planes = np.random.default_rng(2).standard_normal((x.shape[1], tables * bits))
        sides = (x @ planes > 0).reshape(len(x), tables, bits)
        keys = (sides << np.arange(bits)).sum(axis=2).astype(np.int32)
        rotated = x @ _rotation(x.shape[1])
        code = np.packbits(rotated > 0, axis=1)
        factor = np.abs(rotated).sum(axis=1) / np.sqrt(x.shape[1])
        columns = [
            *batch.columns,
            pa.ListArray.from_arrays(np.arange(0, keys.size + 1, tables, dtype=np.int32), keys.ravel()),
            pa.array([c.tobytes() for c in code], pa.binary()),
            pa.array(factor),
        ]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "keys", "code", "factor"])


def _near(a: pa.RecordBatch, b: pa.RecordBatch, least: float) -> np.ndarray:
    """Which vectors of ``a`` and ``b`` have a cosine of at least ``least``."""
    x, y = unit(matrix(a["vector"])), unit(matrix(b["vector"]))
    size = x.shape[1]
    signs = np.frombuffer(b"".join(a["code"].to_pylist()), np.uint8).reshape(len(a), -1)
    signs = np.unpackbits(signs, axis=1, count=size).astype(np.float32) * 2 - 1
    factor = a["factor"].to_numpy()[:, None]
    estimate = signs @ (y @ _rotation(size)).astype(np.float32).T / (np.sqrt(size) * factor)
    # the estimate errs by the part of y that is at right angles to x
    error = np.sqrt(np.maximum(0, 1 - factor**2) / max(1, size - 1)) / factor * np.sqrt(1 - least**2)
    open_ = estimate + DEVIATIONS * error + 1e-5 >= least
    rows, columns = np.flatnonzero(open_.any(axis=1)), np.flatnonzero(open_.any(axis=0))
    near = np.zeros(open_.shape, bool)
    if len(rows):
        near[np.ix_(rows, columns)] = x[rows] @ y[columns].T >= least
    return near & open_


def _links(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """For each bucket: numbers of links, as (a, null, n), and spanning links, as (a, b, 0)."""
    for rows in runs(batches, ["length", "place", "key", "low", "high"]):
        low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
        own = rows["own"].to_numpy()
        a = rows if low == high else rows.filter(pa.array(own == low))
        b = rows if low == high else rows.filter(pa.array(own == high))
        if not len(a) or not len(b):
            continue
        near = _near(a, b, least)
        if low == high:
            near |= near.T
            np.fill_diagonal(near, False)
        i, j = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        if not len(i):
            continue
        near = near[np.ix_(i, j)]
        node = [x["node"].to_numpy()[k] for x, k in ((a, i), (b, j))]
        copies = [x["copies"].to_numpy()[k] for x, k in ((a, i), (b, j))]
        keys = [matrix(x["keys"])[k] for x, k in ((a, i), (b, j))]
        counted = near.copy()  # by the first table in which a pair meets
        for table in range(rows["place"][0].as_py()):
            counted &= keys[0][:, table, None] != keys[1][None, :, table]
        ends = [(node[0], counted @ copies[1])]
        if low != high:
            ends.append((node[1], copies[0] @ counted))
        start, end = _spanning(near)
        nodes = np.concatenate([*(x for x, _ in ends), node[0][start]])
        other = np.r_[np.zeros(len(nodes) - len(start), np.int64), node[1][end]]
        no_other = np.arange(len(nodes)) < len(nodes) - len(start)
        number = np.r_[np.concatenate([n for _, n in ends]), np.zeros(len(start), np.int64)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes), pa.array(other, mask=no_other), pa.array(number.astype(np.int64))], ["a", "b", "n"]
        )


def _spanning(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few of the links between rows and columns that connect all that ``near`` connects."""
    starts, ends = [], []
    reached_by = np.full(near.shape[1], -1)
    for row in range(len(near)):
        columns = np.flatnonzero(near[row])
        new = columns[reached_by[columns] < 0]
        reached_by[new] = row
        # one link to each earlier row whose columns this one shares
        _, first = np.unique(reached_by[columns], return_index=True)
        linked = np.union1d(new, columns[first])
        starts.append(np.full(len(linked), row))
        ends.append(linked)
    return np.concatenate(starts), np.concatenate(ends)


@keeps_columns("column", "vec_id")
def with_links(vectors: DataFrame, least: float = LEAST, column: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """Adds ``n_links``, the other rows whose cosine with a row is at least ``least``, and
    ``component_id``, the smallest id reachable over such links, the row's own included.

    Links below the limit are never reported; one at the limit is missed with a chance of
    0.5%, a closer one far more rarely. Equal vectors are compared once and all count.
    Vectors of different lengths are never linked. Rows that ``usable`` leaves out have no links and are components of their own.
    """
    distinct = written(
        usable(vectors, column)
        .groupBy(F.col(column).alias("vector"))
        .agg(F.count("*").alias("copies"), F.min(vec_id).alias("least"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    bits = max(4, int(np.ceil(np.log2(max(1, distinct.count()) / EXPECTED))))
    together = (1 - np.arccos(least) / np.pi) ** bits
    tables = int(np.ceil(np.log(MISSED) / np.log(1 - together)))
    coded = written(
        distinct.select("node", "copies", "vector").mapInArrow(
            lambda x: _coded(x, tables, bits),
            f"node long, copies long, vector {distinct.schema['vector'].dataType.simpleString()}, "
            "keys array<int>, code binary, factor double",
        )
    )
    full = written(
        coded.select(F.size("vector").alias("length"), F.posexplode("keys").alias("place", "key"))
        .groupBy("length", "place", "key")
        .count()
        .where(F.col("count") > BLOCK)
        .select("length", "place", "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    )
    found = written(
        coded.select("*", F.size("vector").alias("length"), F.posexplode("keys").alias("place", "key"))
        .join(full, ["length", "place", "key"], "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", F.pmod(F.hash("node"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .drop("blocks", "other")
        .repartition("length", "place", "key", "low", "high")
        .sortWithinPartitions("length", "place", "key", "low", "high")
        .mapInArrow(lambda x: _links(x, least), "a long, b long, n long")
    )
    numbers = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("links"))
    roots = connected(found.where("b is not null").select("a", "b"))
    rooted = (
        distinct.join(numbers, "node", "left")
        .join(roots, "node", "left")
        .select(
            "vector",
            "least",
            F.coalesce("root", "node").alias("root"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    component = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = rooted.join(component, "root").select("vector", "n_links", "component_id")
    return (
        vectors.join(classes, vectors[column] == classes["vector"], "left")
        .drop("vector")
        .withColumn("n_links", F.coalesce("n_links", F.lit(0)).cast("long"))
        .withColumn("component_id", F.coalesce("component_id", vec_id))
    )


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of every vector under ``root``; each component keeps one."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    kept = F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept")
    return with_links(vectors).select("vec_id", "n_links", "component_id", kept)
