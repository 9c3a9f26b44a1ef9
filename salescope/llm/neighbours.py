"""Approximate nearest neighbours by learned partitions.

A neighbour graph of a sample is cut into partitions of equal size with few edges between
them, and a small classifier learns to tell a vector's partition. It places every vector,
and routes each query to its most probable partitions, which are searched exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm.shared import unit_interval, written
from salescope.llm.vectors import by_length, matrix, runs, unit, usable

NEAREST = 5
#: Vectors on which the partitions are learned; all others are placed by the classifier.
SAMPLE = 12_000
#: Most partitions, and sample vectors that each needs at least.
PARTITIONS, LEAST_FILLED = 16, 100
#: Share of true neighbours that the routing must reach among held-out vectors.
RECALL = 0.96
#: Rows of a partition, and queries to it, that one group of a task holds.
ROWS, QUERIES = 32_768, 8_192


def _neighbour_graph(x: np.ndarray, count: int) -> np.ndarray:
    """For each row its ``count`` nearest other rows."""
    nearest = []
    for at in range(0, len(x), 200):
        near = x[at : at + 200] @ x.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        nearest.append(np.argpartition(near, -count, axis=1)[:, -count:].copy())
    return np.concatenate(nearest)


def _balanced_cut(x: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 30) -> np.ndarray:
    """Partitions of equal size, at most one apart, that keep neighbours together.

    Starts from halvings between two far rows. In each round every row asks for the
    partition that holds most of its neighbours; the most eager ones get in while it has
    room, and the others go where room is left.
    """
    part = np.zeros(len(x), int)
    chosen = np.random.default_rng(3)
    for level in range(parts.bit_length() - 1):
        for p in range(1 << level):
            rows = np.flatnonzero(part == p)
            pivot = x[rows[chosen.integers(len(rows))]]
            side = x[rows] @ (x[rows[np.argmin(x[rows] @ pivot)]] - pivot)
            part[rows[np.argsort(side, kind="stable")[len(rows) // 2 :]]] += 1 << level
    room = np.array([len(x) * (p + 1) // parts - len(x) * p // parts for p in range(parts)])
    back = np.argsort(graph.ravel(), kind="stable") // graph.shape[1]
    to, best, best_kept = np.sort(graph.ravel()), part, -1
    for _ in range(rounds):
        votes = np.stack([np.bincount(to, part[back] == p, len(x)) for p in range(parts)], axis=1)
        votes += np.stack([(part[graph] == p).sum(axis=1) for p in range(parts)], axis=1)
        kept = votes[np.arange(len(x)), part].sum()
        if kept > best_kept:
            best, best_kept = part, kept
        part, left = np.full(len(x), -1), room.copy()
        votes += chosen.random(votes.shape) * 0.5
        while (part < 0).any():
            rows = np.flatnonzero(part < 0)
            open_votes = np.where(left > 0, votes[rows], -1)
            wish = open_votes.argmax(axis=1)
            eager = np.argsort(-open_votes.max(axis=1), kind="stable")
            for p in np.unique(wish):
                taken = rows[eager[wish[eager] == p][: left[p]]]
                part[taken] = p
                left[p] -= len(taken)
    return best


def _classifier(x: np.ndarray, part: np.ndarray, parts: int, steps: int = 300) -> np.ndarray:
    """Weights of a softmax regression from vectors to partitions, the last row added."""
    x = np.c_[x, np.ones(len(x))]
    weights, speed, spread = (np.zeros((x.shape[1], parts)) for _ in range(3))
    for step in range(1, steps + 1):  # Adam on all rows at once
        score = np.exp(x @ weights - (x @ weights).max(axis=1, keepdims=True))
        score /= score.sum(axis=1, keepdims=True)
        score[np.arange(len(x)), part] -= 1
        slope = x.T @ score / len(x) + 1e-5 * weights
        speed = 0.9 * speed + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        weights -= 0.2 * (speed / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return weights


def _ranked(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Partitions of each row, the most probable first."""
    return np.argsort(-(x @ weights[:-1] + weights[-1]), axis=1, kind="stable").astype(np.int32)


def learned_partitions(sample: np.ndarray, nearest: int = NEAREST, recall: float = RECALL) -> tuple[np.ndarray, int]:
    """The classifier's weights, and the number of partitions that a query has to visit.

    That number is measured on a fifth of the sample which neither graph nor classifier saw.
    """
    x = unit(sample)
    parts = 1 << max(0, min(PARTITIONS, len(x) // LEAST_FILLED).bit_length() - 1)
    if parts == 1:
        return np.zeros((x.shape[1] + 1, 1)), 1
    seen = x[len(x) // 5 :]
    weights = _classifier(seen, _balanced_cut(seen, _neighbour_graph(seen, 10), parts), parts)
    order = _ranked(x, weights)
    true = _neighbour_graph(x, nearest)[: len(x) // 5]
    visit = (order[: len(true), None, :] == order[true, 0][:, :, None]).argmax(axis=2)
    reached = np.array([(visit <= n).mean() for n in range(parts)])
    return weights, int(np.argmax(reached >= recall)) + 1


def _best(query: np.ndarray, own: np.ndarray, x: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """(query row, id, cosine) of each query's ``count`` nearest rows of ``x`` but its own."""
    near = query @ x.T
    near[own[:, None] == ids[None, :]] = -np.inf
    least = np.partition(near, -count, axis=1)[:, -count] if near.shape[1] > count else np.full(len(near), -2.0)
    # ties need equal sums: products are added up once more, in the same order everywhere
    i, j = np.nonzero(near >= np.maximum(least, -2)[:, None] - 1e-9)
    return _first(i, ids[j], (query[i] * x[j]).sum(axis=1), count)


def _first(row: np.ndarray, ids: np.ndarray, score: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    order = np.lexsort((ids, -score, row))
    row, ids, score = row[order], ids[order], score[order]
    begin = np.searchsorted(row, row)
    kept = np.arange(len(row)) - begin < count
    return row[kept], ids[kept], score[kept]


def _searched(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    for rows in runs(batches, ["part", "chunk", "block"]):
        asks = rows["asks"].to_numpy(zero_copy_only=False)
        x, ids = unit(matrix(rows["vector"])), rows["id"].to_numpy()
        query, own, x, ids = x[asks], ids[asks], x[~asks], ids[~asks]
        if not len(x):
            continue
        for at in range(0, len(query), 256):
            row, found, score = _best(query[at : at + 256], own[at : at + 256], x, ids, count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[at + row]), pa.array(found), pa.array(score)], ["query_id", "vec_id", "score"]
            )


def nearest_vectors(
    vectors: DataFrame, asks: Column, nearest: int = NEAREST, column: str = "embedding", vec_id: str = "vec_id"
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``nearest`` rows by cosine for each row that ``asks``.

    All rows but the query's own are candidates, ties go to the smaller id, and ids must be
    unique. Vectors are compared with those of their own length. Rows that ``usable`` leaves out, or whose id is null, neither ask nor are found.
    """
    rows = usable(vectors.where(F.col(vec_id).isNotNull()), column).select(
        F.col(vec_id).alias("id"), F.col(column).alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks")
    )
    number = max(1, rows.count())
    drawn = rows.where(unit_interval("id") < SAMPLE / number).orderBy("id").select("vector").toArrow()
    samples = by_length(drawn.combine_chunks().to_batches())
    learned = {x.shape[1]: learned_partitions(x, nearest) for x in (matrix(batch["vector"]) for batch in samples)}

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_length(batches):
            x = unit(matrix(batch["vector"]))
            # a length too rare for the sample has a single partition
            weights, visits = learned.get(x.shape[1], (np.zeros((x.shape[1] + 1, 1)), 1))
            order = _ranked(x, weights)[:, :visits] if weights.shape[1] > 1 else np.zeros((len(x), 1), np.int32)
            order = order + np.int32(x.shape[1] * PARTITIONS)  # no partition holds two lengths
            parts = pa.ListArray.from_arrays(
                np.arange(0, order.size + 1, order.shape[1], dtype=np.int32), order.ravel()
            )
            yield pa.RecordBatch.from_arrays([*batch.columns, parts], [*batch.schema.names, "parts"])

    kind = rows.schema["vector"].dataType.simpleString()
    index = written(rows.mapInArrow(placed, f"id long, vector {kind}, asks boolean, parts array<int>"))
    # of equal vectors, only those with the smallest ids can be among the nearest
    same = Window.partitionBy("vector").orderBy("id")
    found = (
        index.select("id", "vector", F.col("parts")[0].alias("part"))
        .withColumn("_n", F.row_number().over(same))
        .where(F.col("_n") <= nearest + 1)
        .drop("_n")
    )
    queries = index.where("asks").select("id", "vector", F.explode("parts").alias("part"))
    sizes = index.groupBy(F.col("parts")[0].alias("part")).agg(F.ceil(F.count("*") / ROWS).cast("int").alias("chunks"))
    blocks = queries.groupBy("part").agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("blocks"))
    shape = F.broadcast(written(sizes.join(blocks, "part")))  # one row for each partition

    def every(number: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(number) - 1))

    def one(number: str) -> Column:
        return F.pmod(F.hash("id"), number)

    both = (
        found.join(shape, "part")
        .withColumns({"chunk": one("chunks"), "asks": F.lit(False)})
        .withColumn("block", every("blocks"))
        .unionByName(
            queries.join(shape, "part")
            .withColumns({"block": one("blocks"), "asks": F.lit(True)})
            .withColumn("chunk", every("chunks"))
        )
    )
    near = (
        both.drop("chunks", "blocks")
        .repartition("part", "chunk", "block")
        .sortWithinPartitions("part", "chunk", "block")
        .mapInArrow(lambda x: _searched(x, nearest), "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (
        near.withColumn("rank", rank)
        .where(F.col("rank") <= nearest)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one under ``root``."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_vectors(vectors, F.col("vec_id") % 50 == 0)
