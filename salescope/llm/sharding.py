"""Even shards by a consistent-hash ring with bounded loads.

Every shard owns many points of a ring, and a row belongs to the next point clockwise from
its own hash. A shard that has reached its share is full; rows that would overflow it go on
clockwise to the next point of a shard with room. So loads are even, and most rows keep
their shard when one is added.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.shared import unit_interval, with_running_total, written

SHARDS = 8
#: Points of each shard on the ring.
POINTS = 256


def ring(shards: int, points: int = POINTS) -> tuple[np.ndarray, np.ndarray]:
    """Places in [0, 1) of all points, in order, and the shard that owns each."""
    places = np.array([[xxhash.xxh64_intdigest(f"{s}/{i}") / 2**64 for i in range(points)] for s in range(shards)])
    order = np.argsort(places, axis=None)
    return places.ravel()[order], order // points


def next_shard(place: Column, shards: int, open_shards: list[int]) -> Column:
    """The shard of the next point clockwise from ``place``, among those with room."""
    places, owners = ring(shards)
    has_room = np.isin(owners, open_shards)
    places, owners = places[has_room], owners[has_room].astype(np.int32)

    @F.pandas_udf("int")
    def found(at: pd.Series) -> pd.Series:
        return pd.Series(owners[np.searchsorted(places, at.to_numpy()) % len(places)])

    return found(place)


def sharded(docs: DataFrame, key: list[str], shards: int = SHARDS, load: str | None = None) -> DataFrame:
    """Adds ``shard`` and ``slot``, a row's place in its shard, from 0 without gaps.

    ``key`` names the columns whose values place a row on the ring; nulls are values like
    any other, and rows that repeat a key start from the same place. Shards hold equal
    numbers of rows, at most one apart, or equal shares of the positive long column ``load``:
    none exceeds its share by a whole row, and one may lack the others' excess. Pass narrow rows: they are stored once per round,
    and each round but the last fills a shard, so there are at most ``shards`` of them.
    """
    weight = F.col(load) if load else F.lit(1).cast("long")
    waiting = docs.withColumn("_place", unit_interval(*key)).withColumn("_load", weight)
    total = waiting.agg(F.sum("_load")).first()[0] or 0
    room = {s: total * (s + 1) // shards - total * s // shards for s in range(shards)}
    placed = None
    while True:
        open_shards = [s for s in room if room[s] > 0] or list(room)
        offered = waiting.withColumn("shard", next_shard(F.col("_place"), shards, open_shards))
        left = F.element_at(F.array(*(F.lit(room[s]) for s in range(shards))), F.col("shard") + 1)
        order = [F.col("_place"), *(F.col(c) for c in key)]
        offered = written(
            with_running_total(offered, "_before", "shard", F.col("_place"), order, F.col("_load"))
            .withColumn("_fits", F.col("_before") < left)
            .drop("_before")
        )
        fits = offered.where("_fits").drop("_fits")
        placed = fits if placed is None else placed.union(fits)
        for shard, load_taken in fits.groupBy("shard").agg(F.sum("_load")).collect():
            room[shard] -= load_taken
        waiting = offered.where("not _fits").drop("_fits", "shard")
        if waiting.isEmpty():
            break
    order = [F.col("_place"), *(F.col(c) for c in key)]
    one = F.lit(1).cast("long")
    return with_running_total(placed, "slot", "shard", F.col("_place"), order, one).drop("_place", "_load")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document under ``root``; shards differ by a row at most."""
    data = F.encode("text", "UTF-8")
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(data, F.lit(b""))).alias("text_crc32"),
    )
    return sharded(docs, ["doc_id", "text_crc32"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
