"""Helpers that several operators of this subpackage use."""

from __future__ import annotations

import functools
import inspect
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Slices into which an ordered group is cut for running totals.
SLICES = 4096


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables that all executors see.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session without that
    setting gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def written(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read again.

    Cuts the lineage: later steps neither recompute it nor lose it with an executor.
    """
    path = f"{shared_folder(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_new(df: DataFrame, names: list[str], *new: Column) -> DataFrame:
    """The columns ``names`` of the struct ``row``, and the columns ``new``.

    Operators carry a user's row as one struct, so that none of its columns can clash with
    their own. A new column takes the place of one that has its name.
    """
    added = df.select(*new).columns
    taken = {c.lower() for c in added}
    return df.select(*(F.col("row").getField(c).alias(c) for c in names if c.lower() not in taken), *new)


def keeps_columns(*used: str) -> Callable:
    """Lets an operator meet only the columns it uses under their names.

    ``used`` names columns, or parameters of the operator that name them. All other columns
    of its first argument are renamed before and get their names back after, so that none
    clashes with the operator's own. A column that the operator adds takes the place of a
    given one of its name.
    """

    def wrapped(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(operator)
        def run(df: DataFrame, *args, **kwargs) -> DataFrame:
            given = inspect.signature(operator).bind(df, *args, **kwargs)
            given.apply_defaults()
            own = {given.arguments.get(c, c) for c in used}
            aside = {c: f"_given_{i}" for i, c in enumerate(df.columns) if c not in own}
            if not aside:
                return operator(df, *args, **kwargs)
            found = operator(df.withColumnsRenamed(aside), *args, **kwargs)
            added = [c for c in found.columns if c not in own and c not in aside.values()]
            taken = {c.lower() for c in added}
            back = [F.col(aside.get(c, c)).alias(c) for c in df.columns
                    if aside.get(c, c) in found.columns and c.lower() not in taken]
            return found.select(*back, *added)

        return run

    return wrapped


def unit_interval(*columns: Column) -> Column:
    """A pseudo-random number in (0, 1) that depends on the columns' values only."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def with_running_total(
    df: DataFrame, name: str, group: str, position: Column, order: list[Column], value: Column
) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the group's earlier rows.

    ``position`` in [0, 1) places a row in its group and never falls along ``order``. Each
    group is cut into slices by it; sums of slices are added up first, so that no task
    holds a whole group. ``group`` must not be null.
    """
    placed = df.withColumn("_slice", F.floor(position * SLICES).cast("int")).withColumn("_value", value)
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        placed.groupBy(group, "_slice")
        .agg(F.sum("_value").alias("_sum"))
        .select(group, "_slice", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_total_before"))
    )
    inside = (
        Window.partitionBy(group, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        placed.withColumn("_total_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
        .join(before, [group, "_slice"])
        .withColumn(name, F.col("_total_before") + F.col("_total_inside"))
        .drop("_slice", "_value", "_total_inside", "_total_before")
    )


def connected(links: DataFrame) -> DataFrame:
    """Components of the graph with the long columns ``a`` and ``b`` as links.

    Returns (node, root) for each node that has a link to another one; root is the
    component's smallest node. Alternates two steps until nothing changes: tie each node's
    larger neighbours to its smallest one, then each node's smaller neighbours. Rows never
    gather by component, and the number of rounds grows with the logarithm of the size.
    """
    edges = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (
            both.join(smallest, "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
            .distinct()
        )
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a")
        edges = written(
            small.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*")
            .where("a <> b")
            .distinct()
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
