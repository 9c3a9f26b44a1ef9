"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The source position that identifies a row of each extract; rows that agree
# on it are identical copies loaded twice.
SOURCE_KEYS = {
    "shop_days": ["src_file", "src_row"],
    "order_lines": ["extract_file", "extract_row"],
}


def distinct_rows(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Drop identical repeated rows.

    Copies of a row share their source position, so de-duplicating on those
    two columns (instead of all columns) gives the same result with a narrow
    shuffle key, and the aggregate's map-side partial step collapses a hot
    group of copies before it is shuffled.
    """
    if keys is None:
        keys = SOURCE_KEYS["shop_days"]
    return df.dropDuplicates(keys)


def zero(c: Column | str) -> Column:
    """NULL read as 0 (keeps the column's type)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(0))


def sum0(c: Column | str) -> Column:
    """Sum that skips NULLs and is 0 when nothing is left."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0))


def first_by(order: list[Column | str], payload: list[str]) -> Column:
    """The payload of the row that is smallest by ``order``, as one struct.

    ``min`` over a struct compares field by field, so this is an aggregate
    (with a map-side partial step) rather than a window: a hot key never has
    to be sorted in one task.
    """
    fields = [F.col(c) if isinstance(c, str) else c for c in order]
    names = [f"_o{i}" for i in range(len(fields))]
    return F.min(
        F.struct(*[f.alias(n) for f, n in zip(fields, names)],
                 *[F.col(p) for p in payload])
    )


def last_by(order: list[Column | str], payload: list[str]) -> Column:
    """Like :func:`first_by`, but the row that is greatest by ``order``."""
    fields = [F.col(c) if isinstance(c, str) else c for c in order]
    names = [f"_o{i}" for i in range(len(fields))]
    return F.max(
        F.struct(*[f.alias(n) for f, n in zip(fields, names)],
                 *[F.col(p) for p in payload])
    )


def top_row_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each key by ``order`` (``row_number() == 1``).

    Spark plans this filter with a per-key group limit on the map side of
    the shuffle as well as after it, so a key holding a large share of the
    rows is cut to one row per map task before it is exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_shop_days(shop_days: DataFrame) -> DataFrame:
    """One row per shop and date: the one loaded last, so that restated days count once."""
    order = [F.col(c).desc() for c in ("loaded_at", "src_file", "src_row")]
    return top_row_per_key(shop_days, ["shop_code", "date"], order)
