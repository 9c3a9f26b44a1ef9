"""Shop-to-region mapping: cleaning the hand-kept labels and attaching them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The map's label for "no region"; compared exactly as written.
PLACEHOLDER_REGION = "N/A N/A"


def clean_region_labels(shop_regions: DataFrame, col: str = "region",
                        exclude: tuple[str, ...] = (PLACEHOLDER_REGION,)) -> DataFrame:
    """Drop NULL and placeholder labels, then upper-case the rest.

    Upper-casing happens before any grouping, so labels that differ only in
    case ('Norte', 'NORTE') become one region instead of two.
    """
    r = F.col(col)
    return shop_regions.where(r.isNotNull() & ~r.isin(*exclude)).withColumn(
        col, F.upper(r)
    )


def attach_region(df: DataFrame, shop_regions: DataFrame, key: str = "shop_code",
                  how: str = "left", validate: bool = False) -> DataFrame:
    """Join the raw region label on ``key`` = code by plain equality.

    A code listed twice gives two rows; with ``how='left'`` unmatched rows
    keep a NULL region.  ``validate=True`` makes the job fail instead when any
    code is listed more than once.  The map is small next to the facts, so
    adaptive execution broadcasts it once its measured size is under the
    broadcast threshold and keeps a sort-merge join otherwise.
    """
    m = shop_regions.select(F.col("code").alias("_region_code"), "region")
    out = df.join(m, df[key] == m["_region_code"], how).drop("_region_code")
    return reject_repeated_keys(out, shop_regions, "code", "region map") if validate else out


def reject_repeated_keys(df: DataFrame, dim: DataFrame, key: str, what: str) -> DataFrame:
    """``df`` unchanged, but evaluating it fails when ``dim`` repeats a key.

    The number of repeated keys is an uncorrelated scalar subquery tested in
    a filter, so the check runs inside the same plan as the join it guards.
    """
    repeated = (
        dim.where(F.col(key).isNotNull()).groupBy(key).count()
        .where(F.col("count") > 1).agg(F.count(F.lit(1))).scalar()
    )
    ok = F.when(repeated > 0, F.raise_error(F.concat(
        F.lit(f"{what} lists "), repeated.cast("string"), F.lit(" keys more than once"))
    )).otherwise(F.lit(True))
    return df.where(ok)


def regions_with_clean_labels(df: DataFrame, shop_regions: DataFrame,
                              key: str = "shop_code") -> DataFrame:
    """Inner join to the cleaned labels: unmapped and placeholder rows drop."""
    return attach_region(df, clean_region_labels(shop_regions), key, "inner")
