"""Data-quality checks on the extracts that the reports depend on."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators.regions import PLACEHOLDER_REGION

log = logging.getLogger(__name__)


def repeated_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """table_name, key_value, n_rows, n_variants for keys listed more than once.

    n_variants counts distinct combinations of the other columns, NULL
    counting as a value (a struct is never NULL, its fields may be).
    """
    others = [c for c in df.columns if c != key]
    g = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*others)).alias("n_variants"),
    )
    return g.where(F.col("n_rows") > 1).select(
        F.lit(table_name).alias("table_name"),
        F.col(key).alias("key_value"),
        "n_rows",
        "n_variants",
    )


def dimension_key_check(shop_regions: DataFrame, shop_geocodes: DataFrame) -> DataFrame:
    """Shop codes listed more than once in the region map or the geocode list."""
    return repeated_keys(shop_regions, "shop_regions", "code").unionByName(
        repeated_keys(shop_geocodes, "shop_geocodes", "shop_code")
    )


def enforce_empty(report: DataFrame, what: str, on_rows: str = "warn") -> DataFrame:
    """Warn about (``'warn'``) or fail on (``'fail'``) a non-empty check result.

    Looking for a first row is a ``limit(1)`` action, so the check stops as
    soon as one offending row is found.
    """
    if on_rows not in ("warn", "fail", "ignore"):
        raise ValueError("on_rows must be 'warn', 'fail' or 'ignore'")
    if on_rows != "ignore" and report.limit(1).count() > 0:
        msg = f"{what}: check returned rows"
        if on_rows == "fail":
            raise ValueError(msg)
        log.warning(msg)
    return report


def rates_coverage_check(shop_days: DataFrame, pacing_rates: DataFrame) -> DataFrame:
    """month, dia, n_rate_rows, has_rate, repeated for every month and working day seen."""
    seen = shop_days.where(F.col("working_day").isNotNull()).select(
        F.trunc("date", "MM").alias("month"), F.col("working_day").alias("dia")
    ).distinct()
    counts = pacing_rates.groupBy("month", "dia").agg(F.count(F.lit(1)).alias("n"))
    j = seen.join(counts, ["month", "dia"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return j.select(
        "month",
        F.col("dia").cast("int").alias("dia"),
        n.alias("n_rate_rows"),
        (n > 0).alias("has_rate"),
        (n > 1).alias("repeated"),
    )


def unmapped_shops(shop_days: DataFrame, order_lines: DataFrame, shop_regions: DataFrame) -> DataFrame:
    """Shops that reach the KPI panel but not the scorecards (no usable region)."""
    codes = (
        shop_days.select(F.col("shop_code"), F.lit(True).alias("sd"), F.lit(False).alias("ol"))
        .unionByName(order_lines.select(F.col("shop_code"), F.lit(False).alias("sd"), F.lit(True).alias("ol")))
        .where(F.col("shop_code").isNotNull())
        .groupBy("shop_code")
        .agg(F.max("sd").alias("in_shop_days"), F.max("ol").alias("in_order_lines"))
    )
    usable = F.col("region").isNotNull() & (F.col("region") != F.lit(PLACEHOLDER_REGION))
    regions = shop_regions.groupBy(F.col("code").alias("shop_code")).agg(
        F.max(F.when(usable, 1).otherwise(0)).alias("has_usable")
    )
    j = codes.join(regions, "shop_code", "left")
    reason = F.when(F.col("has_usable").isNull(), F.lit("missing")).when(
        F.col("has_usable") == 0, F.lit("placeholder")
    )
    return j.where(reason.isNotNull()).select(
        "shop_code", reason.alias("reason"), "in_shop_days", "in_order_lines"
    )
