"""Worst-shop lists beside the headline KPIs.

Within a province shops are ranked by their month-to-date total; nationally
by their single lowest shop-day row.  Ties are broken by shop code, then
name, so the lists are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.operators.common import sum0


def worst_shops_by_total(rows: DataFrame, k: int = 8, by: list[str] | None = None) -> DataFrame:
    """rank, shop_code, shop_descr, total for the k lowest totals (per group of ``by``).

    Totals are summed per (shop_code, shop_descr), rounded half-even to 2
    places; a code keeps its lowest total.  ``row_number() <= k`` over a window
    lets Spark apply a per-group limit before the final shuffle.
    """
    by = by or []
    per_name = rows.groupBy(*by, "shop_code", "shop_descr").agg(
        F.bround(sum0("sales_value"), 2).cast("decimal(28,2)").alias("total")
    )
    per_code = per_name.groupBy(*by, "shop_code").agg(
        F.min(F.struct("total", "shop_descr")).alias("m")
    ).select(*by, "shop_code", F.col("m.shop_descr").alias("shop_descr"), F.col("m.total").alias("total"))
    w = Window.partitionBy(*by).orderBy("total", "shop_code", "shop_descr")
    ranked = per_code.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(*by, "rank", "shop_code", "shop_descr", "total")


def worst_shops_by_row(rows: DataFrame, k: int = 8) -> DataFrame:
    """rank, shop_code, shop_descr, sales_value: shops by their single lowest row.

    Each shop's lowest row (ties: earliest date, then source position) is one
    aggregate; the k lowest of those are a top-k, not a full sort.
    """
    value = F.coalesce(F.col("sales_value"), F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)")
    low = rows.withColumn("_v", value).groupBy("shop_code").agg(
        F.min(F.struct("_v", "date", "src_file", "src_row", "shop_descr")).alias("m")
    ).select("shop_code", F.col("m.shop_descr").alias("shop_descr"), F.col("m._v").alias("sales_value"))
    top = low.orderBy("sales_value", "shop_code").limit(k)
    w = Window.orderBy("sales_value", "shop_code")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "shop_code", "shop_descr", "sales_value"
    )
