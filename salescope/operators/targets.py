"""Monthly targets and pacing rates: how much of the month's target is due.

A region's forecast for a report is its monthly target times the share of the
month due by (month to date) or on (one day) the report's working day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.parsing import parse_decimal
from salescope.operators.common import first_by
from salescope.operators.regions import PLACEHOLDER_REGION

# Target columns: trials ("generated" pieces), direct orders, units, value.
TARGET_MEASURES = ["tr_pieces", "do_pieces", "sales_u", "sales_eur"]


def cutoff_rates(rates: DataFrame, month, dia: Column | int) -> DataFrame:
    """The four rates of one working day of one month, as one row.

    The first row by src_row wins when a day is listed twice.  When no row
    matches, evaluating any rate raises an error naming the month and day,
    instead of silently pacing the forecast at zero.
    """
    dia_c = dia if isinstance(dia, Column) else F.lit(dia)
    picked = rates.where(
        (F.col("month") == F.lit(month)) & (F.col("dia") == dia_c)
    ).agg(
        first_by(["src_row"], ["gen", "entr", "generado", "entregado"]).alias("r"),
        F.count(F.lit(1)).alias("n"),
    )
    missing = F.col("n") == 0
    err = F.raise_error(
        F.concat(
            F.lit("no pacing rate for month "),
            F.lit(month).cast("string"),
            F.lit(" working day "),
            F.coalesce(dia_c.cast("string"), F.lit("NULL")),
        )
    )

    def rate(field: str) -> Column:
        return F.when(missing, err).otherwise(F.col(f"r.{field}")).cast("double")

    return picked.select(
        F.lit(month).alias("month"),
        dia_c.cast("int").alias("dia"),
        rate("gen").alias("mtd_gen"),
        rate("entr").alias("mtd_deliv"),
        rate("generado").alias("day_gen"),
        rate("entregado").alias("day_deliv"),
    )


def month_targets(sales_targets: DataFrame, month, period: str = "mtd") -> DataFrame:
    """Monthly targets summed per upper-cased region, as exact decimals.

    Numbers are parsed leniently with fill 0; NULL regions drop and, for the
    one-day card, so does the placeholder label.  Sums stay DECIMAL so that a
    total over regions does not depend on the order of additions.
    """
    if period not in ("mtd", "daily"):
        raise ValueError(f"period must be 'mtd' or 'daily', not {period!r}")
    t = sales_targets.where(F.col("month") == F.lit(month))
    keep = F.col("region").isNotNull()
    if period == "daily":
        keep = keep & (F.col("region") != F.lit(PLACEHOLDER_REGION))
    t = t.where(keep).select(
        F.upper("region").alias("region"),
        *[parse_decimal(c, 0).alias(c) for c in TARGET_MEASURES],
    )
    sums = t.groupBy("region").agg(*[F.sum(c).alias(c) for c in TARGET_MEASURES])
    if period == "mtd":
        pieces = F.col("tr_pieces") + F.col("do_pieces")
    else:
        pieces = F.col("tr_pieces")
    return sums.select(
        "region",
        pieces.alias("tgt_pieces"),
        F.col("sales_u").alias("tgt_units"),
        F.col("sales_eur").alias("tgt_value"),
    )


def pace_rates(rates_row: DataFrame, period: str) -> tuple[Column, Column]:
    """(pieces rate, units-and-value rate): fields of one scalar subquery."""
    g, d = ("mtd_gen", "mtd_deliv") if period == "mtd" else ("day_gen", "day_deliv")
    one = rates_row.select(F.struct(F.col(g).alias("gen"), F.col(d).alias("deliv"))).scalar()
    return one.getField("gen"), one.getField("deliv")


def paced_forecast(targets: DataFrame, gen_rate: Column, deliv_rate: Column) -> DataFrame:
    """region, fc_pieces, fc_units, fc_value: targets times their rates.

    Pieces use the "generated" rate; units and value the "delivered" one.  A
    NULL rate gives NULL forecasts.
    """
    return targets.select(
        "region",
        (F.col("tgt_pieces").cast("double") * gen_rate).alias("fc_pieces"),
        (F.col("tgt_units").cast("double") * deliv_rate).alias("fc_units"),
        (F.col("tgt_value").cast("double") * deliv_rate).alias("fc_value"),
    )


def shop_targets(sales_targets: DataFrame, month) -> DataFrame:
    """shop_code and the month's exact target sums per shop (pieces = trials + direct)."""
    t = sales_targets.where((F.col("month") == F.lit(month)) & F.col("code").isNotNull()).select(
        F.col("code").alias("shop_code"),
        *[parse_decimal(c, 0).alias(c) for c in TARGET_MEASURES],
    )
    s = t.groupBy("shop_code").agg(*[F.sum(c).alias(c) for c in TARGET_MEASURES])
    return s.select(
        "shop_code",
        (F.col("tr_pieces") + F.col("do_pieces")).alias("tgt_pieces"),
        F.col("sales_u").alias("tgt_units"),
        F.col("sales_eur").alias("tgt_value"),
    )
