"""Report periods: prior-year dates, working-day cut-offs, month-to-date rows.

A month-to-date report compares the current year (CY) month of the report date
with the same month a year earlier (PY).  Each year is cut at its own highest
working-day ordinal reached by the report date; only the ordinal is tested, as
the extracts carry one working-day count per month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.operators.common import distinct_rows

DateLike = str | dt.date


def as_date(d: DateLike) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def prior_year(d: DateLike) -> dt.date:
    """Same month and day a year earlier; 29 February becomes 28 February."""
    d = as_date(d)
    try:
        return d.replace(year=d.year - 1)
    except ValueError:
        return d.replace(year=d.year - 1, day=28)


def prior_year_date(c: Column | str) -> Column:
    """Column form of :func:`prior_year` (``add_months`` clamps 29 February)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.add_months(c, -12)


def month_start(d: DateLike) -> dt.date:
    return as_date(d).replace(day=1)


def month_end(d: DateLike) -> dt.date:
    first = month_start(d)
    nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return nxt - dt.timedelta(days=1)


def _in_month_upto(date_col: Column, upto: dt.date) -> Column:
    return date_col.between(F.lit(month_start(upto)), F.lit(upto))


def working_day_cutoff(shop_days: DataFrame, as_of: DateLike) -> DataFrame:
    """One row: as_of, py_as_of, cy_cutoff, py_cutoff.

    Both cut-offs come from one scan whose date filter reaches the parquet
    reader; NULL working days are ignored, and a year without rows gives NULL.
    """
    as_of = as_date(as_of)
    py_as_of = prior_year(as_of)
    d = F.col("date")
    cy = _in_month_upto(d, as_of)
    py = _in_month_upto(d, py_as_of)
    return (
        shop_days.where(cy | py)
        .agg(
            F.max(F.when(cy, F.col("working_day"))).alias("cy_cutoff"),
            F.max(F.when(py, F.col("working_day"))).alias("py_cutoff"),
        )
        .select(
            F.lit(as_of).alias("as_of"),
            F.lit(py_as_of).alias("py_as_of"),
            F.col("cy_cutoff").cast("int").alias("cy_cutoff"),
            F.col("py_cutoff").cast("int").alias("py_cutoff"),
        )
    )


def cutoff_scalars(shop_days: DataFrame, as_of: DateLike) -> tuple[Column, Column]:
    """The CY and PY cut-offs as uncorrelated scalar subqueries."""
    one = working_day_cutoff(shop_days, as_of).select(F.struct("cy_cutoff", "py_cutoff")).scalar()
    return one.getField("cy_cutoff"), one.getField("py_cutoff")


def month_to_date(shop_days: DataFrame, as_of: DateLike,
                  align: str = "own") -> DataFrame:
    """Distinct shop-day rows of both years up to their cut-offs, tagged 'CY'/'PY'.

    ``align='own'`` cuts each year at its own cut-off; ``align='working_day'``
    cuts the prior year at the current year's cut-off.
    """
    if align not in ("own", "working_day"):
        raise ValueError(f"align must be 'own' or 'working_day', not {align!r}")
    as_of = as_date(as_of)
    py_as_of = prior_year(as_of)
    cy_cut, py_cut = cutoff_scalars(shop_days, as_of)
    if align == "working_day":
        py_cut = cy_cut
    d = F.col("date")
    cy_month = d.between(F.lit(month_start(as_of)), F.lit(month_end(as_of)))
    py_month = d.between(F.lit(month_start(py_as_of)), F.lit(month_end(py_as_of)))
    wd = F.col("working_day")
    # The cut-offs are bound to a column once, so the scalar subquery is not
    # repeated inside every condition that uses it.
    rows = shop_days.where(cy_month | py_month).withColumns({"_cy": cy_cut, "_py": py_cut})
    rows = rows.withColumn(
        "year",
        F.when(cy_month & (wd <= F.col("_cy")), F.lit("CY")).when(
            py_month & (wd <= F.col("_py")), F.lit("PY")
        ),
    ).drop("_cy", "_py")
    return distinct_rows(rows.where(F.col("year").isNotNull()))


def mtd_year(mtd: DataFrame, year: str) -> DataFrame:
    return mtd.where(F.col("year") == F.lit(year))


def working_day_calendar(holidays: DataFrame, start: DateLike,
                         end: DateLike, scope: str = "nacional") -> DataFrame:
    """Every day from start to end with ISO week, ISO weekday and working day.

    working_day counts the Monday-to-Friday non-holiday days from the first of
    the month up to the day, inclusive; only holidays of ``scope`` count.  The
    day spine is generated by Spark (``sequence``) and the running count is a
    window over each month, which is at most 31 rows.
    """
    hol = (
        holidays.where(F.col("scope") == F.lit(scope))
        .select(F.col("date").alias("hdate"))
        .distinct()
        .withColumn("is_holiday", F.lit(True))
    )
    days = (
        holidays.sparkSession.range(1)
        .select(
            F.explode(
                F.sequence(F.lit(as_date(start)), F.lit(as_date(end)),
                           F.expr("INTERVAL 1 DAY"))
            ).alias("date")
        )
    )
    dow = F.dayofweek("date")  # 1 = Sunday .. 7 = Saturday
    iso_dow = ((dow + 5) % 7 + 1).cast("int")
    cal = days.join(hol, days["date"] == hol["hdate"], "left").select(
        "date",
        F.weekofyear("date").cast("int").alias("iso_week"),
        iso_dow.alias("iso_dow"),
        F.coalesce(F.col("is_holiday"), F.lit(False)).alias("is_holiday"),
    )
    by_month = Window.partitionBy(F.trunc("date", "MM")).orderBy("date")
    counts = F.when((F.col("iso_dow") <= 5) & ~F.col("is_holiday"), 1).otherwise(0)
    return cal.withColumn(
        "working_day", F.sum(counts).over(by_month).cast("int")
    )
