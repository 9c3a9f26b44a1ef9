"""History jobs: many report periods computed in one pass and stored partitioned.

``region_daily_history`` stores the one-day card of every day of a date range, each against
the same calendar day a year earlier; ``daily_scorecard_all_days`` does so for one month, and
``mtd_scorecard_by_month`` stores the month-end month-to-date card of every month of a year.
A period that cannot be reported (no working-day cut-off, or no pacing rate for it) is left
out and listed with its reason in a table beside the cards, instead of failing the whole job.

A run replaces the cards and the skip entries of exactly its own periods. So a range can be
stored in pieces, in any order and with overlaps, and a period that can no longer be reported
loses its stored card.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import orders as O
from salescope.operators import periodic as PC
from salescope.operators.periods import as_date, month_end, month_start
from salescope.plans import defaults
from salescope.sources.storage import new_folder, replace_periods, stored_periods
from salescope.sources.tables import tables


def _daily(spark: SparkSession, root: str, start, end) -> tuple[DataFrame, DataFrame]:
    t = tables(spark, root)
    current = O.current_order_lines(t.order_lines, O.CARD_COLUMNS, with_versions=False)
    return PC.daily_cards(current, t.shop_days, t.shop_regions, t.sales_targets,
                          t.pacing_rates, as_date(start), as_date(end))


def _stored(found: tuple[DataFrame, DataFrame], out: str, period: str, first, last, step: str) -> DataFrame:
    """Store cards and skipped periods from ``first`` to ``last``; return the stored cards."""
    cards, skipped = found
    spark = cards.sparkSession
    every = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr(f"interval 1 {step}"))).alias(period)
    periods = spark.range(1).select(every)
    replace_periods(skipped, periods, f"{out}/skipped", period)
    replace_periods(cards, periods, f"{out}/cards", period)
    return stored_periods(spark, f"{out}/cards", cards).where(F.col(period).between(F.lit(first), F.lit(last)))


def region_daily_history(spark: SparkSession, root: str, out: str | None = None,
                         start=defaults.HISTORY_START, end=defaults.HISTORY_END) -> DataFrame:
    """Store the one-day regional card of every day from ``start`` to ``end`` under ``out``.

    Cards go to ``out/cards`` and skipped days to ``out/skipped``, both partitioned by day.
    Returns the range's stored cards.
    """
    start, end = as_date(start), as_date(end)
    found = _daily(spark, root, start, end)
    return _stored(found, out or new_folder(spark, "daily-history"), "day", start, end, "day")


def daily_scorecard_all_days(spark: SparkSession, root: str, month=defaults.REPORT_MONTH,
                             out: str | None = None) -> DataFrame:
    """Store the one-day regional card for every day of ``month``; return the stored cards."""
    return region_daily_history(spark, root, out, month_start(month), month_end(month))


def daily_scorecard_skipped_days(spark: SparkSession, root: str,
                                 month=defaults.REPORT_MONTH) -> DataFrame:
    """Days of ``month`` left out of the one-day history, with the reason."""
    return _daily(spark, root, month_start(month), month_end(month))[1]


def _monthly(spark: SparkSession, root: str, year: int) -> tuple[DataFrame, DataFrame]:
    t = tables(spark, root)
    return PC.mtd_cards_by_month(t.shop_days, t.shop_regions, t.sales_targets,
                                 t.pacing_rates, year)


def mtd_scorecard_by_month(spark: SparkSession, root: str, year: int = defaults.REPORT_YEAR,
                           out: str | None = None) -> DataFrame:
    """Store the month-end month-to-date card for every month of ``year``; return the cards."""
    first, last = as_date(f"{year}-01-01"), as_date(f"{year}-12-01")
    return _stored(_monthly(spark, root, year), out or new_folder(spark, "monthly-history"), "month", first, last, "month")


def mtd_scorecard_skipped_months(spark: SparkSession, root: str,
                                 year: int = defaults.REPORT_YEAR) -> DataFrame:
    """Months of ``year`` left out of the month-end history, with the reason."""
    return _monthly(spark, root, year)[1]
