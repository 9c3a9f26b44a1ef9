"""Jobs that look behind the cards: do the feeds agree, what became of trials, when in the
month sales come in, and how each province does week by week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.operators import matching as M
from salescope.operators import orders as O
from salescope.operators import periods as P
from salescope.operators import yoy as Y
from salescope.operators.common import distinct_rows, latest_shop_days, sum0
from salescope.operators.periodic import day_events
from salescope.plans import defaults
from salescope.sources.tables import tables

MONEY = "decimal(28,2)"


def _current_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current versions of lines with a shop; a version without one still replaces older ones."""
    lines = O.current_order_lines(tables(spark, root).order_lines, O.CARD_COLUMNS, with_versions=False)
    return lines.where(F.col("shop_code").isNotNull())


def _month(date: str) -> Column:
    return F.trunc(date, "MM").cast("date")


def reconcile_orders_with_shop_days(spark: SparkSession, root: str) -> DataFrame:
    """Trials, units and value per month and shop in both feeds, and their difference.

    The one-day card is made from order lines, the month-to-date card from shop days. Lines
    count on the days on which they took effect, were sold or were returned. What only one
    feed has stands against 0. Both feeds are summed before they meet, so that neither needs
    a join of its rows.
    """
    orders = day_events(_current_lines(spark, root)).select(
        _month("event_date").alias("month"), "shop_code", F.lit("orders").alias("feed"),
        F.col("pieces").alias("trials"), "units", "value",
    )
    shop_days = distinct_rows(tables(spark, root).shop_days).select(
        _month("date").alias("month"), "shop_code", F.lit("shop_days").alias("feed"),
        F.col("trials_activated").alias("trials"), F.col("sales_units").alias("units"),
        F.col("sales_value").alias("value"),
    )

    def total(feed: str, metric: str) -> Column:
        return sum0(F.when(F.col("feed") == feed, F.col(metric))).cast(MONEY)

    metrics = ("trials", "units", "value")
    sums = orders.union(shop_days).groupBy("month", "shop_code").agg(
        *(total(feed, m).alias(f"{feed}_{m}") for feed in ("orders", "shop_days") for m in metrics)
    )
    rows = F.inline(F.array(*(
        F.struct(F.lit(m).alias("metric"), F.col(f"orders_{m}").alias("orders_total"),
                 F.col(f"shop_days_{m}").alias("shop_days_total"))
        for m in metrics
    )))
    difference = (F.col("orders_total") - F.col("shop_days_total")).cast(MONEY)
    return sums.select("month", "shop_code", rows).withColumn("difference", difference)


def trial_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What became of the trials that each shop activated in a month.

    A cohort is the month in which trials took effect, NULL if that is not known. Every trial
    is in one of five outcomes: sold in the same month, sold later (or at an unknown date),
    returned, cancelled or pending. The median counts days from effect to sale, line by line.
    """
    trials = _current_lines(spark, root).where(F.col("order_type") == "Trial").withColumn("cohort", _month("effective_date"))
    sold = F.col("status") == "Sold"
    same_month = F.coalesce(_month("sold_date") == F.col("cohort"), F.lit(False))
    outcome = (
        F.when(sold & same_month, "sold_same_month").when(sold, "sold_later")
        .when(F.col("status") == "Returned", "returned").when(F.col("status") == "Cancelled", "cancelled")
        .otherwise("pending")
    )
    names = ("sold_same_month", "sold_later", "returned", "cancelled", "pending")
    counts = trials.withColumn("outcome", outcome).groupBy("cohort", "shop_code").agg(
        sum0("quantity").cast("bigint").alias("trials"),
        *(sum0(F.when(F.col("outcome") == n, F.col("quantity"))).cast("bigint").alias(n) for n in names),
        F.median(F.when(sold, F.datediff("sold_date", "effective_date"))).cast("double").alias("median_days"),
    )
    share = (F.col("sold_same_month") + F.col("sold_later")) / F.col("trials") * 100
    conversion = F.when(F.col("trials") == 0, F.lit(0.0)).otherwise(share)
    return counts.select("cohort", "shop_code", "trials", *names, conversion.alias("conversion_pct"), "median_days")


def pacing_rates_from_history(spark: SparkSession, root: str) -> DataFrame:
    """The pacing-rate sheet as past shop days have it, with no working day missing.

    Per month and working day: the share of the month's pieces and units on that day
    (``generado``, ``entregado``) and up to it (``gen``, ``entr``). A restated shop day counts
    once, as loaded last. A month that adds up to 0 has no shares.
    """
    latest = latest_shop_days(tables(spark, root).shop_days)
    days = latest.where("working_day is not null").groupBy(_month("date").alias("month"), F.col("working_day").cast("int").alias("dia")).agg(
        (sum0("trials_activated") + sum0("direct_orders")).alias("pieces"), sum0("sales_units").alias("units")
    )
    month = Window.partitionBy("month")
    upto = month.orderBy("dia").rowsBetween(Window.unboundedPreceding, 0)

    def share(c: str, part: Column) -> Column:
        return part / F.nullif(F.sum(c).over(month), F.lit(0))

    return days.select(
        "month", "dia",
        share("pieces", F.sum("pieces").over(upto)).alias("gen"), share("units", F.sum("units").over(upto)).alias("entr"),
        share("pieces", F.col("pieces")).alias("generado"), share("units", F.col("units")).alias("entregado"),
    )


def province_weekly_trend(spark: SparkSession, root: str, as_of=defaults.MONTH_END) -> DataFrame:
    """The weekly trend of the five funnel metrics for every province with pairs.

    A shop-week belongs to the province of its first current-year row. Weeks are summed by
    spelling first, so that only those sums are joined to the resolved names.
    """
    t = tables(spark, root)
    pairs = Y.pair_shop_weeks(P.month_to_date(t.shop_days, as_of), texts=("province",))
    figures = [f"{m}_{y}" for m in Y.FUNNEL_METRICS for y in ("cy", "py")]
    by_text = pairs.groupBy("province", "iso_week").agg(*(F.sum(c).alias(c) for c in figures))
    in_month = F.col("date").between(F.lit(P.month_start(as_of)), F.lit(P.month_end(as_of)))
    texts = t.shop_days.where(in_month).select("province").distinct()
    named = M.with_resolved_province(by_text, M.resolve_province(texts, t.province_features))
    named = named.where("resolved is not null").drop("province").withColumnRenamed("resolved", "province")
    return Y.weekly_trend_by(named, "province")
