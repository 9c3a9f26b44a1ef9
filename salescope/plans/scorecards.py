"""Regional scorecards: month to date from shop-day rows, one day from order lines.

Each job reads the extracts under ``root`` and returns the card as a lazy
DataFrame with the columns

    metric, region, is_total, actual, forecast, prior, pct_vs_fc, pct_vs_py

one row per metric ('pieces', 'units', 'value') and region label, plus a
'Total' row per metric.  Forecasts are monthly targets paced by the share of
the month due at the current year's working-day cut-off; the job fails with a
clear error when that day has no pacing-rate row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.labels import grouped, sign_flag, signed_pct_text
from salescope.operators import orders as O
from salescope.operators import periods as P
from salescope.operators import scorecard as SC
from salescope.operators import targets as TG
from salescope.operators.common import sum0
from salescope.operators.regions import clean_region_labels, regions_with_clean_labels
from salescope.plans import defaults
from salescope.sources.tables import Tables, tables


# ---------------------------------------------------------------- month to date

def mtd_frames(spark: SparkSession, root: str, as_of=defaults.AS_OF,
               align: str = "own", prior_join: str = "inner",
               shop_days: DataFrame | None = None):
    """The building blocks of the month-to-date card, as lazy DataFrames.

    ``shop_days`` replaces the extract under ``root`` (for instance with the
    rows a stream has received so far).
    """
    t = tables(spark, root)
    sd = t.shop_days if shop_days is None else shop_days
    mtd = P.month_to_date(sd, as_of, align)
    totals = SC.region_totals(mtd, t.shop_regions)
    kpis = SC.derive_kpis(totals, "mtd")
    actual = P.mtd_year(kpis, "CY")
    prior = P.mtd_year(kpis, "PY")
    cy_cut, _ = P.cutoff_scalars(sd, as_of)
    month = P.month_start(as_of)
    rates = TG.cutoff_rates(t.pacing_rates, month, cy_cut)
    gen, deliv = TG.pace_rates(rates, "mtd")
    targets = TG.month_targets(t.sales_targets, month, "mtd")
    aligned = SC.align_scenarios(actual, targets, prior, prior_join)
    return {
        "mtd": mtd,
        "totals": totals,
        "targets": targets,
        "rates": rates,
        "gen": gen,
        "deliv": deliv,
        "aligned": aligned,
    }


def mtd_scorecard(spark: SparkSession, root: str, as_of=defaults.AS_OF,
                  align: str = "own", prior_join: str = "inner",
                  shop_days: DataFrame | None = None) -> DataFrame:
    """Month-to-date scorecard per cleaned region label, with Total rows.

    ``align='working_day'`` cuts the prior year at the current year's working
    day; ``prior_join='left'`` keeps labels that have no prior-year rows.
    """
    f = mtd_frames(spark, root, as_of, align, prior_join, shop_days)
    return SC.scorecard_rows(f["aligned"], f["gen"], f["deliv"])


def mtd_scorecard_aligned_cutoff(spark: SparkSession, root: str,
                                 as_of=defaults.AS_OF) -> DataFrame:
    """Month-to-date card with the prior year cut at the current year's working day."""
    return mtd_scorecard(spark, root, as_of, align="working_day")


def mtd_scorecard_left_prior(spark: SparkSession, root: str,
                             as_of=defaults.AS_OF) -> DataFrame:
    """Month-to-date card that keeps labels without prior-year rows (prior 0)."""
    return mtd_scorecard(spark, root, as_of, prior_join="left")


def region_totals(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """Month-to-date sums per year and cleaned region label."""
    totals = mtd_frames(spark, root, as_of)["totals"]
    return totals.select(
        "year", "region",
        *[F.col(c).cast("bigint").alias(c) for c in
          ["trials_activated", "direct_orders", "sales_units"]],
        F.col("sales_value").cast("decimal(28,2)").alias("sales_value"),
        F.col("appointments_completed").cast("bigint").alias("appointments_completed"),
    )


def paced_forecast(spark: SparkSession, root: str, as_of=defaults.AS_OF,
                   period: str = "mtd") -> DataFrame:
    """Each region's monthly target paced to the report's working day."""
    t = tables(spark, root)
    cy_cut, _ = P.cutoff_scalars(t.shop_days, as_of)
    month = P.month_start(as_of)
    rates = TG.cutoff_rates(t.pacing_rates, month, cy_cut)
    gen, deliv = TG.pace_rates(rates, period)
    return TG.paced_forecast(TG.month_targets(t.sales_targets, month, period), gen, deliv)


def cutoff_rates(spark: SparkSession, root: str, month=defaults.REPORT_MONTH,
                 dia: int = 12) -> DataFrame:
    """The four pacing rates of one working day of one month."""
    return TG.cutoff_rates(tables(spark, root).pacing_rates, P.as_date(month), dia)


def align_scenarios(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """Actual, paced forecast and prior year per label, before percentages."""
    f = mtd_frames(spark, root, as_of)
    return SC.aligned_forecasts(f["aligned"], f["gen"], f["deliv"])


def scorecard_totals(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """The Total rows of the month-to-date card."""
    card = mtd_scorecard(spark, root, as_of)
    return card.where(F.col("is_total")).select(
        "metric", "actual", "forecast", "prior", "pct_vs_fc", "pct_vs_py"
    )


def scorecard_blocks(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """The month-to-date card laid out as three numbered blocks."""
    return SC.scorecard_blocks(mtd_scorecard(spark, root, as_of))


def variance_pct(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """Deltas and safe percentages of every card row."""
    return SC.variance_columns(mtd_scorecard(spark, root, as_of))


def derive_kpis(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """Pieces, units and value on every month-to-date row of both years."""
    mtd = P.month_to_date(tables(spark, root).shop_days, as_of)
    return SC.derive_kpis(mtd, "mtd").select(
        "year", "src_file", "src_row", "shop_code", "pieces", "units",
        F.col("value").cast("decimal(18,2)").alias("value"),
    )


def format_scorecard(spark: SparkSession, root: str, as_of=defaults.AS_OF,
                     decimals: int = 0) -> DataFrame:
    """Text form of the card: grouped figures, euro sign, signed percentages."""
    card = mtd_scorecard(spark, root, as_of)
    actual = grouped("actual", decimals)
    return card.select(
        "metric",
        "region",
        F.when(F.col("metric") == "value", F.concat(F.lit("€"), actual))
        .otherwise(actual).alias("actual_text"),
        signed_pct_text("pct_vs_fc").alias("fc_text"),
        signed_pct_text("pct_vs_py").alias("py_text"),
        sign_flag("pct_vs_fc").alias("fc_flag"),
        sign_flag("pct_vs_py").alias("py_flag"),
    )


# -------------------------------------------------------------------- one day

def daily_card(t: Tables, figures: DataFrame, day) -> DataFrame:
    """The one-day card from figures of both days per line or per shop.

    ``figures`` has shop_code and pieces, units and value of the day (``_cy``) and of the
    prior-year day (``_py``), as :func:`salescope.operators.orders.day_figures` gives them.
    """
    day = P.as_date(day)
    mapped = regions_with_clean_labels(figures, t.shop_regions)
    types = {"pieces": "bigint", "units": "bigint", "value": "decimal(28,2)"}
    # both years come from the same sums, so only the targets are joined
    sums = mapped.where(F.col("region").isNotNull()).groupBy("region").agg(
        *[sum0(f"{m}_{year}").cast(kind).alias(f"{side}_{m}")
          for side, year in (("act", "cy"), ("py", "py")) for m, kind in types.items()]
    )
    cy_cut, _ = P.cutoff_scalars(t.shop_days, day)
    month = P.month_start(day)
    rates = TG.cutoff_rates(t.pacing_rates, month, cy_cut)
    gen, deliv = TG.pace_rates(rates, "daily")
    targets = TG.month_targets(t.sales_targets, month, "daily")
    return SC.scorecard_rows(sums.join(targets, "region", "left"), gen, deliv)


def daily_scorecard(spark: SparkSession, root: str, day=defaults.DAY,
                    prior_day=defaults.PRIOR_DAY, current: DataFrame | None = None) -> DataFrame:
    """One-day scorecard per region from the current version of every order line.

    ``current`` replaces the current-state table derived from the extract
    under ``root`` (for instance with the table a stream maintains).
    """
    t = tables(spark, root)
    if current is None:
        current = O.current_order_lines(t.order_lines, O.CARD_COLUMNS, with_versions=False)
    return daily_card(t, O.day_figures(current, P.as_date(day), P.as_date(prior_day)), day)


def clean_region_labels_job(spark: SparkSession, root: str) -> DataFrame:
    """The shop-to-region map without placeholder labels, upper-cased."""
    return clean_region_labels(tables(spark, root).shop_regions).select("code", "region")


def signed_sales(spark: SparkSession, root: str, day=defaults.DAY) -> DataFrame:
    """Each current line's units and value attributed to ``day`` (returns negative)."""
    cur = O.current_order_lines(tables(spark, root).order_lines, O.CARD_COLUMNS, with_versions=False)
    d = P.as_date(day)
    return cur.select("line_id", "shop_code", O.signed_units(d).alias("units"),
                      O.signed_value(d).alias("value"))


def trial_activations(spark: SparkSession, root: str, day=defaults.DAY) -> DataFrame:
    """Each current line's trial pieces that took effect on ``day``."""
    cur = O.current_order_lines(tables(spark, root).order_lines, O.CARD_COLUMNS, with_versions=False)
    return cur.select("line_id", "shop_code", O.trials_on(P.as_date(day)).alias("trials"))


def shop_scorecard(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """Month-to-date card per shop: actual, paced shop target and prior year.

    One row per metric and shop with current-year month-to-date rows.  The
    shop's own monthly target (target-sheet rows with its code) is paced with
    the month's rates; the prior year is the shop's own prior-year
    month-to-date figure (0 for a shop without prior-year rows, so new shops
    stay visible).  region is the shop's cleaned label, NULL when unmapped
    (the smallest label when a code is listed twice).  Percentages follow the
    card's zero-base rule.
    """
    f = mtd_frames(spark, root, as_of)
    t = tables(spark, root)
    kpis = SC.derive_kpis(f["mtd"], "mtd")
    per_shop = kpis.groupBy("year", "shop_code").agg(
        F.sum("pieces").alias("pieces"), F.sum("units").alias("units"),
        F.sum("value").cast("decimal(28,2)").alias("value"),
    )
    cy = per_shop.where(F.col("year") == "CY").drop("year")
    py = per_shop.where(F.col("year") == "PY").drop("year")
    month = P.month_start(as_of)
    tg = TG.shop_targets(t.sales_targets, month)
    labels = clean_region_labels(t.shop_regions).groupBy(F.col("code").alias("shop_code")).agg(
        F.min("region").alias("region"))
    j = (
        cy.join(tg, "shop_code", "left")
        .join(py.select("shop_code", *[F.col(m).alias(f"py_{m}") for m in ("pieces", "units", "value")]),
              "shop_code", "left")
        .join(labels, "shop_code", "left")
        .withColumns({"_gen": f["gen"], "_deliv": f["deliv"]})
    )
    rate = {"pieces": F.col("_gen"), "units": F.col("_deliv"), "value": F.col("_deliv")}
    card = j.select(F.inline(F.array(*[
        F.struct(
            F.lit(m).alias("metric"), F.col("shop_code").alias("shop_code"), F.col("region").alias("region"),
            F.col(m).cast("double").alias("actual"),
            F.coalesce(F.col(f"tgt_{m}").cast("double") * rate[m], F.lit(0.0)).alias("forecast"),
            F.coalesce(F.col(f"py_{m}"), F.lit(0)).cast("double").alias("prior"),
        ) for m in ("pieces", "units", "value")
    ])))
    return SC.with_percentages(card)
