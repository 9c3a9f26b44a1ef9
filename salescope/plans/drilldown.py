"""Month-to-date drill-down: periods, year-on-year pairs, KPI panel, funnel, rankings.

The KPI panel and the funnel work on the current-year month-to-date rows,
nationally or scoped to one resolved province; the weekly trend covers the
shop-weeks present in both years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.labels import trend_label as trend_label_col
from salescope.functions.ratios import change_pct as change_pct_col
from salescope.operators import funnel as FN
from salescope.operators import geo as G
from salescope.operators import periods as P
from salescope.operators import ranking as R
from salescope.operators import yoy as Y
from salescope.operators.common import sum0
from salescope.plans import defaults
from salescope.plans.geography import cy_sums_resolved, shop_sums
from salescope.sources.tables import tables

MONEY_TOTAL = "decimal(28,2)"


def _mtd(spark: SparkSession, root: str, as_of, align: str = "own") -> DataFrame:
    return P.month_to_date(tables(spark, root).shop_days, as_of, align)


# --------------------------------------------------------------------- periods

def working_day_cutoff(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """CY and PY working-day cut-offs for the month of the report date."""
    return P.working_day_cutoff(tables(spark, root).shop_days, as_of)


MTD_COLUMNS = [
    "year", "shop_code", "shop_descr", "province", "iso_week", "date",
    "agenda_appointments", "opportunity_tests", "trials_activated", "trials_closed",
    "trial_sales", "appointments_completed", "appointments_cancelled", "direct_orders",
    "sales_units", "sales_value", "working_day", "src_file", "src_row",
]


def month_to_date(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """Distinct shop-day rows of both years up to each year's cut-off."""
    return _mtd(spark, root, as_of).select(*MTD_COLUMNS)


def prior_year_date(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct shop-day date with the same month and day a year earlier."""
    d = tables(spark, root).shop_days.select("date").distinct()
    return d.select("date", P.prior_year_date("date").alias("prior_date"))


def working_day_calendar(spark: SparkSession, root: str, start=defaults.CALENDAR_START,
                         end=defaults.CALENDAR_END) -> DataFrame:
    """ISO week, ISO weekday, holiday flag and working-day ordinal of every day."""
    return P.working_day_calendar(tables(spark, root).public_holidays, start, end)


# ------------------------------------------------------------ year on year

def first_per_key(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """First month-to-date row of each shop and ISO week, per year."""
    return Y.first_per_key(
        _mtd(spark, root, as_of), ["year", "shop_code", "iso_week"], Y.WEEK_ORDER,
        ["sales_value", "sales_units", "trials_activated"],
    )


def flag_duplicates(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """Every CY month-to-date row flagged when it is not the first of its shop-week."""
    cy = P.mtd_year(_mtd(spark, root, as_of), "CY")
    return Y.flag_duplicates(cy).select(
        "src_file", "src_row", "shop_code", "iso_week", "date", "is_duplicate"
    )


def _pairs(spark: SparkSession, root: str, as_of, reduce: str = "first") -> DataFrame:
    return Y.pair_shop_weeks(_mtd(spark, root, as_of), reduce)


def pair_shop_weeks(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """CY and PY first rows of every shop-week present in both years."""
    return _pairs(spark, root, as_of)


def change_pct(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """Year-on-year change per paired shop-week (zero prior gives +-100 or 0)."""
    return Y.pair_changes(_pairs(spark, root, as_of))


def _changes(spark: SparkSession, root: str, as_of) -> DataFrame:
    mtd = _mtd(spark, root, as_of)
    return Y.attach_changes(P.mtd_year(mtd, "CY"), Y.pair_shop_weeks(mtd))


def attach_changes(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """Every CY month-to-date row with its shop-week's year-on-year changes."""
    return _changes(spark, root, as_of).select(
        "src_file", "src_row", "shop_code", "iso_week",
        *[f"{m}_change" for m in Y.CHANGE_MEASURES],
    )


def trend_label(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """The trend label of every CY row's sales-value change."""
    ch = _changes(spark, root, as_of)
    return ch.select(
        "src_file", "src_row", F.col("sales_value_change").alias("change"),
        trend_label_col("sales_value_change").alias("label"),
    )


def weekly_sums(spark: SparkSession, root: str, as_of=defaults.AS_OF,
                metric: str = defaults.TREND_METRIC) -> DataFrame:
    """CY and PY sums of one funnel metric per ISO week over paired shop-weeks."""
    return Y.weekly_sums(_pairs(spark, root, as_of), metric)


def fill_week_gaps(spark: SparkSession, root: str, as_of=defaults.AS_OF,
                   metric: str = defaults.TREND_METRIC) -> DataFrame:
    """Weekly sums with every week between the lowest and highest present."""
    return Y.fill_week_gaps(weekly_sums(spark, root, as_of, metric))


def weekly_trend(spark: SparkSession, root: str, as_of=defaults.AS_OF,
                 metric: str = defaults.TREND_METRIC, reduce: str = "first") -> DataFrame:
    """One funnel metric by ISO week, CY against PY, with no week missing."""
    return Y.fill_week_gaps(Y.weekly_sums(_pairs(spark, root, as_of, reduce), metric))


def weekly_trend_summed(spark: SparkSession, root: str, as_of=defaults.AS_OF,
                        metric: str = defaults.TREND_METRIC) -> DataFrame:
    """Weekly trend where each shop-week sums its rows instead of keeping the first."""
    return weekly_trend(spark, root, as_of, metric, reduce="sum")


def weekly_trend_all_metrics(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """The gap-free weekly trend of all five funnel metrics in one pass."""
    return Y.weekly_trend_all(_pairs(spark, root, as_of))


def reconcile_join(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """CY sales before and after pairing shop-weeks across years."""
    mtd = _mtd(spark, root, as_of)
    firsts = Y.first_per_key(P.mtd_year(mtd, "CY"), ["shop_code", "iso_week"], Y.WEEK_ORDER,
                             ["sales_value"])
    return Y.reconcile_join(firsts, Y.pair_shop_weeks(mtd))


# --------------------------------------------------------------------- KPIs

def _scoped(spark: SparkSession, root: str, as_of, province, by: tuple[str, ...] = ("shop_code",)) -> DataFrame:
    """Month-to-date sums per ``by`` (and spelling) of one province, or of all."""
    t = tables(spark, root)
    if province is None:
        return shop_sums(P.mtd_year(P.month_to_date(t.shop_days, as_of), "CY"), *by)
    return G.scope_to_province(cy_sums_resolved(t, as_of, by), province)


def _kpi_aggs() -> list:
    return [
        sum0("sales_value").cast(MONEY_TOTAL).alias("total_sales"),
        sum0("sales_units").cast("bigint").alias("total_units"),
        F.count_distinct("shop_code").alias("total_shops"),
        sum0("appointments_completed").cast("bigint").alias("total_completed"),
    ]


def _mean_aggs() -> list:
    """Means over rows of shop days; those of a shop-week share its change."""
    def mean(change: str):
        return F.sum(F.col(change) * F.col("days")) / F.sum(F.when(F.col(change).isNotNull(), F.col("days")))

    return [
        mean("sales_value_change").alias("mean_sales_change"),
        mean("sales_units_change").alias("mean_units_change"),
        mean("appointments_completed_change").alias("mean_completed_change"),
    ]


def kpi_totals(spark: SparkSession, root: str, as_of=defaults.AS_OF,
               province: str | None = defaults.PROVINCE) -> DataFrame:
    """Sales value, units, distinct shops and completed appointments in scope."""
    return _scoped(spark, root, as_of, province).agg(*_kpi_aggs())


def _scoped_changes(spark: SparkSession, root: str, as_of, province, resolved: bool = False) -> DataFrame:
    """Shop-weeks of one province, or of all; only with ``resolved`` do the latter tell theirs."""
    t = tables(spark, root)
    week = ("shop_code", "iso_week")
    sums = cy_sums_resolved(t, as_of, week) if resolved else _scoped(spark, root, as_of, province, week)
    return Y.attach_changes(sums, Y.pair_shop_weeks(P.month_to_date(t.shop_days, as_of)))


def mean_change(spark: SparkSession, root: str, as_of=defaults.AS_OF,
                province: str | None = defaults.PROVINCE) -> DataFrame:
    """Mean of the scoped rows' shop-week changes (not the change of totals)."""
    return _scoped_changes(spark, root, as_of, province).agg(*_mean_aggs())


def _panel(df: DataFrame, province_col) -> DataFrame:
    return df.select(
        province_col.alias("province"),
        "total_sales", "total_units", "total_shops", "total_completed",
        "mean_sales_change", "mean_units_change", "mean_completed_change",
        trend_label_col("mean_sales_change").alias("sales_label"),
        trend_label_col("mean_units_change").alias("units_label"),
        trend_label_col("mean_completed_change").alias("completed_label"),
    )


def kpi_panel(spark: SparkSession, root: str, as_of=defaults.AS_OF,
              province: str | None = None) -> DataFrame:
    """Headline KPIs and mean year-on-year changes with trend labels (one row)."""
    rows = _scoped_changes(spark, root, as_of, province)
    agg = rows.agg(*_kpi_aggs(), *_mean_aggs())
    return _panel(agg, F.lit(province).cast("string"))


def kpi_panel_by_province(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """The KPI panel of every resolved province plus the national panel."""
    rows = _scoped_changes(spark, root, as_of, None, resolved=True)
    per = rows.where(F.col("resolved").isNotNull()).groupBy("resolved").agg(
        *_kpi_aggs(), *_mean_aggs()
    )
    nat = rows.agg(*_kpi_aggs(), *_mean_aggs())
    return _panel(per, F.col("resolved")).unionByName(_panel(nat, F.lit(None).cast("string")))


def kpi_panel_ratio_of_sums(spark: SparkSession, root: str, as_of=defaults.AS_OF,
                            province: str | None = defaults.PROVINCE) -> DataFrame:
    """Headline change as the change of paired totals over the scoped shop-weeks."""
    t = tables(spark, root)
    pairs = Y.pair_shop_weeks(P.month_to_date(t.shop_days, as_of))
    keys = _scoped(spark, root, as_of, province, ("shop_code", "iso_week")).select("shop_code", "iso_week").distinct()
    scoped = pairs.join(keys, ["shop_code", "iso_week"], "left_semi")
    s = scoped.agg(
        *[sum0(f"{m}_{y}").alias(f"{m}_{y}") for m in
          ("sales_value", "sales_units", "appointments_completed") for y in ("cy", "py")]
    )
    out = s.select(
        F.lit(province).cast("string").alias("province"),
        change_pct_col("sales_value_cy", "sales_value_py").alias("sales_change"),
        change_pct_col("sales_units_cy", "sales_units_py").alias("units_change"),
        change_pct_col("appointments_completed_cy", "appointments_completed_py").alias("completed_change"),
    )
    return out.withColumns(
        {
            "sales_label": trend_label_col("sales_change"),
            "units_label": trend_label_col("units_change"),
            "completed_label": trend_label_col("completed_change"),
        }
    )


# ------------------------------------------------------------------- funnel

def funnel_totals(spark: SparkSession, root: str, as_of=defaults.AS_OF,
                  province: str | None = defaults.PROVINCE) -> DataFrame:
    """The five stage totals over the scoped rows."""
    rows = _scoped(spark, root, as_of, province)
    return FN.funnel_totals(FN.stage_sums(rows))


def funnel_conversion(spark: SparkSession, root: str, as_of=defaults.AS_OF,
                      province: str | None = defaults.PROVINCE) -> DataFrame:
    """Stage-to-stage conversion percentages."""
    conv = FN.funnel_conversion(funnel_totals(spark, root, as_of, province))
    return conv.select("stage_no", "value", "conversion_pct")


def funnel_labels(spark: SparkSession, root: str, as_of=defaults.AS_OF,
                  province: str | None = defaults.PROVINCE) -> DataFrame:
    """Display weight and label of each stage."""
    conv = FN.funnel_conversion(funnel_totals(spark, root, as_of, province))
    return FN.funnel_labels(conv).select("stage_no", "weight", "label")


def sales_funnel(spark: SparkSession, root: str, as_of=defaults.AS_OF,
                 province: str | None = None) -> DataFrame:
    """The five-stage funnel with conversion, weight and label."""
    return FN.sales_funnel(_scoped(spark, root, as_of, province))


def sales_funnel_by_province(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """The funnel of every resolved province plus the national funnel."""
    rows = cy_sums_resolved(tables(spark, root), as_of)
    per = FN.sales_funnel(rows.where(F.col("resolved").isNotNull()), ["resolved"])
    per = per.withColumnRenamed("resolved", "province")
    nat = FN.sales_funnel(rows).select(F.lit(None).cast("string").alias("province"), "*")
    return per.unionByName(nat)


# ----------------------------------------------------------------- rankings

def worst_shops_by_total(spark: SparkSession, root: str, as_of=defaults.AS_OF,
                         province: str = defaults.PROVINCE) -> DataFrame:
    """The eight shops with the lowest month-to-date total in one province."""
    rows = cy_sums_resolved(tables(spark, root), as_of, ("shop_code", "shop_descr"))
    return R.worst_shops_by_total(rows.where(F.col("resolved") == F.lit(province)))


def worst_shops_by_row(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """The eight shops whose single lowest month-to-date row is lowest, nationally."""
    return R.worst_shops_by_row(P.mtd_year(_mtd(spark, root, as_of), "CY"))


def worst_shops_by_province(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """The eight lowest-selling shops of every resolved province."""
    rows = cy_sums_resolved(tables(spark, root), as_of, ("shop_code", "shop_descr"))
    ranked = R.worst_shops_by_total(rows.where(F.col("resolved").isNotNull()), by=["resolved"])
    return ranked.withColumnRenamed("resolved", "province")
