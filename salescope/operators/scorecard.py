"""The regional scorecard core shared by the month-to-date and one-day cards.

Shape of the computation: facts are summed per region label first (a partial
and a final hash aggregate, so a hot shop or region never lands whole in one
task), and only the few resulting label rows are joined to the target and the
prior year.  Totals are recomputed from the summed figures, never averaged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.ratios import delta, variance_pct
from salescope.operators.common import sum0
from salescope.operators.regions import regions_with_clean_labels

METRICS = ["pieces", "units", "value"]
MTD_MEASURES = [
    "trials_activated",
    "direct_orders",
    "sales_units",
    "sales_value",
    "appointments_completed",
]


def region_totals(mtd: DataFrame, shop_regions: DataFrame,
                  measures: list[str] = MTD_MEASURES) -> DataFrame:
    """year, region and the NULL-as-0 sums of ``measures`` per cleaned label.

    Rows are summed by shop before they meet the region map, so the join costs as
    much as there are shops, whichever way Spark joins.
    """
    shops = mtd.groupBy("year", "shop_code").agg(*[F.sum(m).alias(m) for m in measures])
    joined = regions_with_clean_labels(shops, shop_regions)
    return joined.groupBy("year", "region").agg(
        *[sum0(m).alias(m) for m in measures]
    )


def derive_kpis(df: DataFrame, pieces: str = "mtd") -> DataFrame:
    """Add pieces, units and value (NULL read as 0).

    Month-to-date pieces are trials plus direct orders; the one-day card
    counts trials only.
    """
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0))

    p = z("trials_activated") + z("direct_orders") if pieces == "mtd" else z("trials_activated")
    return df.withColumns(
        {
            "pieces": p.cast("bigint"),
            "units": z("sales_units").cast("bigint"),
            "value": z("sales_value").cast("decimal(28,2)"),
        }
    )


def align_scenarios(actual: DataFrame, targets: DataFrame, prior: DataFrame,
                    prior_join: str = "inner") -> DataFrame:
    """Line up actual, target and prior per label.

    ``actual`` and ``prior`` carry region, pieces, units, value; ``targets``
    carries region, tgt_pieces, tgt_units, tgt_value (exact monthly sums).
    Each has at most one row per label.  Labels without actual rows are left
    out, and so are those without prior rows unless ``prior_join='left'``.
    Missing prior figures become 0.
    """
    if prior_join not in ("inner", "left"):
        raise ValueError("prior_join must be 'inner' or 'left'")
    a = actual.select(
        "region",
        F.col("pieces").alias("act_pieces"),
        F.col("units").alias("act_units"),
        F.col("value").alias("act_value"),
        F.lit(True).alias("_actual"),
    )
    p = prior.select(
        "region",
        F.col("pieces").alias("py_pieces"),
        F.col("units").alias("py_units"),
        F.col("value").alias("py_value"),
        F.lit(True).alias("_prior"),
    )
    # Each side has one row per label, so the largest value is the only one.
    rows = a.unionByName(targets, allowMissingColumns=True).unionByName(p, allowMissingColumns=True)
    lined_up = rows.groupBy("region").agg(*[F.max(c).alias(c) for c in rows.columns if c != "region"])
    out = lined_up.where("_actual" if prior_join == "left" else "_actual and _prior")
    return out.select(
        "region",
        "act_pieces", "act_units", "act_value",
        "tgt_pieces", "tgt_units", "tgt_value",
        F.coalesce("py_pieces", F.lit(0)).cast("bigint").alias("py_pieces"),
        F.coalesce("py_units", F.lit(0)).cast("bigint").alias("py_units"),
        F.coalesce("py_value", F.lit(0)).cast("decimal(28,2)").alias("py_value"),
    )


def _paced(tgt: Column, rate: Column) -> Column:
    return F.coalesce(tgt.cast("double") * rate, F.lit(0.0))


def aligned_forecasts(aligned: DataFrame, gen_rate: Column, deliv_rate: Column) -> DataFrame:
    """The aligned labels with paced forecasts (0 when missing or NULL)."""
    aligned = aligned.withColumns({"_gen": gen_rate, "_deliv": deliv_rate})
    gen_rate, deliv_rate = F.col("_gen"), F.col("_deliv")
    return aligned.select(
        "region",
        "act_pieces", "act_units", "act_value",
        _paced(F.col("tgt_pieces"), gen_rate).alias("fc_pieces"),
        _paced(F.col("tgt_units"), deliv_rate).alias("fc_units"),
        _paced(F.col("tgt_value"), deliv_rate).alias("fc_value"),
        "py_pieces", "py_units", "py_value",
    )


def _long(region: Column, is_total: Column, figures: dict[str, tuple[Column, Column, Column]]) -> Column:
    return F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("metric"),
                    region.alias("region"),
                    is_total.alias("is_total"),
                    a.cast("double").alias("actual"),
                    f.cast("double").alias("forecast"),
                    p.cast("double").alias("prior"),
                )
                for m, (a, f, p) in figures.items()
            ]
        )
    )


def scorecard_rows(aligned: DataFrame, gen_rate: Column, deliv_rate: Column) -> DataFrame:
    """metric, region, is_total, actual, forecast, prior, pct_vs_fc, pct_vs_py.

    One row per metric and label plus a 'Total' row per metric.  The total is
    a one-row global aggregate over the label rows (so it exists, with zeros,
    even when no label is aligned); its forecast is the summed exact target
    times the rate, which equals the sum of the labels' forecasts.
    """
    # The rates are projected into columns once per branch, so each scalar
    # subquery appears once instead of once per metric.
    gen, deliv = F.col("_gen"), F.col("_deliv")
    rated = aligned.withColumns({"_gen": gen_rate, "_deliv": deliv_rate})
    regional = rated.select(
        _long(
            F.col("region"),
            F.lit(False),
            {
                "pieces": (F.col("act_pieces"), _paced(F.col("tgt_pieces"), gen), F.col("py_pieces")),
                "units": (F.col("act_units"), _paced(F.col("tgt_units"), deliv), F.col("py_units")),
                "value": (F.col("act_value"), _paced(F.col("tgt_value"), deliv), F.col("py_value")),
            },
        )
    )
    sums = aligned.agg(
        *[sum0(c).alias(c) for c in
          ["act_pieces", "act_units", "act_value", "py_pieces", "py_units", "py_value"]],
        *[F.sum(c).alias(c) for c in ["tgt_pieces", "tgt_units", "tgt_value"]],
    ).withColumns({"_gen": gen_rate, "_deliv": deliv_rate})
    total = sums.select(
        _long(
            F.lit("Total"),
            F.lit(True),
            {
                "pieces": (F.col("act_pieces"), _paced(F.coalesce("tgt_pieces", F.lit(0)), gen), F.col("py_pieces")),
                "units": (F.col("act_units"), _paced(F.coalesce("tgt_units", F.lit(0)), deliv), F.col("py_units")),
                "value": (F.col("act_value"), _paced(F.coalesce("tgt_value", F.lit(0)), deliv), F.col("py_value")),
            },
        )
    )
    return with_percentages(regional.unionByName(total))


def with_percentages(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "pct_vs_fc": variance_pct("actual", "forecast"),
            "pct_vs_py": variance_pct("actual", "prior"),
        }
    )


def variance_columns(card: DataFrame) -> DataFrame:
    """Deltas and safe percentages against forecast and prior year."""
    return card.select(
        "metric",
        "region",
        delta("actual", "forecast").alias("delta_vs_fc"),
        variance_pct("actual", "forecast").alias("pct_vs_fc"),
        delta("actual", "prior").alias("delta_vs_py"),
        variance_pct("actual", "prior").alias("pct_vs_py"),
    )


def scorecard_blocks(card: DataFrame) -> DataFrame:
    """Three ordered blocks (pieces, units, value), regions first, Total last.

    The card has a handful of rows per metric, so numbering them with a
    window partitioned by metric is cheap.
    """
    block = (
        F.when(F.col("metric") == "pieces", 1)
        .when(F.col("metric") == "units", 2)
        .when(F.col("metric") == "value", 3)
    )
    w = Window.partitionBy("metric").orderBy(F.col("is_total").asc(), F.col("region").asc())
    return card.select(
        block.alias("block"),
        "metric",
        F.row_number().over(w).cast("int").alias("row_no"),
        "region",
        "actual",
        "pct_vs_fc",
        "pct_vs_py",
    )
