"""The daily refresh of the dashboard: load all extracts, then make every report of one day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.operators.periods import as_date
from salescope.plans import defaults, drilldown, geography, scorecards
from salescope.sources.storage import new_folder
from salescope.sources.tables import Tables, store_typed_tables

#: The columns that identify a row of each report.
REPORT_KEYS = {
    "daily_scorecard": ["metric", "region"],
    "mtd_scorecard": ["metric", "region"],
    "province_map": ["feature_pos"],
    "shop_markers": ["src_file", "src_row"],
    "kpi_panel": [],
    "sales_funnel": ["stage_no"],
    "weekly_trend_all_metrics": ["metric", "iso_week"],
    "worst_shops_by_row": ["rank"],
}


def day_reports(source: Tables, day, prior_day) -> dict[str, DataFrame]:
    """Every report of the national view for ``day``, by name."""
    spark = source.spark
    return {
        "daily_scorecard": scorecards.daily_scorecard(spark, source, day, prior_day),
        "mtd_scorecard": scorecards.mtd_scorecard(spark, source, day),
        "province_map": geography.province_map(spark, source, day),
        "shop_markers": geography.shop_markers(spark, source, day, province=None),
        "kpi_panel": drilldown.kpi_panel(spark, source, day, province=None),
        "sales_funnel": drilldown.sales_funnel(spark, source, day, province=None),
        "weekly_trend_all_metrics": drilldown.weekly_trend_all_metrics(spark, source, day),
        "worst_shops_by_row": drilldown.worst_shops_by_row(spark, source, day),
    }


def report_path(out: str, name: str, day) -> str:
    return f"{out}/reports/{name}/day={as_date(day)}"


def store_reports(reports: dict[str, DataFrame], out: str, day) -> None:
    """Replace the stored reports of ``day``, all of them or, if one cannot be made, none.

    Every report is computed before the first is stored. An executor that is lost on the way
    costs time only, as Spark computes its part again.
    """
    ready = {name: report.persist() for name, report in reports.items()}
    try:
        for report in ready.values():
            report.count()
        for name, report in ready.items():
            report.write.mode("overwrite").parquet(report_path(out, name, day))
    finally:
        for report in ready.values():
            report.unpersist()


def report_figures(report: DataFrame, name: str) -> DataFrame:
    """The numbers of a report in long form: report, row_key, measure, value."""
    keys = REPORT_KEYS[name]
    measures = [f.name for f in report.schema if isinstance(f.dataType, T.NumericType) and f.name not in keys]
    figures = F.inline(F.array(*(
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures
    )))
    row_key = F.concat_ws("|", *(F.col(k).cast("string") for k in keys)) if keys else F.lit("")
    return report.select(F.lit(name).alias("report"), row_key.alias("row_key"), figures)


def refresh_dashboard(spark: SparkSession, root: str, out: str | None = None,
                      day=defaults.REFRESH_DAY, prior_day=defaults.REFRESH_PRIOR_DAY) -> DataFrame:
    """Store typed tables of all extracts, then all reports of ``day`` made from them.

    Tables go to ``out/tables``, where loading the same extracts again changes nothing, and
    reports to ``out/reports/<name>/day=<day>``. Without a pacing rate for the day the job
    fails, and the reports stored before stay. Returns the figures of the stored reports but
    the markers, which have one row per shop and day.
    """
    out = out or new_folder(spark, "dashboard")
    source = store_typed_tables(Tables(spark, root), f"{out}/tables")
    reports = day_reports(source, day, prior_day)
    store_reports(reports, out, day)
    figures = None
    for name, report in reports.items():
        if name == "shop_markers":
            continue
        stored = spark.read.schema(report.schema).parquet(report_path(out, name, day))
        part = report_figures(stored, name)
        figures = part if figures is None else figures.union(part)
    return figures
