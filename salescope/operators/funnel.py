"""The five-stage sales funnel, from agenda appointments to sales from trials."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.labels import funnel_label
from salescope.operators.common import sum0

# Funnel stages in order: (measure, display name).
STAGES = [
    ("agenda_appointments", "Agenda Appointments (Heads)"),
    ("opportunity_tests", "Opportunity Tests (Heads)"),
    ("trials_activated", "Trial Activated (Units)"),
    ("trials_closed", "Trials closed (Units)"),
    ("trial_sales", "Sales from Trials (Units)"),
]


def stage_sums(rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One row per group (or one row overall) with the five stage sums."""
    aggs = [sum0(m).cast("bigint").alias(m) for m, _ in STAGES]
    return rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)


def funnel_totals(sums: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Unpivot the stage sums into stage_no, stage, value rows."""
    by = by or []
    return sums.select(
        *by,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("stage_no"),
                        F.lit(name).alias("stage"),
                        F.col(m).alias("value"),
                    )
                    for i, (m, name) in enumerate(STAGES)
                ]
            )
        ),
    )


def funnel_conversion(stages: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Add conversion_pct: 100 for stage 1, else value / previous * 100 (0 on a zero previous)."""
    by = by or []
    w = Window.partitionBy(*by).orderBy("stage_no")
    prev = F.lag("value").over(w)
    pct = (
        F.when(F.col("stage_no") == 1, F.lit(100.0))
        .when(prev == 0, F.lit(0.0))
        .otherwise(F.col("value").cast("double") / prev.cast("double") * 100.0)
    )
    return stages.withColumn("conversion_pct", pct)


def funnel_labels(conv: DataFrame) -> DataFrame:
    """Add weight = ln(1 + value) and the '50.0% (1,200)' label."""
    return conv.withColumns(
        {
            "weight": F.log1p(F.col("value").cast("double")),
            "label": funnel_label("conversion_pct", "value"),
        }
    )


def sales_funnel(rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """stage_no, stage, value, conversion_pct, weight, label (per group of ``by``)."""
    by = by or []
    f = funnel_labels(funnel_conversion(funnel_totals(stage_sums(rows, by), by), by))
    return f.select(*by, "stage_no", "stage", "value", "conversion_pct", "weight", "label")
