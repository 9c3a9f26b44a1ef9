"""The daily refresh: reports from stored tables, replaced as a set."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import oracle
from salescope.plans import dashboard
from salescope.sources.schemas import TABLES
from salescope.sources.tables import Tables, table_path

DAY, PRIOR = dt.date(2024, 9, 30), dt.date(2023, 9, 29)


def _rows(df):
    return oracle.normalized_rows([tuple(r) for r in df.select(sorted(df.columns)).collect()])


@pytest.fixture(params=["odd", "sf0.001"])
def source(request):
    if request.param == "odd":
        return request.getfixturevalue("odd")
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _stored(spark, out):
    return {name: _rows(spark.read.parquet(dashboard.report_path(out, name, DAY))) for name in dashboard.REPORT_KEYS}


def test_reports_equal_those_over_raw_extracts(spark, scratch_dir, source):
    figures = _rows(dashboard.refresh_dashboard(spark, source, scratch_dir))
    stored = _stored(spark, scratch_dir)
    raw = dashboard.day_reports(Tables(spark, source), DAY, PRIOR)
    for name, report in raw.items():
        assert stored[name] == _rows(report), name
    # a second run changes nothing
    assert _rows(dashboard.refresh_dashboard(spark, source, scratch_dir)) == figures
    assert _stored(spark, scratch_dir) == stored


def test_day_without_rate_keeps_earlier_reports(spark, scratch_dir):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out, other = f"{scratch_dir}/out", f"{scratch_dir}/extracts"
    dashboard.refresh_dashboard(spark, source, out)
    before = _stored(spark, out)
    for name in TABLES:
        df = getattr(Tables(spark, source), name)
        if name == "pacing_rates":
            df = df.where(F.col("month") != F.lit(dt.date(2024, 9, 1)))
        if name == "shop_days":
            df = df.withColumn("sales_units", F.lit(7).cast("long"))
        df.write.parquet(table_path(other, name))
    with pytest.raises(Exception, match="no pacing rate"):
        dashboard.refresh_dashboard(spark, other, out)
    assert _stored(spark, out) == before


def test_figures_in_long_form(spark):
    # a made-up card of one row
    card = spark.createDataFrame([("units", "NORTE", False, 3.0, None)], "metric string, region string, is_total boolean, actual double, prior double")
    found = dashboard.report_figures(card, "mtd_scorecard").collect()
    assert [tuple(r) for r in found] == [
        ("mtd_scorecard", "units|NORTE", "actual", 3.0), ("mtd_scorecard", "units|NORTE", "prior", None)
    ]
