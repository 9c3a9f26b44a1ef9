"""Clear failures and side outputs when inputs are incomplete."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from salescope.operators import quality as Q
from salescope.plans import batch, scorecards
from salescope.sources.schemas import TABLES
from salescope.sources.tables import Tables, table_path


def test_missing_rate_fails_card_and_is_listed_by_history(spark, scratch_dir):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    root = os.path.join(scratch_dir, "extracts")
    t = Tables(spark, src)
    for name in TABLES:
        df = getattr(t, name)
        if name == "pacing_rates":
            df = df.where(F.col("month") != F.lit(dt.date(2024, 9, 1)))
        df.write.parquet(table_path(root, name))
    with pytest.raises(Exception, match="no pacing rate for month 2024-09-01 working day"):
        scorecards.mtd_scorecard(spark, root).collect()
    skipped = {r.month: r.reason for r in batch.mtd_scorecard_skipped_months(spark, root).collect()}
    assert skipped[dt.date(2024, 9, 1)].startswith("no pacing rate for working day")
    months = {r.month for r in batch.mtd_scorecard_by_month(spark, root).select("month").distinct().collect()}
    assert dt.date(2024, 9, 1) not in months and dt.date(2024, 8, 1) in months


def test_duplicate_key_check_modes(spark, caplog):
    # Made-up region map with one code listed twice.
    regions = spark.createDataFrame([("E1", "Norte"), ("E1", "Norte"), ("E2", None), ("E2", "Sur")],
                                    "code string, region string")
    geo = spark.createDataFrame([("E1", "1", "2", "a")],
                                "shop_code string, latitude string, longitude string, address string")
    report = Q.dimension_key_check(regions, geo)
    got = {(r.table_name, r.key_value): (r.n_rows, r.n_variants) for r in report.collect()}
    assert got == {("shop_regions", "E1"): (2, 1), ("shop_regions", "E2"): (2, 2)}
    with pytest.raises(ValueError, match="repeated dimension keys"):
        Q.enforce_empty(report, "repeated dimension keys", "fail")
    with caplog.at_level("WARNING"):
        Q.enforce_empty(report, "repeated dimension keys", "warn")
    assert "repeated dimension keys" in caplog.text


def test_calendar_reproduces_extract_working_days(spark):
    from salescope.plans import drilldown

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    cal = drilldown.working_day_calendar(spark, root).select(
        "date", F.col("working_day").alias("wd"), F.col("iso_week").alias("wk"))
    rows = Tables(spark, root).shop_days.where(F.col("working_day").isNotNull())
    j = rows.join(cal, "date")
    assert j.count() == rows.count()
    assert j.where((F.col("working_day") != F.col("wd")) | (F.col("iso_week") != F.col("wk"))).count() == 0


def test_daily_history_covers_every_day_once(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    skipped = {r.day for r in batch.daily_scorecard_skipped_days(spark, root).collect()}
    cards = batch.daily_scorecard_all_days(spark, root)
    reported = {r.day for r in cards.select("day").distinct().collect()}
    month = {dt.date(2024, 9, 1) + dt.timedelta(days=i) for i in range(30)}
    assert reported | skipped == month and not (reported & skipped)
    totals = cards.where("is_total").groupBy("day").count().collect()
    assert all(r["count"] == 3 for r in totals) and len(totals) == len(reported)


def test_month_end_history_covers_every_month_once(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    skipped = {r.month for r in batch.mtd_scorecard_skipped_months(spark, root).collect()}
    cards = batch.mtd_scorecard_by_month(spark, root)
    reported = {r.month for r in cards.select("month").distinct().collect()}
    months = {dt.date(2024, m, 1) for m in range(1, 13)}
    assert reported | skipped == months and not (reported & skipped)
    assert cards.where("is_total").count() == 3 * len(reported)
