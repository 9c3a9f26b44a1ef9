"""The stored history of one-day cards: pieces, overlaps and days that lose their card."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

import oracle
from salescope.operators.periods import prior_year
from salescope.plans import batch, scorecards
from salescope.sources.schemas import TABLES
from salescope.sources.tables import Tables, table_path


def _rows(df):
    return oracle.normalized_rows([tuple(r) for r in df.select(sorted(df.columns)).collect()])


def _all(spark, out):
    return [_rows(spark.read.parquet(f"{out}/{part}").where("present")) for part in ("cards", "skipped")]


def test_pieces_and_overlaps_equal_one_run(spark, scratch_dir):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    whole, parts = f"{scratch_dir}/whole", f"{scratch_dir}/parts"
    cards = batch.region_daily_history(spark, root, whole, "2023-11-20", "2024-03-02")
    for start, end in (("2024-02-10", "2024-03-02"), ("2023-11-20", "2024-01-05"), ("2023-12-30", "2024-02-20")):
        batch.region_daily_history(spark, root, parts, start, end)
    assert _all(spark, parts) == _all(spark, whole)
    for day in (dt.date(2024, 2, 29), dt.date(2024, 1, 2), dt.date(2023, 11, 29)):
        own = cards.where(F.col("day") == F.lit(day)).drop("day")
        assert _rows(own) == _rows(scorecards.daily_scorecard(spark, root, day, prior_year(day)))


def test_day_that_is_now_skipped_loses_its_card(spark, scratch_dir):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out, other = f"{scratch_dir}/out", f"{scratch_dir}/extracts"
    batch.region_daily_history(spark, source, out, "2024-09-25", "2024-10-04")
    for name in TABLES:
        df = getattr(Tables(spark, source), name)
        if name == "pacing_rates":
            df = df.where(F.col("month") != F.lit(dt.date(2024, 10, 1)))
        df.write.parquet(table_path(other, name))
    left = batch.region_daily_history(spark, other, out, "2024-09-30", "2024-10-02")
    assert {r.day.day for r in left.select("day").distinct().collect()} == {30}
    cards, skipped = (spark.read.parquet(f"{out}/{part}").where("present") for part in ("cards", "skipped"))
    days = {r.day for r in cards.select("day").distinct().collect()}
    assert {d for d in days if d.month == 10} == {dt.date(2024, 10, 3), dt.date(2024, 10, 4)}
    assert {r.day.day: r.reason.startswith("no pacing rate") for r in skipped.collect()} == {1: True, 2: True}
