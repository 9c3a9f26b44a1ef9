"""Plan checks: pushdown, pruning, where Python runs, and no cartesian joins."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from salescope.plans import drilldown, geography, scorecards
from salescope.sources import ingest
from salescope.sources.tables import Tables

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIRWISE_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_month_to_date_card_reads_one_month_and_few_columns(spark, root):
    plan = _plan(scorecards.mtd_scorecard(spark, root))
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(date,2024-09-01)" in plan
    shop_day_schemas = [ln for ln in plan.splitlines() if "ReadSchema" in ln and "src_row" in ln]
    assert shop_day_schemas and all("shop_address" not in ln and "area_manager" not in ln
                                    for ln in shop_day_schemas)
    assert not any(n in plan for n in PYTHON_NODES)


@pytest.mark.parametrize("job", [scorecards.mtd_scorecard, scorecards.daily_scorecard,
                                 drilldown.kpi_panel, drilldown.weekly_trend, drilldown.sales_funnel,
                                 geography.province_map, geography.shop_markers])
def test_no_pairwise_joins(spark, root, job):
    plan = _plan(job(spark, root))
    assert not any(j in plan for j in PAIRWISE_JOINS)


def test_python_only_for_the_similarity_score(spark, root):
    plan = _plan(geography.province_map(spark, root))
    assert "ArrowEvalPython" in plan
    assert not any(n in plan for n in ("BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas"))
    assert not any(n in _plan(scorecards.daily_scorecard(spark, root)) for n in PYTHON_NODES)


def test_daily_card_takes_both_years_from_the_same_sums(spark, root):
    plan = _plan(scorecards.daily_scorecard(spark, root))
    scans = [ln for ln in plan.splitlines() if "Location" in ln and "order_lines" in ln]
    assert len(scans) == 2  # one for the regions and one for the Total rows


@pytest.mark.parametrize("job", [geography.province_summary, geography.province_map, drilldown.kpi_panel_by_province,
                                 drilldown.sales_funnel_by_province, drilldown.worst_shops_by_province])
def test_provinces_are_joined_to_sums(spark, root, job):
    """The sums, not the rows, of shop days are joined to the resolved names."""
    tree = job(spark, root)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    joins = [i for i, line in enumerate(tree) if "Join" in line and "_ptext" in line]
    assert joins
    for i in joins:
        left = next(line for line in tree[i + 1:] if "Project" not in line and "Filter" not in line)
        assert "Aggregate" in left, left


def test_lines_without_shop_are_sought_in_the_scan(spark, root):
    _, without_shop = ingest.ingest_order_lines(Tables(spark, root).order_lines)
    plan = _plan(without_shop)
    assert "PushedFilters: [IsNull(shop_code)]" in plan


def test_shop_days_without_calendar_are_found_in_the_scan(spark, root):
    days = Tables(spark, root).shop_days
    aside = ingest.shop_days_without_calendar(days)
    assert "PushedFilters: [Or(IsNull(iso_week),IsNull(working_day))]" in _plan(aside)
    flagged = ingest.ingest_shop_days(days).where("quarantined")
    assert sorted(map(str, aside.collect())) == sorted(map(str, flagged.collect()))
