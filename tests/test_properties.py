"""Properties of the scorecard and weekly-trend operators on generated rows."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salescope.operators import scorecard as SC
from salescope.operators import yoy as Y

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

labels = st.sampled_from(["NORTE", "SUR", "ESTE", "OESTE", "CENTRO"])
figures = st.tuples(labels, st.integers(-500, 500), st.integers(-500, 500))


def _frame(spark, rows):
    data = {}
    for region, p, v in rows:
        data[region] = (region, p, p, Decimal(v))
    return spark.createDataFrame(list(data.values()),
                                 "region string, pieces long, units long, value decimal(28,2)")


@SETTINGS
@given(actual=st.lists(figures, max_size=5), prior=st.lists(figures, max_size=5))
def test_total_is_sum_of_listed_regions(spark, actual, prior):
    targets = spark.createDataFrame(
        [], "region string, tgt_pieces decimal(28,2), tgt_units decimal(28,2), tgt_value decimal(28,2)")
    card = SC.scorecard_rows(SC.align_scenarios(_frame(spark, actual), targets, _frame(spark, prior)),
                             F.lit(0.5), F.lit(0.5)).collect()
    for metric in ("pieces", "units", "value"):
        rows = [r for r in card if r.metric == metric]
        total = [r for r in rows if r.is_total]
        assert len(total) == 1
        assert total[0].actual == sum(r.actual for r in rows if not r.is_total)
        assert total[0].prior == sum(r.prior for r in rows if not r.is_total)


@SETTINGS
@given(weeks=st.lists(st.tuples(st.integers(1, 53), st.integers(0, 100), st.integers(0, 100)),
                      max_size=8, unique_by=lambda w: w[0]))
def test_week_spine_has_no_gaps_and_keeps_sums(spark, weeks):
    weekly = spark.createDataFrame(weeks, "iso_week int, cy long, py long")
    filled = Y.fill_week_gaps(weekly).orderBy("iso_week").collect()
    if not weeks:
        assert filled == []
        return
    got = [r.iso_week for r in filled]
    assert got == list(range(min(w[0] for w in weeks), max(w[0] for w in weeks) + 1))
    assert sum(r.cy for r in filled) == sum(w[1] for w in weeks)
    assert sum(r.py for r in filled) == sum(w[2] for w in weeks)
