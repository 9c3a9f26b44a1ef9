"""Hand-worked cases for the operators, on small DataFrames built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salescope.functions import labels as L
from salescope.functions import parsing as PR
from salescope.functions import ratios as R
from salescope.operators import funnel as FN
from salescope.operators import geo as G
from salescope.operators import matching as M
from salescope.operators import periods as P
from salescope.operators import ranking as RK
from salescope.operators import scorecard as SC
from salescope.operators import targets as TG
from salescope.operators import yoy as Y
from salescope.operators.regions import clean_region_labels

D = dt.date(2024, 9, 18)


def test_percentage_rules(spark):
    cases = [(110, 100, 10.0, 10.0), (5, 0, 0.0, 100.0), (-5, 0, 0.0, -100.0),
             (0, 0, 0.0, 0.0), (50, -100, -150.0, -150.0)]
    df = spark.createDataFrame([(a, b) for a, b, *_ in cases], "a long, b long")
    got = df.select(R.variance_pct("a", "b").alias("f1"), R.change_pct("a", "b").alias("f2")).collect()
    assert [(r.f1, r.f2) for r in got] == [(f1, f2) for *_, f1, f2 in cases]


def test_scorecard_alignment_and_totals(spark):
    labels = spark.createDataFrame(
        [("E1", "Norte"), ("E2", "Sur"), ("E3", "Este"), ("E4", "N/A N/A")], "code string, region string"
    )
    assert sorted(r.region for r in clean_region_labels(labels).collect()) == ["ESTE", "NORTE", "SUR"]

    def frame(rows):
        return spark.createDataFrame([(r, p, p, Decimal(p)) for r, p in rows],
                                     "region string, pieces long, units long, value decimal(28,2)")

    actual = frame([("NORTE", 120), ("SUR", 80), ("ESTE", 50)])
    prior = frame([("NORTE", 100), ("SUR", 100), ("OESTE", 40)])
    targets = spark.createDataFrame(
        [("NORTE", Decimal(200), Decimal(200), Decimal(200)), ("ESTE", Decimal(100), Decimal(100), Decimal(100))],
        "region string, tgt_pieces decimal(28,2), tgt_units decimal(28,2), tgt_value decimal(28,2)",
    )
    aligned = SC.align_scenarios(actual, targets, prior)
    card = SC.scorecard_rows(aligned, F.lit(0.5), F.lit(0.5)).where("metric = 'value'")
    got = {r.region: (r.actual, r.forecast, r.prior, r.pct_vs_fc, r.pct_vs_py) for r in card.collect()}
    assert got == {
        "NORTE": (120.0, 100.0, 100.0, 20.0, 20.0),
        "SUR": (80.0, 0.0, 100.0, 0.0, -20.0),
        "Total": (200.0, 100.0, 200.0, 100.0, 0.0),
    }
    left = SC.scorecard_rows(SC.align_scenarios(actual, targets, prior, "left"), F.lit(0.5), F.lit(0.5))
    este = left.where("metric = 'value' AND region = 'ESTE'").first()
    assert (este.actual, este.prior, este.pct_vs_py) == (50.0, 0.0, 0.0)


def test_scorecard_of_nothing_has_zero_totals(spark):
    empty = spark.createDataFrame([], "region string, pieces long, units long, value decimal(28,2)")
    targets = spark.createDataFrame(
        [], "region string, tgt_pieces decimal(28,2), tgt_units decimal(28,2), tgt_value decimal(28,2)")
    card = SC.scorecard_rows(SC.align_scenarios(empty, targets, empty), F.lit(0.5), F.lit(0.5))
    rows = card.collect()
    assert len(rows) == 3 and all(r.is_total and r.actual == 0.0 for r in rows)


def test_missing_rate_fails_clearly(spark):
    rates = spark.createDataFrame([(dt.date(2024, 9, 1), 3, 0.1, 0.1, 0.05, 0.05, 1)],
                                  "month date, dia int, gen double, entr double, generado double, "
                                  "entregado double, src_row long")
    with pytest.raises(Exception, match="no pacing rate for month 2024-09-01 working day 4"):
        TG.cutoff_rates(rates, dt.date(2024, 9, 1), 4).collect()
    twice = rates.unionByName(spark.createDataFrame(
        [(dt.date(2024, 9, 1), 3, 0.9, 0.9, 0.9, 0.9, 0)], rates.schema))
    assert TG.cutoff_rates(twice, dt.date(2024, 9, 1), 3).first().mtd_gen == 0.9


def _weeks(spark, rows, year):
    data = []
    for i, (shop, week, v) in enumerate(rows):
        data.append((year, shop, f"{shop} shop", "P", week, dt.date(2024, 9, 1) + dt.timedelta(i), "f", i,
                     Decimal(v), v, v, v, v, v, v, v, v))
    return spark.createDataFrame(
        data,
        "year string, shop_code string, shop_descr string, province string, iso_week int, date date, "
        "src_file string, src_row long, sales_value decimal(18,2), sales_units long, "
        "appointments_completed long, appointments_cancelled long, trials_activated long, "
        "trials_closed long, trial_sales long, agenda_appointments long, opportunity_tests long",
    )


@pytest.mark.parametrize("parts", [1, 7])
def test_shop_week_pairs(spark, parts):
    cy = _weeks(spark, [("A", 36, 100), ("A", 36, 900), ("B", 36, 30), ("C", 36, 70), ("A", 38, 10)], "CY")
    py = _weeks(spark, [("A", 36, 50), ("A", 36, 500), ("B", 36, 60), ("A", 38, 0)], "PY")
    mtd = cy.unionByName(py).repartition(parts)
    pairs = Y.pair_shop_weeks(mtd)
    ch = {(r.shop_code, r.iso_week): r.sales_value_change for r in Y.pair_changes(pairs).collect()}
    assert ch == {("A", 36): 100.0, ("B", 36): -50.0, ("A", 38): 100.0}
    with_changes = Y.attach_changes(cy, pairs)
    assert with_changes.count() == cy.count()
    mean = with_changes.agg(F.avg("sales_value_change")).first()[0]
    assert mean == 62.5
    trend = Y.fill_week_gaps(Y.weekly_sums(pairs, "trials_activated")).orderBy("iso_week").collect()
    assert [(r.iso_week, r.cy, r.py) for r in trend] == [(36, 130, 110), (37, 0, 0), (38, 10, 0)]
    firsts = Y.first_per_key(cy, ["shop_code", "iso_week"], Y.WEEK_ORDER, ["sales_value"])
    rec = Y.reconcile_join(firsts, pairs).first()
    assert (rec.before, rec.after, rec.difference) == (Decimal("210.00"), Decimal("140.00"), Decimal("70.00"))
    # first_per_key is idempotent
    again = Y.first_per_key(firsts.withColumn("year", F.lit("CY")), None, None, ["sales_value"])
    assert again.count() == firsts.count()
    flags = Y.flag_duplicates(cy).groupBy("shop_code", "iso_week").agg(
        F.sum(F.when(~F.col("is_duplicate"), 1).otherwise(0)).alias("firsts")).collect()
    assert all(r.firsts == 1 for r in flags)
    by_total = RK.worst_shops_by_total(cy).orderBy("rank").collect()
    assert [(r.shop_code, int(r.total)) for r in by_total] == [("B", 30), ("C", 70), ("A", 1010)]
    by_row = RK.worst_shops_by_row(cy).orderBy("rank").collect()
    assert [(r.shop_code, int(r.sales_value)) for r in by_row] == [("A", 10), ("B", 30), ("C", 70)]


FEATURES = ["Madrid", "Alacant/Alicante", "Ávila", "Gipuzkoa/Guipúzcoa", "Palencia",
            "València/Valencia", "León", "Girona"]


def _features(spark, names=FEATURES):
    return spark.createDataFrame(
        [(i, (n, f"{i:02d}", "x"), '{"type":"Polygon","coordinates":[[[0,0],[1,0],[0,1],[0,0]]]}')
         for i, n in enumerate(names)],
        "feature_pos int, properties struct<name:string,cod_prov:string,community:string>, geometry string",
    )


def test_province_resolution(spark):
    texts = spark.createDataFrame(
        [(t,) for t in ["MADRID", "Alicante", "Valencia", "Avila", "Gerona", "Valensia",
                        "Guipuzcoa", "Andorra", "", None]], "province string")
    res = {r.province: (r.resolved, r.method) for r in M.resolve_province(texts, _features(spark)).collect()}
    assert res == {
        "MADRID": ("Madrid", "contains"),
        "Alicante": ("Alacant/Alicante", "contains"),
        "Valencia": ("València/Valencia", "contains"),
        "Avila": ("Ávila", "fuzzy"),
        "Gerona": ("Girona", "fuzzy"),
        "Valensia": ("Palencia", "fuzzy"),
        "Guipuzcoa": ("Gipuzkoa", "alias"),
        "Andorra": ("Andorra", "raw"),
        "": ("Madrid", "contains"),
        None: (None, "none"),
    }
    fuzzy = {r.province: r.best_ratio for r in M.match_fuzzy(texts, _features(spark)).collect()}
    assert fuzzy["Avila"] == pytest.approx(0.8) and fuzzy["Valensia"] == pytest.approx(0.75)
    assert fuzzy["Guipuzcoa"] == pytest.approx(0.5926, abs=1e-4)
    assert M.ratio("tide", "diet") == 0.25 and M.ratio("diet", "tide") == 0.5
    unmatched = {r.resolved: list(r.texts) for r in
                 M.unmatched_provinces(M.resolve_province(texts, _features(spark)), _features(spark)).collect()}
    assert unmatched == {"Gipuzkoa": ["Guipuzcoa"], "Andorra": ["Andorra"]}


def test_prefer_exact_and_first_hit(spark):
    feats = _features(spark, ["Peñalba", "Alba"])
    texts = spark.createDataFrame([("Alba",)], "province string")
    assert M.resolve_province(texts, feats).first().resolved == "Peñalba"
    exact = M.resolve_province(texts, feats, prefer_exact=True).first()
    assert (exact.resolved, exact.method) == ("Alba", "exact")


def test_fuzzy_matches_brute_force(spark):
    # Made-up misspellings, scored against every feature with difflib directly.
    texts = ["Madird", "Alicnate", "Palenica", "Lon", "Gironna", "Valenciaa", "xyz", "ávila "]
    df = spark.createDataFrame([(t,) for t in texts], "province string")
    got = {r.province: (r.best_ratio, r.best_pos) for r in M.best_similarity(df, _features(spark), chunk=3).collect()}
    for t in texts:
        scores = [(M.ratio(t.lower(), n.lower()), -i) for i, n in enumerate(FEATURES)]
        best, neg = max(scores)
        assert got[t] == (best, -neg)


def test_quartile_bands(spark):
    summary = spark.createDataFrame([(str(v), Decimal(v)) for v in (10, 20, 30, 100)],
                                    "province string, sale decimal(28,2)")
    breaks = G.quartile_breaks(summary)
    b = breaks.first()
    assert (b.q1, b.q2, b.q3) == (17.5, 25.0, 47.5)
    values = spark.createDataFrame([(v,) for v in (5.0, 10.0, 17.5, 25.0, 30.0, 47.5, 100.0, None)], "v double")
    band, pos = G.band_columns(F.col("v"))
    got = G.with_breaks(values, breaks).select(band.alias("b"), pos.alias("p")).collect()
    assert [r.b for r in got] == [1, 1, 2, 2, 3, 3, 4, None]
    assert [None if r.p is None else round(r.p, 4) for r in got] == [0, 0, 0, 1, 0.2222, 1, 1, None]


def test_funnel(spark):
    rows = spark.createDataFrame([(200, 100, 150, 0, 5)],
                                 "agenda_appointments long, opportunity_tests long, trials_activated long, "
                                 "trials_closed long, trial_sales long")
    f = FN.sales_funnel(rows).orderBy("stage_no").collect()
    assert [r.conversion_pct for r in f] == [100.0, 50.0, 150.0, 0.0, 0.0]
    assert f[0].label == "100.0% (200)"


def test_lenient_numbers_and_dates(spark):
    df = spark.createDataFrame([(s,) for s in ["12", "1e3", "1,5", "x", "NaN", "", None, "1.234,50", "1834.5"]],
                               "s string")
    got = [r.v for r in df.select(PR.parse_decimal("s", 0).alias("v")).collect()]
    assert got == [Decimal("12.00"), Decimal("1000.00")] + [Decimal("0.00")] * 6 + [Decimal("1834.50")]
    dates = spark.createDataFrame([(s,) for s in ["2023-02-30", "2023-01-05 10:11:12", " 2023-01-05 ",
                                                  "00/00/0000", "N/D", "2023-1-5", None]], "s string")
    got = [r.d for r in dates.select(PR.parse_date_text("s").alias("d")).collect()]
    assert got == [None, dt.date(2023, 1, 5), dt.date(2023, 1, 5), None, None, None, None]


def test_working_day_calendar(spark):
    hol = spark.createDataFrame([(dt.date(2023, 10, 12), "Fiesta", "nacional"),
                                 (dt.date(2023, 10, 12), "Fiesta (otra)", "nacional"),
                                 (dt.date(2023, 10, 20), "Fiesta local", "Norte")],
                                "date date, name string, scope string")
    cal = {r.date.day: r.working_day for r in
           P.working_day_calendar(hol, dt.date(2023, 10, 1), dt.date(2023, 10, 31)).collect()}
    assert (cal[1], cal[2], cal[11], cal[12], cal[13], cal[31]) == (0, 1, 8, 8, 9, 21)
    assert P.prior_year(dt.date(2024, 2, 29)) == dt.date(2023, 2, 28)


def test_labels(spark):
    df = spark.createDataFrame([(x,) for x in [12.5, -12.5, 0.0, None, 1e-9, 0.125]], "x double")
    got = [r.t for r in df.select(L.trend_label("x").alias("t")).collect()]
    assert got == ["🟢 +12.50%", "🔴 -12.50%", "No Change", "N/A", "🟢 +0.00%", "🟢 +0.12%"]
    txt = [r.t for r in df.select(L.signed_pct_text("x").alias("t")).collect()]
    assert txt[:3] == ["+12.5%", "-12.5%", "+0.0%"]
    m = spark.createDataFrame([("Shop", Decimal("-1234.50"))], "n string, v decimal(18,2)")
    assert m.select(L.money_label("n", "v")).first()[0] == "Shop: €-1,234.50"
