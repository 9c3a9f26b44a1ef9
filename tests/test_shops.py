"""Jobs that follow shops over time, on small extracts with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salescope.operators.common import latest_shop_days
from salescope.plans import shops
from salescope.sources.schemas import TABLES
from salescope.sources.tables import table_path, tables


def _day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _shop_day(shop, date, loaded, **values):
    return {"shop_code": shop, "date": _day(date), "loaded_at": dt.datetime.fromisoformat(loaded), "src_file": loaded, "src_row": 1, **values}


@pytest.fixture
def store(spark, scratch_dir):
    """Writes rows of extracts, which name only the columns that matter, and returns their folder."""

    def write(**extracts):
        for name in ("shop_days", "order_lines", "shop_regions", "shop_geocodes", "sales_targets", "province_features", "public_holidays"):
            rows = [tuple(row.get(c) for c in TABLES[name].names) for row in extracts.get(name, [])]
            spark.createDataFrame(rows, TABLES[name]).write.mode("overwrite").parquet(table_path(scratch_dir, name))
        return scratch_dir

    return write


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_restated_and_late_days_revise_a_month(spark, store):
    first = _shop_day("A", "2024-03-01", "2024-03-02 08:00", sales_units=5)
    root = store(shop_days=[
        first, first,
        _shop_day("B", "2024-03-01", "2024-03-02 08:00", sales_units=None),
        _shop_day("A", "2024-03-01", "2024-03-05 07:00", sales_units=9),
        _shop_day("A", "2024-03-01", "2024-03-05 09:00", sales_units=3),
        _shop_day("C", "2024-03-01", "2024-03-05 09:00", sales_units=10),
    ])
    got = _rows(shops.month_revisions(spark, root), "load_day", "new_days", "restated_days", "units")
    assert got == [(_day("2024-03-02"), 2, 0, 5), (_day("2024-03-05"), 1, 1, 13)]


def test_causes_lead_from_last_year_to_this_year(spark, store):
    days = [
        ("A", "2023-05-02", 10, 100), ("A", "2024-05-02", 12, 150),  # 2 more units, and a higher price
        ("B", "2024-05-03", 1, 40), ("C", "2023-05-03", 2, 30),  # opened and closed
        ("D", "2023-05-04", 0, 7), ("D", "2024-05-04", 4, 9),  # no units to compare with
        ("A", "2024-06-03", 1, 1),  # no such month in the year before
    ]
    root = store(
        shop_days=[_shop_day(s, d, "2024-07-01", sales_units=u, sales_value=Decimal(v)) for s, d, u, v in days],
        shop_regions=[{"code": c, "region": r} for c, r in zip("ABCD", ("Norte", "NORTE", "norte", "Sur"))],
    )
    figures = ("region", "prior", "opened", "closed", "volume", "price", "actual")
    assert _rows(shops.sales_change_drivers(spark, root), *figures) == [
        ("NORTE", 130.0, 40.0, -30.0, 20.0, 30.0, 190.0),
        ("SUR", 7.0, 0.0, 0.0, 2.0, 0.0, 9.0),
        ("Total", 137.0, 40.0, -30.0, 22.0, 30.0, 199.0),
    ]


def test_oldest_open_trial_passes_to_the_next(spark, store):
    def version(line, status, saved, opens, pieces):
        return {"line_id": line, "shop_code": "A", "order_type": "Trial", "status": status, "effective_date": opens,
                "quantity": pieces, "modified_at": dt.datetime.fromisoformat(saved), "extract_file": saved, "extract_row": 1}

    root = store(order_lines=[
        version("1", "Open", "2024-01-01", "2023-12-30", 2), version("1", "Sold", "2024-01-03", "2023-12-30", 2),
        version("2", "Open", "2024-01-02", "2024-01-02", 1), version("2", "Returned", "2024-01-05", "2024-01-02", 1),
        version("3", "Cancelled", "2024-01-01", "2024-01-03", 4),  # settled before it took effect
    ])
    got = shops.trial_backlog(spark, root, _day("2024-01-01"), _day("2024-01-05"))
    december, january = _day("2023-12-30"), _day("2024-01-02")
    assert _rows(got, "day", "opened", "settled", "open", "oldest") == [
        (_day("2024-01-01"), 0, 0, 2, december),
        (_day("2024-01-02"), 1, 0, 3, december),
        (_day("2024-01-03"), 4, 6, 1, january),
        (_day("2024-01-04"), 0, 0, 1, january),
        (_day("2024-01-05"), 0, 1, 0, None),
    ]


def test_one_record_per_shop_and_a_list_of_conflicts(spark, store):
    root = store(
        shop_days=[_shop_day("A", "2024-01-01", "2024-02-01", province="Sur", shop_descr="Old name"),
                   _shop_day("A", "2024-01-02", "2024-02-01", province=None, shop_descr="New name")],
        shop_regions=[{"code": "A", "region": "Norte"}, {"code": "A", "region": "Sur"}, {"code": "B", "region": "N/A N/A"}],
        shop_geocodes=[{"shop_code": "C", "latitude": "1.5", "longitude": "2"}, {"shop_code": "C", "latitude": "1.6", "longitude": "2"}],
        sales_targets=[{"code": "A", "month": _day("2024-01-01"), "region": "Este"}, {"code": "A", "month": _day("2024-02-01"), "region": None}],
    )
    out = f"{root}/directory"
    got = shops.shop_directory(spark, root, out)
    assert _rows(got, "shop_code", "shop_descr", "province", "region", "region_source", "latitude") == [
        ("A", "New name", "Sur", "ESTE", "targets", None), ("B", None, None, None, None, None), ("C", None, None, None, None, 1.5),
    ]
    conflicts = spark.read.parquet(f"{out}/conflicts")
    assert _rows(conflicts, "shop_code", "labels") == [("A", ["NORTE", "SUR"]), ("C", None)]


def test_place_decides_the_province(spark, store):
    def square(low, high):
        return [[low, low], [high, low], [high, high], [low, high], [low, low]]

    features = [
        ("Ring", {"type": "Polygon", "coordinates": [square(0, 10), square(4, 6)]}),
        ("Islands", {"type": "MultiPolygon", "coordinates": [[square(4.5, 5.5)], [square(20, 21)]]}),
        ("Whole", {"type": "Polygon", "coordinates": [square(-1, 11)]}),
        ("Line", {"type": "LineString", "coordinates": square(30, 40)}),
    ]
    places = {"A": (1, 1), "B": (5, 5), "C": (4.2, 4.2), "D": (20.5, 20.5), "E": (35, 35), "F": (10.5, 5)}
    root = store(
        province_features=[{"feature_pos": i, "properties": (n, None, None), "geometry": json.dumps(g)} for i, (n, g) in enumerate(features)]
        + [{"feature_pos": 9, "properties": ("Torn", None, None), "geometry": "{"}],
        shop_geocodes=[{"shop_code": s, "latitude": str(y), "longitude": str(x)} for s, (x, y) in places.items()],
        shop_days=[_shop_day("A", "2024-01-01", "2024-02-01", province="Whole"), _shop_day("A", "2024-01-02", "2024-02-01", province="ring"),
                   _shop_day("B", "2024-01-01", "2024-02-01", province="Ring"), _shop_day("C", "2024-01-01", "2024-02-01")],
    )
    assert _rows(shops.locate_shops(spark, root), "shop_code", "located", "typed", "agrees") == [
        ("A", "Ring", "Ring", True), ("B", "Islands", "Ring", False), ("C", "Whole", None, None),
        ("D", "Islands", None, None), ("E", None, None, None), ("F", "Whole", None, None),
    ]


def test_forecast_takes_the_average_working_day(spark, store):
    root = store(shop_days=[
        _shop_day("A", "2023-11-06", "2024-07-01", sales_units=22),  # 22 working days
        _shop_day("A", "2023-12-04", "2024-07-01", sales_units=64),  # 21
        _shop_day("A", "2024-01-08", "2024-07-01", sales_units=999),  # not before January
        _shop_day("B", "2023-11-06", "2024-07-01", sales_units=22),  # nothing in December
        _shop_day("C", "2023-12-04", "2024-07-01", sales_units=-3),
    ])
    january = shops.target_forecast(spark, root, _day("2024-01-01"), _day("2024-01-01"))
    assert _rows(january, "code", "tr_pieces", "sales_u") == [("A", 0.0, pytest.approx(86 / 43 * 23)), ("C", 0.0, 0.0)]


def test_forecast_beats_the_month_before(spark, sf001):
    days = latest_shop_days(tables(spark, sf001).shop_days)
    sums = days.groupBy(F.col("shop_code").alias("code"), F.trunc("date", "MM").alias("month")).agg(
        *(F.sum(m).cast("double").alias(m) for m in ("trials_activated", "direct_orders", "sales_units", "sales_value"))
    ).toPandas().set_index(["code", "month"])
    got = shops.target_forecast(spark, sf001).toPandas()
    before = [(m - dt.timedelta(days=1)).replace(day=1) for m in got.month]
    actual = sums.reindex(list(zip(got.code, got.month))).fillna(0)
    repeated = sums.reindex(list(zip(got.code, before))).fillna(0)
    for column, measure in zip(("tr_pieces", "do_pieces", "sales_u", "sales_eur"), actual.columns):
        error = abs(got[column].values - actual[measure].values).sum()
        assert error <= 0.9 * abs(repeated[measure].values - actual[measure].values).sum(), column
