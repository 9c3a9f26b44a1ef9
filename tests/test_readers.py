"""Readers: files written from the tables are read back and compared."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

import oracle
from salescope.operators import geo as G
from salescope.operators.regions import attach_region
from salescope.sources import ingest as I
from salescope.sources.tables import Tables


def _root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_geocode_csv_round_trip(spark, scratch_dir):
    geo = Tables(spark, _root()).shop_geocodes
    path = os.path.join(scratch_dir, "geocodes_csv")
    geo.write.option("header", True).option("emptyValue", "").csv(path)
    back = I.read_geocodes_csv(spark, path)
    # CSV cannot tell an empty text from a missing one; compare typed values.
    assert oracle.normalized_rows([tuple(r) for r in I.ingest_geocodes(back).collect()]) == \
        oracle.normalized_rows([tuple(r) for r in I.ingest_geocodes(geo).collect()])


def test_geojson_round_trip(spark, scratch_dir):
    feats = Tables(spark, _root()).province_features.orderBy("feature_pos").collect()
    doc = {
        "type": "FeatureCollection",
        "features": [
            {"type": "Feature", "properties": r.properties.asDict(), "geometry": json.loads(r.geometry)}
            for r in feats
        ],
    }
    path = os.path.join(scratch_dir, "provinces.geojson")
    with open(path, "w", encoding="utf-8") as f:
        json.dump(doc, f, ensure_ascii=False)
    back = I.read_geojson_features(spark, path)
    got = {r.feature_pos: (r.properties.name, json.loads(r.geometry)) for r in back.collect()}
    assert got == {r.feature_pos: (r.properties.name, json.loads(r.geometry)) for r in feats}
    rings = {r.feature_pos: r.ring_count for r in I.ingest_province_features(back).collect()}
    for r in feats:
        g = json.loads(r.geometry)
        expected = len(g["coordinates"]) if g["type"] == "Polygon" else sum(len(p) for p in g["coordinates"])
        assert rings[r.feature_pos] == expected


def test_validated_joins_reject_repeated_keys(spark):
    facts = spark.createDataFrame([("E1",), ("E2",)], "shop_code string")
    regions = spark.createDataFrame([("E1", "Norte"), ("E1", "NORTE"), ("E2", "Sur")], "code string, region string")
    assert attach_region(facts, regions).count() == 3
    with pytest.raises(Exception, match="region map lists 1 keys more than once"):
        attach_region(facts, regions, validate=True).collect()
    unique = regions.where(F.col("region") != "NORTE")
    assert attach_region(facts, unique, validate=True).count() == 2
    geo = spark.createDataFrame([("E1", "40.1", "-3.2", "a"), ("E1", "40,1", "-3.2", "a")],
                                "shop_code string, latitude string, longitude string, address string")
    with pytest.raises(Exception, match="geocode list"):
        G.attach_coordinates(facts, geo, validate=True).collect()


def test_parse_dates_placeholder_is_optional(spark):
    import datetime as dt

    df = spark.createDataFrame([("L1", "f", 1, "N/D", "", "2024-01-02")],
                               "line_id string, extract_file string, extract_row long, sold_date string, "
                               "return_date string, effective_date string")
    r = I.parse_dates(df).first()
    assert (r.sold, r.returned, r.effective) == (None, None, dt.date(2024, 1, 2))
    r = I.parse_dates(df, default=dt.date(2000, 1, 1)).first()
    assert (r.sold, r.returned) == (dt.date(2000, 1, 1), dt.date(2000, 1, 1))
