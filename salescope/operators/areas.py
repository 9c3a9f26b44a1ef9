"""Which map feature's area holds a point."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Height in degrees of the strips by which points meet the edges at their latitude.
STRIP = 0.1


def _strip(latitude: Column) -> Column:
    return F.floor(latitude / STRIP)


def area_edges(features: DataFrame) -> DataFrame:
    """feature_pos and the ends (x1, y1), (x2, y2) of every edge of its polygons and holes.

    Geometries that are neither a Polygon nor a MultiPolygon, or can't be read, have none.
    """
    kind = F.get_json_object("geometry", "$.type")
    coordinates = F.get_json_object("geometry", "$.coordinates")
    ring = "array<array<double>>"
    rings = F.when(kind == "Polygon", F.from_json(coordinates, f"array<{ring}>")).when(
        kind == "MultiPolygon", F.flatten(F.from_json(coordinates, f"array<array<{ring}>>"))
    )

    def edges(points: Column) -> Column:
        ends = F.zip_with(points, F.slice(points, 2, F.greatest(F.size(points), F.lit(1))), lambda a, b: F.struct(
            a[0].alias("x1"), a[1].alias("y1"), b[0].alias("x2"), b[1].alias("y2")))
        return F.filter(ends, lambda e: e["x1"].isNotNull() & e["y1"].isNotNull() & e["x2"].isNotNull() & e["y2"].isNotNull())

    once = features.select("feature_pos", "geometry").distinct()  # a repeated edge would cancel out
    return once.select("feature_pos", F.explode(rings).alias("ring")).select("feature_pos", F.inline(edges(F.col("ring"))))


def containing_features(points: DataFrame, features: DataFrame) -> DataFrame:
    """latitude, longitude and feature_pos for every distinct point and feature whose area holds it.

    A point lies inside if a line from it to the east crosses an odd number of edges, which also
    leaves out holes. Points meet only edges of their own strip of latitude.
    """
    low, high = F.least("y1", "y2"), F.greatest("y1", "y2")
    edges = area_edges(features).where("y1 <> y2").withColumn("strip", F.explode(F.sequence(_strip(low), _strip(high))))
    places = points.select("latitude", "longitude").distinct().withColumn("strip", _strip(F.col("latitude")))
    level = (F.col("y1") > F.col("latitude")) != (F.col("y2") > F.col("latitude"))
    crossing = F.col("x1") + (F.col("latitude") - F.col("y1")) / (F.col("y2") - F.col("y1")) * (F.col("x2") - F.col("x1"))
    return (
        places.join(edges, "strip").where(level & (crossing > F.col("longitude")))
        .groupBy("latitude", "longitude", "feature_pos").count().where("count % 2 = 1").drop("count")
    )
