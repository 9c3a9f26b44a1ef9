"""Province map figures: totals per resolved province, quartile bands, markers.

Geography is matched by name only; coordinates and polygons are carried to
the output for drawing, never computed on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.labels import money_label
from salescope.functions.parsing import parse_coordinate
from salescope.operators.common import sum0
from salescope.operators.matching import containment_pairs, feature_names
from salescope.operators.regions import reject_repeated_keys


def typed_geocodes(geocodes: DataFrame) -> DataFrame:
    """shop_code, latitude, longitude (lenient doubles), address, valid."""
    lat = parse_coordinate("latitude")
    lon = parse_coordinate("longitude")
    g = geocodes.select("shop_code", lat.alias("latitude"), lon.alias("longitude"), "address")
    valid = (
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & F.col("latitude").between(-90.0, 90.0)
        & F.col("longitude").between(-180.0, 180.0)
    )
    return g.withColumn("valid", F.coalesce(valid, F.lit(False)))


def attach_coordinates(rows: DataFrame, geocodes: DataFrame, validate: bool = False) -> DataFrame:
    """Left-join parsed coordinates by shop code (a shop listed twice fans out).

    ``validate=True`` makes the job fail instead when a shop is listed twice.
    """
    g = typed_geocodes(geocodes).select(
        F.col("shop_code").alias("_geo_code"), "latitude", "longitude"
    )
    out = rows.join(g, rows["shop_code"] == g["_geo_code"], "left").drop("_geo_code")
    return reject_repeated_keys(out, geocodes, "shop_code", "geocode list") if validate else out


def scope_to_province(rows: DataFrame, province: str | None) -> DataFrame:
    """Rows whose resolved name equals ``province``; all rows when it is NULL or absent.

    Whether the province occurs is an uncorrelated scalar subquery, so the
    decision is taken once, inside the same plan.
    """
    if province is None:
        return rows
    hit = F.col("resolved") == F.lit(province)
    present = rows.agg(F.max(F.when(hit, 1).otherwise(0))).scalar()
    return rows.where(F.coalesce(present, F.lit(0)).eqNullSafe(0) | hit)


def province_summary(rows: DataFrame) -> DataFrame:
    """province, sale, shop_count, average_sale per non-NULL resolved name."""
    s = rows.where(F.col("resolved").isNotNull()).groupBy("resolved").agg(
        sum0("sales_value").cast("decimal(28,2)").alias("sale"),
        F.count_distinct("shop_code").alias("shop_count"),
    )
    return s.select(
        F.col("resolved").alias("province"),
        "sale",
        "shop_count",
        (F.col("sale").cast("double") / F.col("shop_count").cast("double")).alias("average_sale"),
    )


def quartile_breaks(summary: DataFrame, col: str = "sale") -> DataFrame:
    """min_sale, q1, q2, q3, max_sale with linear interpolation; NULLs when empty."""
    v = F.col(col).cast("double")
    q = summary.agg(
        F.min(v).alias("min_sale"),
        F.percentile(v, [0.25, 0.5, 0.75]).alias("q"),
        F.max(v).alias("max_sale"),
    )
    return q.select(
        "min_sale",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("q2"),
        F.col("q")[2].alias("q3"),
        "max_sale",
    )


def band_columns(v: Column, breaks: str = "_breaks") -> tuple[Column, Column]:
    """(band 1..4, position 0..1 inside the band) of ``v`` against the breaks.

    ``breaks`` names a struct column holding min_sale, q1, q2, q3, max_sale
    (see :func:`with_breaks`).
    """
    b = F.col(breaks)
    mn, q1, q2, q3, mx = (b.getField(k) for k in ("min_sale", "q1", "q2", "q3", "max_sale"))
    band = F.when(v.isNull(), F.lit(None)).when(v < q1, 1).when(v <= q2, 2).when(v <= q3, 3).otherwise(4)
    low = F.when(band == 1, mn).when(band == 2, q1).when(band == 3, q2).otherwise(q3)
    high = F.when(band == 1, q1).when(band == 2, q2).when(band == 3, q3).otherwise(mx)
    pos = F.when(high == low, F.lit(0.0)).otherwise((v - low) / (high - low))
    pos = F.when(v.isNull(), F.lit(None)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), pos)))
    return band.cast("int"), pos.cast("double")


def with_breaks(df: DataFrame, breaks: DataFrame, name: str = "_breaks") -> DataFrame:
    """Attach the one-row breaks as a struct column, evaluated once.

    The breaks are an uncorrelated scalar subquery projected into a column
    once; the band expressions then read its fields instead of repeating
    the subquery.
    """
    names = ("min_sale", "q1", "q2", "q3", "max_sale")
    return df.withColumn(name, breaks.select(F.struct(*names)).scalar())


def quartile_band(summary: DataFrame, breaks: DataFrame) -> DataFrame:
    s = with_breaks(summary, breaks)
    band, pos = band_columns(F.col("sale").cast("double"))
    return s.select("province", "sale", band.alias("band"), pos.alias("band_pos"))


def enrich_features(features: DataFrame, summary: DataFrame, match: str = "contains") -> DataFrame:
    """Every feature with the totals of its province (NULLs when none).

    ``match='contains'``: the first province, by code-point order of name,
    whose lower-cased name contains the feature's or is contained in it.
    ``match='exact'``: the province whose name equals the feature's.
    """
    f = feature_names(features)
    s = summary.select(
        F.col("province").alias("matched_province"),
        F.lower("province").alias("lprov"),
        "sale", "shop_count", "average_sale",
    )
    if match == "contains":
        pairs = containment_pairs(s, "lprov", f.select("feature_pos", "lname"), "lname")
        best = pairs.groupBy("feature_pos").agg(
            F.min(F.struct("matched_province", "sale", "shop_count", "average_sale")).alias("m")
        ).select("feature_pos", "m.*")
    elif match == "exact":
        best = f.select("feature_pos", "name").join(
            s, F.col("name") == F.col("matched_province")
        ).select("feature_pos", "matched_province", "sale", "shop_count", "average_sale")
    else:
        raise ValueError("match must be 'contains' or 'exact'")
    out = f.join(best, "feature_pos", "left")
    return out.select(
        "feature_pos",
        "name",
        "matched_province",
        F.col("sale").cast("bigint").alias("sale"),
        F.col("shop_count").cast("bigint").alias("shop_count"),
        "average_sale",
    )


def province_map(features: DataFrame, summary: DataFrame, breaks: DataFrame,
                 match: str = "contains") -> DataFrame:
    """Per feature: name, sale (truncated), shop_count, average_sale, band, band_pos, geometry."""
    e = with_breaks(enrich_features(features, summary, match), breaks)
    band, pos = band_columns(F.col("sale").cast("double"))
    geo = features.select(F.col("feature_pos").cast("int").alias("feature_pos"), "geometry")
    return e.join(geo, "feature_pos").select(
        "feature_pos", "name", "sale", "shop_count", "average_sale",
        band.alias("band"), pos.alias("band_pos"), "geometry",
    )


def shop_markers(rows: DataFrame, geocodes: DataFrame, breaks: DataFrame) -> DataFrame:
    """One marker per row and geocode row with both coordinates present."""
    g = typed_geocodes(geocodes).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select(F.col("shop_code").alias("_geo_code"), "latitude", "longitude")
    m = rows.join(g, rows["shop_code"] == g["_geo_code"], "inner")
    value = F.coalesce(F.col("sales_value"), F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)")
    m = with_breaks(m.withColumn("value", value), breaks)
    band, pos = band_columns(F.col("value").cast("double"))
    return m.select(
        "shop_code", "date", "src_file", "src_row", "latitude", "longitude", "value",
        band.alias("band"), pos.alias("band_pos"),
        money_label("shop_descr", "value").alias("label"),
    )


def missing_geocodes(rows: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Rows whose shop has no usable coordinate (one per row and bad geocode row)."""
    j = attach_coordinates(rows, geocodes)
    return j.where(F.col("latitude").isNull() | F.col("longitude").isNull()).select(
        "shop_code", "shop_descr", "shop_address", "province", "date", "src_file", "src_row"
    )
