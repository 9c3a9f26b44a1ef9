"""Ingest jobs: raw extracts -> typed, de-duplicated tables.

Each ``ingest_*`` function is a pure DataFrame transformation; the ``write_*``
functions run it and store the result.  Writes overwrite only the partitions
present in the new data (dynamic partition overwrite), so re-running a job
over the same input leaves the stored table unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.parsing import parse_coordinate, parse_date_text, parse_decimal
from salescope.operators import orders as O
from salescope.operators.common import distinct_rows
from salescope.sources.schemas import SHOP_DAY_FIELDS, ZERO_FILLED_MEASURES
from salescope.sources.storage import overwrite_partitions

# Source headers of the shop-day workbook and the column names they map to,
# in the extract's order.
SHOP_DAY_HEADERS = [
    ("Shop[Shop Code]", "shop_code"),
    ("Shop[Shop Code - Descr]", "shop_descr"),
    ("Shop[Area Code]", "area_code"),
    ("Shop[Area Code - Descr]", "area_descr"),
    ("Shop[Area Manager]", "area_manager"),
    ("Shop[D_ADDRESS_DS]", "shop_address"),
    ("Shop[Province Descr]", "province"),
    ("Calendar[ISO Week]", "iso_week"),
    ("Calendar[Date]", "date"),
    ("Shop[Shop Descr]", "shop_full_descr"),
    ("[FP_OppTest__Heads__Month_]", "opportunity_tests"),
    ("[Net_Trial_Activated__Units__Side_]", "trials_activated"),
    ("[Net_Trial_Closed_Same_Month__Units__Side_]", "trials_closed"),
    ("[HA_Sales_from_Trial_Same_Month__Units_]", "trial_sales"),
    ("[Net_Trial_Closed_Previous_Month__Units__Side_]", "trials_closed_prev"),
    ("[HA_Sales_from_Trial_Previous_Month__Units_]", "trial_sales_prev"),
    ("[Agenda_Appointments__Heads_]", "agenda_appointments"),
    ("[Appointments_Completed]", "appointments_completed"),
    ("[Appointments_Cancelled]", "appointments_cancelled"),
    ("[Direct_Orders__Units_]", "direct_orders"),
    ("[HA_Sales__Units_]", "sales_units"),
    ("[HA_Sales__Value_]", "sales_value"),
    ("Calendar[Working Day Spain]", "working_day"),
]

# Text columns of the monthly target sheet; every other column is a number.
TARGET_TEXT_COLUMNS = ["region", "area", "shop", "code", "sym", "atg", "change_reason", "src_file"]


# ------------------------------------------------------------ column shaping

def conform_columns(df: DataFrame, mapping: list[tuple[str, str]]) -> DataFrame:
    """Keep the mapped columns, in mapping order, under their new names.

    Source headers may hold dots and brackets; they are matched literally
    (back-quoted), never parsed as nested field paths.
    """
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping])


def drop_unnamed(df: DataFrame, prefix: str = "unnamed") -> DataFrame:
    """Drop every column whose name starts with ``prefix`` (case-insensitive)."""
    p = prefix.lower()
    return df.drop(*[c for c in df.columns if c.lower().startswith(p)])


def type_by_exclusion(df: DataFrame, string_cols: list[str],
                      keep: tuple[str, ...] = ("month",)) -> DataFrame:
    """Listed columns stay text; ``keep`` columns keep their type; all others
    become zero-filled doubles parsed leniently.

    The numeric set is the set difference, so a column added to the sheet
    later is typed as a number without code changes.
    """
    cols: list[Column] = []
    for c, t in zip(df.columns, df.dtypes):
        if c in keep:
            cols.append(F.col(c))
        elif c in string_cols:
            cols.append(F.col(c).cast("string").alias(c))
        else:
            src = F.col(c).cast("string") if t[1] != "string" else F.col(c)
            cols.append(parse_decimal(src, 0).cast("double").alias(c))
    return df.select(*cols)


# ------------------------------------------------------------------ shop days

def ingest_shop_days(shop_days: DataFrame) -> DataFrame:
    """Distinct rows, eight measures zero-filled, month and a quarantine flag.

    A row lacking its ISO week or working day cannot be placed in a report
    period; it is kept with ``quarantined = true`` so it can be set aside.
    """
    rows = distinct_rows(shop_days)
    cols: list[Column] = []
    for name, dtype in SHOP_DAY_FIELDS:
        if name in ZERO_FILLED_MEASURES:
            cols.append(F.coalesce(F.col(name), F.lit(0)).cast(dtype).alias(name))
        else:
            cols.append(F.col(name))
    month = F.trunc("date", "MM").alias("month")
    return rows.select(*cols, month, _lacks_calendar().alias("quarantined"))


def _lacks_calendar() -> Column:
    return F.col("iso_week").isNull() | F.col("working_day").isNull()


def shop_days_without_calendar(shop_days: DataFrame) -> DataFrame:
    """The rows that :func:`ingest_shop_days` flags.

    Copies agree in what they lack, so only such rows are compared with each other.
    """
    return ingest_shop_days(shop_days.where(_lacks_calendar()))


def write_shop_days(shop_days: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Ingest and store: the table partitioned by month, flagged rows aside.

    Each source file has partitions of its own in a month, so that a file with late rows
    adds to the month, and loading a file again replaces what it brought before.
    """
    typed = ingest_shop_days(shop_days)
    overwrite_partitions(typed, table_dir, ["month", "src_file"])
    overwrite_partitions(shop_days_without_calendar(shop_days), quarantine_dir, ["month", "src_file"])
    return typed


# ---------------------------------------------------------------- order lines

def ingest_order_lines(order_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed lines, quarantine): dates and money parsed, failures listed.

    Identical repeated rows count once.  Lines without a shop code go to the
    quarantine output (as exported) and not to the typed table.
    """
    # copies agree in their shop, so each output compares its own rows only
    def rows(condition: Column) -> DataFrame:
        return distinct_rows(order_lines.where(condition), ["extract_file", "extract_row"])

    typed = rows(F.col("shop_code").isNotNull()).select(
        *O.typed_columns(),
        O.extract_date().alias("extract_date"),
        O.bad_fields().alias("bad_fields"),
    )
    quarantine = rows(F.col("shop_code").isNull())
    return typed, quarantine


def write_order_lines(order_lines: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Ingest and store by extract date and file; lines without a shop go aside."""
    typed, quarantine = ingest_order_lines(order_lines)
    overwrite_partitions(typed, table_dir, ["extract_date", "extract_file"])
    overwrite_partitions(quarantine.withColumn("extract_date", O.extract_date()),
                          quarantine_dir, ["extract_date", "extract_file"])
    return typed


def parse_dates(order_lines: DataFrame, default=None) -> DataFrame:
    """The three order-line dates parsed leniently, one row per input row.

    Missing or unparseable dates stay NULL; ``default`` (a date) substitutes a
    placeholder for them instead, for consumers that cannot hold NULLs.
    """
    def parsed(c: str) -> Column:
        d = parse_date_text(c)
        return d if default is None else F.coalesce(d, F.lit(default))

    return order_lines.select(
        "line_id", "extract_file", "extract_row",
        parsed("sold_date").alias("sold"),
        parsed("return_date").alias("returned"),
        parsed("effective_date").alias("effective"),
    )


def coerce_numeric(order_lines: DataFrame) -> DataFrame:
    """Price and order total parsed leniently (NULL or 0 for bad text)."""
    return order_lines.select(
        "line_id", "extract_file", "extract_row", "price",
        parse_decimal("price").alias("price_num"),
        parse_decimal("order_total").alias("total_num"),
        parse_decimal("price", 0).alias("price_or_zero"),
    )


# ------------------------------------------------------------- target sheet

def ingest_sales_targets(sales_targets: DataFrame) -> DataFrame:
    """Spacer columns dropped, text kept as text, numbers zero-filled.

    Piece and unit targets become doubles; the value target a DECIMAL(18,2).
    """
    t = drop_unnamed(sales_targets, "unnamed")
    return t.select(
        "month",
        *[F.col(c) for c in ["region", "area", "shop", "code", "sym", "atg"]],
        parse_decimal("tr_pieces", 0).cast("double").alias("tr_pieces"),
        parse_decimal("do_pieces", 0).cast("double").alias("do_pieces"),
        parse_decimal("sales_u", 0).cast("double").alias("sales_u"),
        parse_decimal("sales_eur", 0).alias("sales_eur"),
        "change_reason",
        "src_file",
    )


def write_sales_targets(sales_targets: DataFrame, table_dir: str) -> DataFrame:
    typed = ingest_sales_targets(sales_targets)
    overwrite_partitions(typed, table_dir, ["month"])
    return typed


# ------------------------------------------------------------------ geocodes

def ingest_geocodes(geocodes: DataFrame) -> DataFrame:
    """Coordinates as doubles (bad text NULL) and a validity flag."""
    lat = parse_coordinate("latitude")
    lon = parse_coordinate("longitude")
    g = geocodes.select("shop_code", lat.alias("latitude"), lon.alias("longitude"), "address")
    ok = (
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0)
    )
    return g.withColumn("valid", F.coalesce(ok, F.lit(False)))


def write_geocodes(geocodes: DataFrame, table_dir: str) -> DataFrame:
    typed = ingest_geocodes(geocodes)
    typed.write.mode("overwrite").parquet(table_dir)
    return typed


def read_geocodes_csv(spark, path: str) -> DataFrame:
    """Read the geocoded shop list from CSV text with a declared all-text schema."""
    schema = T.StructType([
        T.StructField("shop_code", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("address", T.StringType()),
    ])
    return spark.read.schema(schema).option("header", True).option("multiLine", True).csv(path)


# ------------------------------------------------------------------ features

_GEOMETRY_SCHEMA = "struct<type:string, coordinates:string>"


def ingest_province_features(features: DataFrame) -> DataFrame:
    """One row per feature: position, name, code, geometry type and ring count.

    The geometry stays a JSON string so Polygon and MultiPolygon coexist; the
    ring count reads the nesting of its coordinates array.
    """
    g = F.from_json("geometry", _GEOMETRY_SCHEMA)
    gtype = g.getField("type")
    poly = F.from_json(g.getField("coordinates"), "array<string>")
    multi = F.from_json(g.getField("coordinates"), "array<array<string>>")
    rings = F.when(gtype == "Polygon", F.size(poly)).when(
        gtype == "MultiPolygon",
        F.aggregate(multi, F.lit(0), lambda acc, p: acc + F.size(p)),
    )
    return features.select(
        F.col("feature_pos").cast("int").alias("feature_pos"),
        F.col("properties.name").alias("name"),
        F.col("properties.cod_prov").alias("cod_prov"),
        gtype.alias("geometry_type"),
        rings.cast("int").alias("ring_count"),
        "geometry",
    )


def write_province_features(features: DataFrame, table_dir: str) -> DataFrame:
    typed = ingest_province_features(features)
    typed.write.mode("overwrite").parquet(table_dir)
    return typed


def read_geojson_features(spark, path: str) -> DataFrame:
    """Read a GeoJSON FeatureCollection file into province_features rows.

    The file is one JSON document; ``posexplode`` keeps each feature's
    position, and geometry is read as a raw JSON string.
    """
    schema = T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("features", T.ArrayType(T.StructType([
            T.StructField("type", T.StringType()),
            T.StructField("properties", T.StructType([
                T.StructField("name", T.StringType()),
                T.StructField("cod_prov", T.StringType()),
                T.StructField("community", T.StringType()),
            ])),
            T.StructField("geometry", T.StringType()),
        ]))),
    ])
    doc = spark.read.schema(schema).option("multiLine", True).json(path)
    return doc.select(F.posexplode("features").alias("feature_pos", "f")).select(
        F.col("feature_pos").cast("int").alias("feature_pos"),
        F.col("f.properties").alias("properties"),
        F.col("f.geometry").alias("geometry"),
    )
