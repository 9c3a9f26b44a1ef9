"""Declared schemas of the raw extracts.

Reading with a declared schema avoids a schema-inference pass over every file
and makes a drifted extract fail at read time instead of deep inside a report.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DateType()
TS = T.TimestampNTZType()
DBL = T.DoubleType()
MONEY = T.DecimalType(18, 2)


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The eight measures the scorecards zero-fill on ingest.
ZERO_FILLED_MEASURES = [
    "trials_activated",
    "trials_closed",
    "trial_sales",
    "appointments_completed",
    "appointments_cancelled",
    "direct_orders",
    "sales_units",
    "sales_value",
]

SHOP_DAY_FIELDS: list[tuple[str, T.DataType]] = [
    ("shop_code", S),
    ("shop_descr", S),
    ("area_code", S),
    ("area_descr", S),
    ("area_manager", S),
    ("shop_address", S),
    ("province", S),
    ("iso_week", I),
    ("date", D),
    ("shop_full_descr", S),
    ("opportunity_tests", L),
    ("trials_activated", L),
    ("trials_closed", L),
    ("trial_sales", L),
    ("trials_closed_prev", L),
    ("trial_sales_prev", L),
    ("agenda_appointments", L),
    ("appointments_completed", L),
    ("appointments_cancelled", L),
    ("direct_orders", L),
    ("sales_units", L),
    ("sales_value", MONEY),
    ("working_day", I),
    ("src_file", S),
    ("src_row", L),
    ("loaded_at", TS),
]
SHOP_DAYS = _struct(SHOP_DAY_FIELDS)

ORDER_LINE_FIELDS: list[tuple[str, T.DataType]] = [
    ("order_id", S),
    ("order_number", S),
    ("line_id", S),
    ("shop_code", S),
    ("region_code", S),
    ("area_code", S),
    ("customer_code", S),
    ("account_name", S),
    ("channel", S),
    ("record_type", S),
    ("status", S),
    ("order_type", S),
    ("sold_date", S),
    ("return_date", S),
    ("effective_date", S),
    ("quantity", L),
    ("price", S),
    ("order_total", S),
    ("modified_at", TS),
    ("extract_file", S),
    ("extract_row", L),
]
ORDER_LINES = _struct(ORDER_LINE_FIELDS)

SHOP_REGIONS = _struct([("code", S), ("region", S)])

SHOP_GEOCODES = _struct(
    [("shop_code", S), ("latitude", S), ("longitude", S), ("address", S)]
)

SALES_TARGETS = _struct(
    [
        ("month", D),
        ("region", S),
        ("area", S),
        ("shop", S),
        ("code", S),
        ("sym", S),
        ("atg", S),
        ("unnamed_7", S),
        ("tr_pieces", S),
        ("do_pieces", S),
        ("sales_u", S),
        ("sales_eur", S),
        ("unnamed_12", S),
        ("change_reason", S),
        ("src_file", S),
    ]
)

PACING_RATES = _struct(
    [
        ("month", D),
        ("dia", I),
        ("gen", DBL),
        ("entr", DBL),
        ("generado", DBL),
        ("entregado", DBL),
        ("src_row", L),
    ]
)

PROVINCE_FEATURES = T.StructType(
    [
        T.StructField("feature_pos", I, True),
        T.StructField(
            "properties",
            _struct([("name", S), ("cod_prov", S), ("community", S)]),
            True,
        ),
        T.StructField("geometry", S, True),
    ]
)

PUBLIC_HOLIDAYS = _struct([("date", D), ("name", S), ("scope", S)])

TABLES: dict[str, T.StructType] = {
    "shop_days": SHOP_DAYS,
    "order_lines": ORDER_LINES,
    "shop_regions": SHOP_REGIONS,
    "shop_geocodes": SHOP_GEOCODES,
    "sales_targets": SALES_TARGETS,
    "pacing_rates": PACING_RATES,
    "province_features": PROVINCE_FEATURES,
    "public_holidays": PUBLIC_HOLIDAYS,
}
