"""DuckDB statements of what the ingest and check jobs return."""

from __future__ import annotations

from salescope.plans.sql_fragments import coord, date_text, num
from salescope.sources.schemas import SHOP_DAY_FIELDS, ZERO_FILLED_MEASURES

_SHOP_COLS = ", ".join(
    f"coalesce({n}, 0)::{'DECIMAL(18,2)' if n == 'sales_value' else 'BIGINT'} AS {n}"
    if n in ZERO_FILLED_MEASURES else n
    for n, _ in SHOP_DAY_FIELDS
)

INGEST_SHOP_DAYS_SQL = f"""
SELECT {_SHOP_COLS}, date_trunc('month', date)::DATE AS month,
       (iso_week IS NULL OR working_day IS NULL) AS quarantined
FROM (SELECT DISTINCT * FROM shop_days)"""

_ORDER_TEXT = ["order_id", "order_number", "line_id", "shop_code", "region_code", "area_code",
               "customer_code", "account_name", "channel", "record_type", "status", "order_type"]


def _bad(field: str, parsed: str) -> str:
    return f"CASE WHEN {field} IS NOT NULL AND trim({field}) <> '' AND {parsed} IS NULL THEN '{field}' END"


def typed_order_columns() -> str:
    return ", ".join(_ORDER_TEXT) + f""",
  {date_text('sold_date')} AS sold_date, {date_text('return_date')} AS return_date,
  {date_text('effective_date')} AS effective_date, quantity,
  {num('price')} AS price, {num('order_total')} AS order_total,
  modified_at, extract_file, extract_row"""


INGEST_ORDER_LINES_SQL = f"""
SELECT {typed_order_columns()},
  strptime(regexp_extract(extract_file, '([0-9]{{8}})', 1), '%Y%m%d')::DATE AS extract_date,
  list_filter([{_bad('sold_date', date_text('sold_date'))}, {_bad('return_date', date_text('return_date'))},
               {_bad('effective_date', date_text('effective_date'))}, {_bad('price', num('price'))},
               {_bad('order_total', num('order_total'))}], lambda x: x IS NOT NULL) AS bad_fields
FROM (SELECT DISTINCT * FROM order_lines) WHERE shop_code IS NOT NULL"""

CURRENT_ORDER_LINES_SQL = f"""
SELECT line_id, order_id, order_number, shop_code, region_code, area_code, customer_code,
       account_name, channel, record_type, status, order_type, sold_date, return_date,
       effective_date, quantity, price, order_total, modified_at, extract_file, extract_row, versions
FROM (
  SELECT {typed_order_columns()},
         count(DISTINCT (modified_at, status)) OVER (PARTITION BY line_id) AS versions,
         row_number() OVER (PARTITION BY line_id
                            ORDER BY modified_at DESC, extract_file DESC, extract_row DESC) AS rn
  FROM order_lines)
WHERE rn = 1"""

INGEST_SALES_TARGETS_SQL = f"""
SELECT month, region, area, shop, code, sym, atg,
       {num('tr_pieces', '0')}::DOUBLE AS tr_pieces, {num('do_pieces', '0')}::DOUBLE AS do_pieces,
       {num('sales_u', '0')}::DOUBLE AS sales_u, {num('sales_eur', '0')} AS sales_eur,
       change_reason, src_file
FROM sales_targets"""

DROP_UNNAMED_SQL = """
SELECT month, region, area, shop, code, sym, atg, tr_pieces, do_pieces, sales_u, sales_eur,
       change_reason, src_file
FROM sales_targets"""

TYPE_BY_EXCLUSION_SQL = f"""
SELECT month, region, area, shop, code, sym, atg,
       {num('tr_pieces', '0')}::DOUBLE AS tr_pieces, {num('do_pieces', '0')}::DOUBLE AS do_pieces,
       {num('sales_u', '0')}::DOUBLE AS sales_u, {num('sales_eur', '0')}::DOUBLE AS sales_eur,
       change_reason, src_file
FROM sales_targets"""

INGEST_GEOCODES_SQL = f"""
SELECT shop_code, latitude, longitude, address,
       coalesce(latitude IS NOT NULL AND longitude IS NOT NULL AND latitude BETWEEN -90 AND 90
                AND longitude BETWEEN -180 AND 180, false) AS valid
FROM (SELECT shop_code, {coord('latitude')} AS latitude, {coord('longitude')} AS longitude, address
      FROM shop_geocodes)"""

INGEST_PROVINCE_FEATURES_SQL = """
SELECT feature_pos::INTEGER AS feature_pos, properties.name AS name, properties.cod_prov AS cod_prov,
       json_extract_string(geometry, '$.type') AS geometry_type,
       (CASE json_extract_string(geometry, '$.type')
          WHEN 'Polygon' THEN json_array_length(geometry, '$.coordinates')
          WHEN 'MultiPolygon' THEN list_sum(list_transform(
               range(json_array_length(geometry, '$.coordinates')::BIGINT),
               lambda i: json_array_length(geometry, '$.coordinates[' || i || ']')))
        END)::INTEGER AS ring_count,
       geometry
FROM province_features"""

PARSE_DATES_SQL = f"""
SELECT line_id, extract_file, extract_row, {date_text('sold_date')} AS sold,
       {date_text('return_date')} AS returned, {date_text('effective_date')} AS effective
FROM order_lines"""

COERCE_NUMERIC_SQL = f"""
SELECT line_id, extract_file, extract_row, price, {num('price')} AS price_num,
       {num('order_total')} AS total_num, {num('price', '0')} AS price_or_zero
FROM order_lines"""

DIMENSION_KEY_CHECK_SQL = """
SELECT 'shop_regions' AS table_name, code AS key_value, count(*) AS n_rows,
       count(DISTINCT {'r': region}) AS n_variants
FROM shop_regions WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
UNION ALL
SELECT 'shop_geocodes', shop_code, count(*),
       count(DISTINCT {'a': latitude, 'b': longitude, 'c': address})
FROM shop_geocodes WHERE shop_code IS NOT NULL GROUP BY shop_code HAVING count(*) > 1"""

RATES_COVERAGE_CHECK_SQL = """
SELECT s.month, s.dia::INTEGER AS dia, coalesce(r.n, 0)::BIGINT AS n_rate_rows,
       coalesce(r.n, 0) > 0 AS has_rate, coalesce(r.n, 0) > 1 AS repeated
FROM (SELECT DISTINCT date_trunc('month', date)::DATE AS month, working_day AS dia
      FROM shop_days WHERE working_day IS NOT NULL) s
LEFT JOIN (SELECT month, dia, count(*) AS n FROM pacing_rates GROUP BY month, dia) r
  ON s.month = r.month AND s.dia = r.dia"""

UNMAPPED_SHOPS_SQL = """
WITH codes AS (
  SELECT shop_code, bool_or(sd) AS in_shop_days, bool_or(ol) AS in_order_lines FROM (
    SELECT shop_code, true AS sd, false AS ol FROM shop_days
    UNION ALL SELECT shop_code, false, true FROM order_lines)
  WHERE shop_code IS NOT NULL GROUP BY shop_code),
reg AS (
  SELECT code, max(CASE WHEN region IS NOT NULL AND region <> 'N/A N/A' THEN 1 ELSE 0 END) AS usable
  FROM shop_regions GROUP BY code)
SELECT c.shop_code, CASE WHEN r.code IS NULL THEN 'missing' ELSE 'placeholder' END AS reason,
       c.in_shop_days, c.in_order_lines
FROM codes c LEFT JOIN reg r ON c.shop_code = r.code
WHERE r.code IS NULL OR r.usable = 0"""
