"""DuckDB statements of what the geography jobs return for the default parameters.

The similarity ratio is written as a recursive CTE: take the longest common
substring (earliest in the text, then in the name), add its length, and
recurse on the parts to its left and right.
"""

from __future__ import annotations

from salescope.plans import defaults
from salescope.plans.sql_fragments import coord, mtd_ctes

_P = defaults.PROVINCE

RESOLUTION_CTES = """
texts AS (SELECT DISTINCT province FROM shop_days),
feat AS (SELECT feature_pos::INTEGER AS feature_pos, properties.name AS name,
                lower(properties.name) AS lname FROM province_features),
cont AS (
  SELECT t.province, min(f.feature_pos) AS pos
  FROM texts t JOIN feat f
    ON contains(f.lname, lower(t.province)) OR contains(lower(t.province), f.lname)
  WHERE t.province IS NOT NULL GROUP BY t.province),
missed AS (
  SELECT province FROM texts
  WHERE province IS NOT NULL AND province NOT IN (SELECT province FROM cont)),
fpairs AS (
  SELECT row_number() OVER () AS id, m.province, f.feature_pos, lower(m.province) AS a, f.lname AS b
  FROM missed m, feat f),
seg(id, a, b, hit) AS (
  SELECT id, a, b, 0::BIGINT FROM fpairs
  UNION ALL
  SELECT id, if(side = 0, substr(a, 1, i - 1), substr(a, i + n)),
             if(side = 0, substr(b, 1, j - 1), substr(b, j + n)), if(side = 0, n, 0)
  FROM seg,
       LATERAL (SELECT i, n, instr(b, substr(a, i, n)) AS j
                FROM range(1, length(a) + 1) x(i), range(1, length(a) + 1) y(n)
                WHERE i + n - 1 <= length(a) AND instr(b, substr(a, i, n)) > 0
                ORDER BY n DESC, i LIMIT 1),
       (VALUES (0), (1)) s(side)),
ratios AS (
  SELECT p.province, p.feature_pos,
         CASE WHEN length(p.a) + length(p.b) = 0 THEN 1.0
              ELSE 2 * coalesce(sum(s.hit), 0) / (length(p.a) + length(p.b)) END AS ratio
  FROM fpairs p LEFT JOIN seg s USING (id)
  GROUP BY p.id, p.province, p.feature_pos, p.a, p.b),
best AS (
  SELECT province, feature_pos, ratio FROM (
    SELECT *, row_number() OVER (PARTITION BY province ORDER BY ratio DESC, feature_pos) AS rn
    FROM ratios) WHERE rn = 1),
fuzzy AS (
  SELECT b.province, CASE WHEN b.ratio >= 0.6 THEN f.name END AS name, b.ratio AS best_ratio
  FROM best b JOIN feat f USING (feature_pos)),
contained AS (SELECT c.province, f.name, f.feature_pos FROM cont c JOIN feat f ON f.feature_pos = c.pos),
res AS (
  SELECT t.province,
         coalesce(c.name, z.name, CASE WHEN t.province = 'Guipuzcoa' THEN 'Gipuzkoa' END, t.province) AS resolved,
         CASE WHEN t.province IS NULL THEN 'none'
              WHEN c.name IS NOT NULL THEN 'contains'
              WHEN z.name IS NOT NULL THEN 'fuzzy'
              WHEN t.province = 'Guipuzcoa' THEN 'alias'
              ELSE 'raw' END AS method
  FROM texts t LEFT JOIN contained c ON t.province = c.province
               LEFT JOIN fuzzy z ON t.province = z.province)"""


def _with(*parts: str) -> str:
    return "WITH RECURSIVE " + ",".join(parts)


CY_RESOLVED = """
cyr AS (
  SELECT m.*, r.resolved FROM mtd m LEFT JOIN res r ON m.province IS NOT DISTINCT FROM r.province
  WHERE m.year = 'CY')"""

SUMMARY = """
summary AS (
  SELECT resolved AS province, coalesce(sum(sales_value), 0)::DECIMAL(28,2) AS sale,
         count(DISTINCT shop_code) AS shop_count
  FROM cyr WHERE resolved IS NOT NULL GROUP BY resolved),
summ AS (SELECT province, sale, shop_count, sale::DOUBLE / shop_count::DOUBLE AS average_sale FROM summary),
brk AS (
  SELECT min(sale::DOUBLE) AS min_sale, quantile_cont(sale::DOUBLE, 0.25) AS q1,
         quantile_cont(sale::DOUBLE, 0.5) AS q2, quantile_cont(sale::DOUBLE, 0.75) AS q3,
         max(sale::DOUBLE) AS max_sale FROM summ)"""


def band_sql(v: str) -> tuple[str, str]:
    band = (
        f"(CASE WHEN {v} IS NULL THEN NULL WHEN {v} < q1 THEN 1 WHEN {v} <= q2 THEN 2 "
        f"WHEN {v} <= q3 THEN 3 ELSE 4 END)"
    )
    low = f"(CASE {band} WHEN 1 THEN min_sale WHEN 2 THEN q1 WHEN 3 THEN q2 ELSE q3 END)"
    high = f"(CASE {band} WHEN 1 THEN q1 WHEN 2 THEN q2 WHEN 3 THEN q3 ELSE max_sale END)"
    pos = (
        f"(CASE WHEN {v} IS NULL THEN NULL WHEN {high} = {low} THEN 0.0 "
        f"ELSE least(1.0, greatest(0.0, ({v} - {low}) / ({high} - {low}))) END)"
    )
    return f"{band}::INTEGER", pos


def _scope(rows: str, province: str | None) -> str:
    if province is None:
        return f"SELECT * FROM {rows}"
    return (
        f"SELECT * FROM {rows} WHERE NOT EXISTS (SELECT 1 FROM {rows} WHERE resolved = '{province}') "
        f"OR resolved = '{province}'"
    )


def scoped_cte(province: str | None = _P) -> str:
    return f"\nscoped AS ({_scope('cyr', province)})"


MATCH_CONTAINS_SQL = _with(RESOLUTION_CTES) + """
SELECT t.province, c.name AS feature_name, c.feature_pos
FROM texts t LEFT JOIN contained c ON t.province = c.province WHERE t.province IS NOT NULL"""

MATCH_FUZZY_SQL = _with(RESOLUTION_CTES) + "\nSELECT province, name AS feature_name, best_ratio FROM fuzzy"

RESOLVE_PROVINCE_SQL = _with(RESOLUTION_CTES) + "\nSELECT province, resolved, method FROM res"

RESOLVE_PROVINCE_PREFER_EXACT_SQL = _with(
    RESOLUTION_CTES,
    """
ex AS (
  SELECT t.province, arg_min(f.name, f.feature_pos) AS name
  FROM texts t JOIN feat f ON lower(t.province) = f.lname GROUP BY t.province)""",
) + """
SELECT r.province, coalesce(e.name, r.resolved) AS resolved,
       CASE WHEN e.name IS NOT NULL THEN 'exact' ELSE r.method END AS method
FROM res r LEFT JOIN ex e ON r.province = e.province"""

UNMATCHED_PROVINCES_SQL = _with(RESOLUTION_CTES) + """
SELECT resolved, list_sort(list(DISTINCT province)) AS texts
FROM res WHERE resolved IS NOT NULL AND resolved NOT IN (SELECT name FROM feat WHERE name IS NOT NULL)
GROUP BY resolved"""

SCOPE_TO_PROVINCE_SQL = _with(mtd_ctes(), RESOLUTION_CTES, CY_RESOLVED, scoped_cte()) + """
SELECT shop_code, date, src_file, src_row, province, resolved FROM scoped"""

PROVINCE_SUMMARY_SQL = _with(mtd_ctes(), RESOLUTION_CTES, CY_RESOLVED, SUMMARY) + """
SELECT province, sale, shop_count, average_sale FROM summ"""

QUARTILE_BREAKS_SQL = _with(mtd_ctes(), RESOLUTION_CTES, CY_RESOLVED, SUMMARY) + "\nSELECT * FROM brk"

_BAND, _POS = band_sql("s.sale::DOUBLE")
QUARTILE_BAND_SQL = _with(mtd_ctes(), RESOLUTION_CTES, CY_RESOLVED, SUMMARY) + f"""
SELECT s.province, s.sale, {_BAND} AS band, {_POS} AS band_pos FROM summ s, brk"""

ENRICH = """
enriched AS (
  SELECT f.feature_pos, f.name, m.province AS matched_province, trunc(m.sale)::BIGINT AS sale,
         m.shop_count::BIGINT AS shop_count, m.average_sale
  FROM feat f LEFT JOIN (
    SELECT feature_pos, province, sale, shop_count, average_sale FROM (
      SELECT f2.feature_pos, s.*, row_number() OVER (PARTITION BY f2.feature_pos ORDER BY s.province) AS rn
      FROM feat f2 JOIN summ s
        ON contains(lower(s.province), f2.lname) OR contains(f2.lname, lower(s.province)))
    WHERE rn = 1) m ON f.feature_pos = m.feature_pos)"""

ENRICH_EXACT = """
enriched AS (
  SELECT f.feature_pos, f.name, s.province AS matched_province, trunc(s.sale)::BIGINT AS sale,
         s.shop_count::BIGINT AS shop_count, s.average_sale
  FROM feat f LEFT JOIN summ s ON s.province = f.name)"""

ENRICH_FEATURES_SQL = _with(mtd_ctes(), RESOLUTION_CTES, CY_RESOLVED, SUMMARY, ENRICH) + "\nSELECT * FROM enriched"

_MB, _MP = band_sql("e.sale::DOUBLE")
_MAP_SELECT = f"""
SELECT e.feature_pos, e.name, e.sale, e.shop_count, e.average_sale, {_MB} AS band, {_MP} AS band_pos,
       p.geometry
FROM enriched e JOIN province_features p ON e.feature_pos = p.feature_pos, brk"""

PROVINCE_MAP_SQL = _with(mtd_ctes(), RESOLUTION_CTES, CY_RESOLVED, SUMMARY, ENRICH) + _MAP_SELECT
PROVINCE_MAP_EXACT_MATCH_SQL = (
    _with(mtd_ctes(), RESOLUTION_CTES, CY_RESOLVED, SUMMARY, ENRICH_EXACT) + _MAP_SELECT
)

GEO = f"""
geo AS (SELECT shop_code, {coord('latitude')} AS latitude, {coord('longitude')} AS longitude
        FROM shop_geocodes)"""

_VB, _VP = band_sql("value::DOUBLE")
SHOP_MARKERS_SQL = _with(mtd_ctes(), RESOLUTION_CTES, CY_RESOLVED, SUMMARY, scoped_cte(), GEO) + f"""
SELECT shop_code, date, src_file, src_row, latitude, longitude, value, {_VB} AS band, {_VP} AS band_pos,
       shop_descr || ': €' || format('{{:,.2f}}', value) AS label
FROM (SELECT s.*, g.latitude, g.longitude, coalesce(s.sales_value, 0)::DECIMAL(18,2) AS value
      FROM scoped s JOIN geo g ON s.shop_code = g.shop_code
      WHERE g.latitude IS NOT NULL AND g.longitude IS NOT NULL), brk"""

ATTACH_COORDINATES_SQL = _with(mtd_ctes(), GEO) + """
SELECT m.shop_code, m.date, m.src_file, m.src_row, g.latitude, g.longitude
FROM mtd m LEFT JOIN geo g ON m.shop_code = g.shop_code WHERE m.year = 'CY'"""

MISSING_GEOCODES_SQL = _with(mtd_ctes(), GEO) + """
SELECT m.shop_code, m.shop_descr, m.shop_address, m.province, m.date, m.src_file, m.src_row
FROM mtd m LEFT JOIN geo g ON m.shop_code = g.shop_code
WHERE m.year = 'CY' AND (g.latitude IS NULL OR g.longitude IS NULL)"""

ATTACH_REGION_SQL = """
SELECT s.shop_code, s.date, s.src_file, s.src_row, r.region
FROM (SELECT DISTINCT * FROM shop_days) s LEFT JOIN shop_regions r ON s.shop_code = r.code"""
