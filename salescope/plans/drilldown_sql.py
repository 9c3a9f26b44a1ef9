"""DuckDB statements of what the drill-down jobs return for the default parameters."""

from __future__ import annotations

from salescope.operators.yoy import CHANGE_MEASURES, FUNNEL_METRICS, PAIR_MEASURES
from salescope.plans import defaults
from salescope.plans.geography_sql import CY_RESOLVED, RESOLUTION_CTES, scoped_cte
from salescope.plans.sql_fragments import lit_date, mtd_ctes
from salescope.plans import scorecards_sql

_P = defaults.PROVINCE
_METRIC = defaults.TREND_METRIC


def _with(*parts: str) -> str:
    return "WITH RECURSIVE " + ",".join(parts)


def _firsts(year: str, name: str) -> str:
    cols = ", ".join(PAIR_MEASURES)
    return f"""
{name} AS (
  SELECT shop_code, iso_week, date, src_file, src_row, {cols} FROM (
    SELECT *, row_number() OVER (PARTITION BY shop_code, iso_week ORDER BY date, src_file, src_row) AS rn
    FROM mtd WHERE year = '{year}')
  WHERE rn = 1)"""


def _sums(year: str, name: str) -> str:
    cols = ", ".join(f"coalesce(sum({m}), 0) AS {m}" for m in PAIR_MEASURES)
    return f"""
{name} AS (
  SELECT shop_code, iso_week, {cols} FROM mtd
  WHERE year = '{year}' AND iso_week IS NOT NULL GROUP BY shop_code, iso_week)"""


def _pairs_cte(reduce: str = "first") -> str:
    if reduce == "first":
        sides = _firsts("CY", "fcy") + "," + _firsts("PY", "fpy")
    else:
        sides = _sums("CY", "fcy") + "," + _sums("PY", "fpy")
    cols = []
    for m in PAIR_MEASURES:
        t = "DECIMAL(18,2)" if m == "sales_value" else "BIGINT"
        cols.append(f"coalesce(c.{m}, 0)::{t} AS {m}_cy")
        cols.append(f"coalesce(p.{m}, 0)::{t} AS {m}_py")
    return sides + f""",
pairs AS (
  SELECT c.shop_code, c.iso_week, {", ".join(cols)}
  FROM fcy c JOIN fpy p ON c.shop_code = p.shop_code AND c.iso_week = p.iso_week)"""


def _chg(cy: str, py: str) -> str:
    c, p = f"{cy}::DOUBLE", f"{py}::DOUBLE"
    return (
        f"(CASE WHEN {p} = 0 THEN (CASE WHEN {c} > 0 THEN 100.0 WHEN {c} < 0 THEN -100.0 ELSE 0.0 END) "
        f"ELSE ({c} - {p}) / {p} * 100 END)"
    )


CHANGES = """
changes AS (
  SELECT shop_code, iso_week, """ + ", ".join(
    f"{_chg(m + '_cy', m + '_py')} AS {m}_change" for m in CHANGE_MEASURES
) + " FROM pairs)"

CY_CHANGES = """
cych AS (
  SELECT r.*, """ + ", ".join(f"c.{m}_change" for m in CHANGE_MEASURES) + """
  FROM cyr r LEFT JOIN changes c ON r.shop_code = c.shop_code AND r.iso_week = c.iso_week)"""


def _trend(x: str) -> str:
    return (
        f"(CASE WHEN {x} IS NULL THEN 'N/A' WHEN {x} = 0 THEN 'No Change' "
        f"WHEN {x} > 0 THEN '🟢 +' || format('{{:.2f}}', {x}) || '%' "
        f"ELSE '🔴 ' || format('{{:.2f}}', {x}) || '%' END)"
    )


MONTH_TO_DATE_SQL = scorecards_sql.MONTH_TO_DATE_SQL
WORKING_DAY_CUTOFF_SQL = scorecards_sql.WORKING_DAY_CUTOFF_SQL

PRIOR_YEAR_DATE_SQL = """
SELECT date, (date - INTERVAL 1 YEAR)::DATE AS prior_date FROM (SELECT DISTINCT date FROM shop_days)"""

FIRST_PER_KEY_SQL = _with(mtd_ctes()) + """
SELECT year, shop_code, iso_week, date, src_file, src_row, sales_value, sales_units, trials_activated
FROM (SELECT *, row_number() OVER (PARTITION BY year, shop_code, iso_week ORDER BY date, src_file, src_row) AS rn
      FROM mtd) WHERE rn = 1"""

FLAG_DUPLICATES_SQL = _with(mtd_ctes()) + """
SELECT src_file, src_row, shop_code, iso_week, date,
       row_number() OVER (PARTITION BY shop_code, iso_week ORDER BY date, src_file, src_row) > 1 AS is_duplicate
FROM mtd WHERE year = 'CY'"""

PAIR_SHOP_WEEKS_SQL = _with(mtd_ctes(), _pairs_cte()) + "\nSELECT * FROM pairs"

CHANGE_PCT_SQL = _with(mtd_ctes(), _pairs_cte(), CHANGES) + "\nSELECT * FROM changes"

ATTACH_CHANGES_SQL = _with(mtd_ctes(), _pairs_cte(), CHANGES) + """
SELECT m.src_file, m.src_row, m.shop_code, m.iso_week, """ + ", ".join(
    f"c.{m}_change" for m in CHANGE_MEASURES
) + """
FROM mtd m LEFT JOIN changes c ON m.shop_code = c.shop_code AND m.iso_week = c.iso_week
WHERE m.year = 'CY'"""

TREND_LABEL_SQL = _with(mtd_ctes(), _pairs_cte(), CHANGES) + f"""
SELECT m.src_file, m.src_row, c.sales_value_change AS change, {_trend('c.sales_value_change')} AS label
FROM mtd m LEFT JOIN changes c ON m.shop_code = c.shop_code AND m.iso_week = c.iso_week
WHERE m.year = 'CY'"""

WEEKLY = f"""
weekly AS (
  SELECT iso_week, coalesce(sum({_METRIC}_cy), 0)::BIGINT AS cy, coalesce(sum({_METRIC}_py), 0)::BIGINT AS py
  FROM pairs GROUP BY iso_week)"""

FILLED = """
filled AS (
  SELECT w.iso_week::INTEGER AS iso_week, coalesce(k.cy, 0)::BIGINT AS cy, coalesce(k.py, 0)::BIGINT AS py
  FROM (SELECT unnest(range(min(iso_week), max(iso_week) + 1)) AS iso_week FROM weekly) w
  LEFT JOIN weekly k ON w.iso_week = k.iso_week)"""

WEEKLY_SUMS_SQL = _with(mtd_ctes(), _pairs_cte(), WEEKLY) + "\nSELECT * FROM weekly"
FILL_WEEK_GAPS_SQL = _with(mtd_ctes(), _pairs_cte(), WEEKLY, FILLED) + "\nSELECT * FROM filled"
WEEKLY_TREND_SQL = FILL_WEEK_GAPS_SQL
WEEKLY_TREND_SUMMED_SQL = _with(mtd_ctes(), _pairs_cte("sum"), WEEKLY, FILLED) + "\nSELECT * FROM filled"

_ALL = ",\n".join(
    f"""w_{m} AS (
  SELECT w.iso_week::INTEGER AS iso_week, '{m}' AS metric,
         coalesce(sum(p.{m}_cy), 0)::BIGINT AS cy, coalesce(sum(p.{m}_py), 0)::BIGINT AS py
  FROM (SELECT unnest(range(min(iso_week), max(iso_week) + 1)) AS iso_week FROM pairs) w
  LEFT JOIN pairs p ON w.iso_week = p.iso_week GROUP BY w.iso_week)"""
    for m in FUNNEL_METRICS
)
WEEKLY_TREND_ALL_METRICS_SQL = _with(mtd_ctes(), _pairs_cte(), "\n" + _ALL) + "\n" + "\nUNION ALL ".join(
    f"SELECT metric, iso_week, cy, py FROM w_{m}" for m in FUNNEL_METRICS
)

RECONCILE_JOIN_SQL = _with(mtd_ctes(), _pairs_cte()) + """
SELECT b.v AS before, a.v AS after, (b.v - a.v)::DECIMAL(28,2) AS difference
FROM (SELECT coalesce(sum(sales_value), 0)::DECIMAL(28,2) AS v FROM fcy) b,
     (SELECT coalesce(sum(sales_value_cy), 0)::DECIMAL(28,2) AS v FROM pairs) a"""

_KPI = """
coalesce(sum(sales_value), 0)::DECIMAL(28,2) AS total_sales,
coalesce(sum(sales_units), 0)::BIGINT AS total_units,
count(DISTINCT shop_code) AS total_shops,
coalesce(sum(appointments_completed), 0)::BIGINT AS total_completed"""

_MEANS = """
avg(sales_value_change) AS mean_sales_change,
avg(sales_units_change) AS mean_units_change,
avg(appointments_completed_change) AS mean_completed_change"""

_GEO_BASE = (mtd_ctes(), RESOLUTION_CTES, CY_RESOLVED)

KPI_TOTALS_SQL = _with(*_GEO_BASE, scoped_cte()) + f"\nSELECT {_KPI} FROM scoped"

_CH_BASE = (mtd_ctes(), RESOLUTION_CTES, CY_RESOLVED, _pairs_cte(), CHANGES, CY_CHANGES)


def _scoped_changes(province: str | None) -> str:
    if province is None:
        return "\nsch AS (SELECT * FROM cych)"
    return (
        f"\nsch AS (SELECT * FROM cych WHERE NOT EXISTS (SELECT 1 FROM cych WHERE resolved = '{province}') "
        f"OR resolved = '{province}')"
    )


MEAN_CHANGE_SQL = _with(*_CH_BASE, _scoped_changes(_P)) + f"\nSELECT {_MEANS} FROM sch"


def _panel_select(src: str, province_expr: str, group: str = "") -> str:
    return f"""
SELECT {province_expr} AS province, total_sales, total_units, total_shops, total_completed,
       mean_sales_change, mean_units_change, mean_completed_change,
       {_trend('mean_sales_change')} AS sales_label, {_trend('mean_units_change')} AS units_label,
       {_trend('mean_completed_change')} AS completed_label
FROM (SELECT {group}{_KPI}, {_MEANS} FROM {src})"""


KPI_PANEL_SQL = _with(*_CH_BASE, _scoped_changes(None)) + _panel_select("sch", "NULL::VARCHAR")

KPI_PANEL_BY_PROVINCE_SQL = (
    _with(*_CH_BASE)
    + _panel_select("cych WHERE resolved IS NOT NULL GROUP BY resolved", "resolved", "resolved, ")
    + "\nUNION ALL"
    + _panel_select("cych", "NULL::VARCHAR")
)

KPI_PANEL_RATIO_OF_SUMS_SQL = _with(*_GEO_BASE, scoped_cte(), _pairs_cte(), f"""
sp AS (
  SELECT coalesce(sum(sales_value_cy), 0) AS vc, coalesce(sum(sales_value_py), 0) AS vp,
         coalesce(sum(sales_units_cy), 0) AS uc, coalesce(sum(sales_units_py), 0) AS up,
         coalesce(sum(appointments_completed_cy), 0) AS cc, coalesce(sum(appointments_completed_py), 0) AS cp
  FROM pairs p WHERE EXISTS (SELECT 1 FROM scoped s WHERE s.shop_code = p.shop_code AND s.iso_week = p.iso_week)),
ch AS (SELECT {_chg('vc', 'vp')} AS sales_change, {_chg('uc', 'up')} AS units_change,
              {_chg('cc', 'cp')} AS completed_change FROM sp)""") + f"""
SELECT '{_P}' AS province, sales_change, units_change, completed_change,
       {_trend('sales_change')} AS sales_label, {_trend('units_change')} AS units_label,
       {_trend('completed_change')} AS completed_label
FROM ch"""

_STAGES = [
    (1, "agenda_appointments", "Agenda Appointments (Heads)"),
    (2, "opportunity_tests", "Opportunity Tests (Heads)"),
    (3, "trials_activated", "Trial Activated (Units)"),
    (4, "trials_closed", "Trials closed (Units)"),
    (5, "trial_sales", "Sales from Trials (Units)"),
]


def _stages(src: str, group: str = "") -> str:
    sel = "\n  UNION ALL ".join(
        f"SELECT {group}{n}::INTEGER AS stage_no, '{name}' AS stage, coalesce(sum({m}), 0)::BIGINT AS value "
        f"FROM {src}" + (f" GROUP BY {group.rstrip(', ')}" if group else "")
        for n, m, name in _STAGES
    )
    return f"\nstages AS (\n  {sel})"


def _conv(part: str = "") -> str:
    p = f"PARTITION BY {part} " if part else ""
    prev = f"lag(value) OVER ({p}ORDER BY stage_no)"
    return f"""
conv AS (
  SELECT *, CASE WHEN stage_no = 1 THEN 100.0 WHEN {prev} = 0 THEN 0.0
                 ELSE value::DOUBLE / {prev}::DOUBLE * 100 END AS conversion_pct
  FROM stages)"""


_LABEL = "format('{:.1f}', conversion_pct) || '% (' || format('{:,.0f}', value::DOUBLE) || ')'"
_WEIGHT = "CASE WHEN value > -1 THEN ln(1 + value::DOUBLE) END"

FUNNEL_TOTALS_SQL = _with(*_GEO_BASE, scoped_cte(), _stages("scoped")) + "\nSELECT * FROM stages"
FUNNEL_CONVERSION_SQL = (
    _with(*_GEO_BASE, scoped_cte(), _stages("scoped"), _conv())
    + "\nSELECT stage_no, value, conversion_pct FROM conv"
)
FUNNEL_LABELS_SQL = (
    _with(*_GEO_BASE, scoped_cte(), _stages("scoped"), _conv())
    + f"\nSELECT stage_no, {_WEIGHT} AS weight, {_LABEL} AS label FROM conv"
)
SALES_FUNNEL_SQL = (
    _with(*_GEO_BASE, scoped_cte(None), _stages("scoped"), _conv())
    + f"\nSELECT stage_no, stage, value, conversion_pct, {_WEIGHT} AS weight, {_LABEL} AS label FROM conv"
)

_BYP = _stages("cyr WHERE resolved IS NOT NULL", "resolved, ").replace("stages AS", "pstages AS")
SALES_FUNNEL_BY_PROVINCE_SQL = _with(
    *_GEO_BASE,
    _BYP,
    _stages("cyr").replace("SELECT ", "SELECT NULL::VARCHAR AS resolved, "),
    """
allst AS (SELECT * FROM pstages UNION ALL SELECT * FROM stages),
conv AS (
  SELECT *, CASE WHEN stage_no = 1 THEN 100.0
                 WHEN lag(value) OVER (PARTITION BY resolved ORDER BY stage_no) = 0 THEN 0.0
                 ELSE value::DOUBLE / (lag(value) OVER (PARTITION BY resolved ORDER BY stage_no))::DOUBLE * 100
            END AS conversion_pct
  FROM allst)""",
) + f"""
SELECT resolved AS province, stage_no, stage, value, conversion_pct, {_WEIGHT} AS weight, {_LABEL} AS label
FROM conv"""


def _worst(src: str, by: str = "") -> str:
    part = f"PARTITION BY {by.rstrip(', ')} " if by else ""
    return f"""
per_name AS (
  SELECT {by}shop_code, shop_descr, round_even(coalesce(sum(sales_value), 0), 2)::DECIMAL(28,2) AS total
  FROM {src} GROUP BY {by}shop_code, shop_descr),
per_code AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {by}shop_code ORDER BY total, shop_descr) AS k
                 FROM per_name) WHERE k = 1),
ranked AS (
  SELECT *, (row_number() OVER ({part}ORDER BY total, shop_code, shop_descr))::INTEGER AS rank
  FROM per_code)"""


WORST_SHOPS_BY_TOTAL_SQL = _with(
    *_GEO_BASE, _worst(f"cyr WHERE resolved = '{_P}'")
) + "\nSELECT rank, shop_code, shop_descr, total FROM ranked WHERE rank <= 8"

WORST_SHOPS_BY_PROVINCE_SQL = _with(
    *_GEO_BASE, _worst("cyr WHERE resolved IS NOT NULL", "resolved, ")
) + "\nSELECT resolved AS province, rank, shop_code, shop_descr, total FROM ranked WHERE rank <= 8"

WORST_SHOPS_BY_ROW_SQL = _with(mtd_ctes(), """
low AS (
  SELECT shop_code, shop_descr, v AS sales_value FROM (
    SELECT *, coalesce(sales_value, 0)::DECIMAL(18,2) AS v,
           row_number() OVER (PARTITION BY shop_code
                              ORDER BY coalesce(sales_value, 0), date, src_file, src_row) AS k
    FROM mtd WHERE year = 'CY') WHERE k = 1)""") + """
SELECT (row_number() OVER (ORDER BY sales_value, shop_code))::INTEGER AS rank, shop_code, shop_descr, sales_value
FROM low ORDER BY sales_value, shop_code LIMIT 8"""

WORKING_DAY_CALENDAR_SQL = f"""
WITH hol AS (SELECT DISTINCT date FROM public_holidays WHERE scope = 'nacional'),
days AS (SELECT d::DATE AS date FROM generate_series({lit_date(defaults.CALENDAR_START)},
                                                    {lit_date(defaults.CALENDAR_END)}, INTERVAL 1 DAY) t(d))
SELECT d.date, weekofyear(d.date)::INTEGER AS iso_week, isodow(d.date)::INTEGER AS iso_dow,
       h.date IS NOT NULL AS is_holiday,
       (sum(CASE WHEN isodow(d.date) <= 5 AND h.date IS NULL THEN 1 ELSE 0 END)
          OVER (PARTITION BY date_trunc('month', d.date) ORDER BY d.date))::INTEGER AS working_day
FROM days d LEFT JOIN hol h ON d.date = h.date"""
