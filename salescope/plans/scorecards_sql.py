"""DuckDB statements of what the scorecard jobs return for the default parameters."""

from __future__ import annotations

from salescope.operators.periods import month_start
from salescope.plans import defaults
from salescope.plans.sql_fragments import (
    CLEAN_REGIONS,
    card_select,
    date_text,
    lit_date,
    mtd_ctes,
    num,
    rate_cte,
    targets_cte,
)

_MONTH = month_start(defaults.AS_OF)


def _totals_cte() -> str:
    return """
totals AS (
  SELECT m.year, r.region,
         coalesce(sum(m.trials_activated), 0)::BIGINT AS trials_activated,
         coalesce(sum(m.direct_orders), 0)::BIGINT AS direct_orders,
         coalesce(sum(m.sales_units), 0)::BIGINT AS sales_units,
         coalesce(sum(m.sales_value), 0)::DECIMAL(28,2) AS sales_value,
         coalesce(sum(m.appointments_completed), 0)::BIGINT AS appointments_completed
  FROM mtd m JOIN regions r ON m.shop_code = r.code
  GROUP BY m.year, r.region)"""


def _aligned_cte(prior_join: str = "JOIN") -> str:
    return f"""
act AS (SELECT region, trials_activated + direct_orders AS pieces, sales_units AS units,
               sales_value AS value FROM totals WHERE year = 'CY'),
pri AS (SELECT region, trials_activated + direct_orders AS pieces, sales_units AS units,
               sales_value AS value FROM totals WHERE year = 'PY'),
al AS (
  SELECT a.region, a.pieces AS act_pieces, a.units AS act_units, a.value AS act_value,
         t.tgt_pieces, t.tgt_units, t.tgt_value,
         coalesce(p.pieces, 0)::BIGINT AS py_pieces, coalesce(p.units, 0)::BIGINT AS py_units,
         coalesce(p.value, 0)::DECIMAL(28,2) AS py_value
  FROM act a LEFT JOIN tg t ON a.region = t.region {prior_join} pri p ON a.region = p.region)"""


def mtd_card_sql(align: str = "own", prior_join: str = "JOIN", as_of=defaults.AS_OF) -> str:
    month = month_start(as_of)
    return (
        "WITH "
        + ",".join(
            [
                mtd_ctes(as_of, align),
                CLEAN_REGIONS,
                _totals_cte(),
                rate_cte(month),
                targets_cte(month, "mtd"),
                _aligned_cte(prior_join),
                card_select(),
            ]
        )
    )


MTD_SCORECARD_SQL = mtd_card_sql()
MTD_SCORECARD_ALIGNED_CUTOFF_SQL = mtd_card_sql(align="working_day")
MTD_SCORECARD_LEFT_PRIOR_SQL = mtd_card_sql(prior_join="LEFT JOIN")

REGION_TOTALS_SQL = (
    "WITH " + ",".join([mtd_ctes(), CLEAN_REGIONS, _totals_cte()]) + "\nSELECT * FROM totals"
)

WORKING_DAY_CUTOFF_SQL = (
    "WITH " + mtd_ctes()
    + f"\nSELECT {lit_date(defaults.AS_OF)} AS as_of, "
    f"{lit_date(defaults.AS_OF.replace(year=defaults.AS_OF.year - 1))} AS py_as_of, "
    "cy AS cy_cutoff, py AS py_cutoff FROM cut"
)

MONTH_TO_DATE_SQL = (
    "WITH " + mtd_ctes()
    + """
SELECT year, shop_code, shop_descr, province, iso_week, date, agenda_appointments,
       opportunity_tests, trials_activated, trials_closed, trial_sales,
       appointments_completed, appointments_cancelled, direct_orders, sales_units,
       sales_value, working_day, src_file, src_row
FROM mtd"""
)

DERIVE_KPIS_SQL = (
    "WITH " + mtd_ctes()
    + """
SELECT year, src_file, src_row, shop_code,
       (coalesce(trials_activated, 0) + coalesce(direct_orders, 0))::BIGINT AS pieces,
       coalesce(sales_units, 0)::BIGINT AS units,
       coalesce(sales_value, 0)::DECIMAL(18,2) AS value
FROM mtd"""
)

PACED_FORECAST_SQL = (
    "WITH " + ",".join([mtd_ctes(), rate_cte(_MONTH), targets_cte(_MONTH, "mtd")])
    + """
SELECT region, tgt_pieces::DOUBLE * (SELECT gen FROM rate) AS fc_pieces,
       tgt_units::DOUBLE * (SELECT entr FROM rate) AS fc_units,
       tgt_value::DOUBLE * (SELECT entr FROM rate) AS fc_value
FROM tg"""
)

CUTOFF_RATES_SQL = f"""
SELECT month, dia, gen AS mtd_gen, entr AS mtd_deliv, generado AS day_gen, entregado AS day_deliv
FROM (SELECT *, row_number() OVER (ORDER BY src_row) AS rn FROM pacing_rates
      WHERE month = {lit_date(defaults.REPORT_MONTH)} AND dia = 12)
WHERE rn = 1"""

ALIGN_SCENARIOS_SQL = (
    "WITH "
    + ",".join([mtd_ctes(), CLEAN_REGIONS, _totals_cte(), rate_cte(_MONTH),
                targets_cte(_MONTH, "mtd"), _aligned_cte()])
    + """
SELECT region, act_pieces, act_units, act_value,
       coalesce(tgt_pieces::DOUBLE * (SELECT gen FROM rate), 0.0) AS fc_pieces,
       coalesce(tgt_units::DOUBLE * (SELECT entr FROM rate), 0.0) AS fc_units,
       coalesce(tgt_value::DOUBLE * (SELECT entr FROM rate), 0.0) AS fc_value,
       py_pieces, py_units, py_value
FROM al"""
)

SCORECARD_TOTALS_SQL = (
    "SELECT metric, actual, forecast, prior, pct_vs_fc, pct_vs_py FROM ("
    + MTD_SCORECARD_SQL + ") WHERE is_total"
)

SCORECARD_BLOCKS_SQL = (
    "SELECT CASE metric WHEN 'pieces' THEN 1 WHEN 'units' THEN 2 ELSE 3 END AS block, metric, "
    "(row_number() OVER (PARTITION BY metric ORDER BY is_total, region))::INTEGER AS row_no, "
    "region, actual, pct_vs_fc, pct_vs_py FROM (" + MTD_SCORECARD_SQL + ")"
)

VARIANCE_PCT_SQL = (
    "SELECT metric, region, actual - forecast AS delta_vs_fc, pct_vs_fc, "
    "actual - prior AS delta_vs_py, pct_vs_py FROM (" + MTD_SCORECARD_SQL + ")"
)

CLEAN_REGION_LABELS_SQL = "WITH " + CLEAN_REGIONS + "\nSELECT code, region FROM regions"


def _current_lines_cte() -> str:
    return f"""
cur AS (
  SELECT line_id, shop_code, status, order_type, quantity,
         {date_text('sold_date')} AS sold_date, {date_text('return_date')} AS return_date,
         {date_text('effective_date')} AS effective_date, {num('price')} AS price
  FROM (SELECT *, row_number() OVER (PARTITION BY line_id
                   ORDER BY modified_at DESC, extract_file DESC, extract_row DESC) AS rn
        FROM order_lines)
  WHERE rn = 1)"""


def _day_cols(day, suffix: str) -> str:
    d = lit_date(day)
    return f"""
    CASE WHEN order_type = 'Trial' AND effective_date = {d} THEN quantity ELSE 0 END AS pieces_{suffix},
    CASE WHEN status = 'Sold' AND sold_date = {d} THEN quantity
         WHEN status = 'Returned' AND return_date = {d} THEN -quantity ELSE 0 END AS units_{suffix},
    CASE WHEN status = 'Sold' AND sold_date = {d} THEN price
         WHEN status = 'Returned' AND return_date = {d} THEN -price ELSE 0 END AS value_{suffix}"""


def daily_card_sql(day=defaults.DAY, prior_day=defaults.PRIOR_DAY) -> str:
    month = month_start(day)
    lines = f"""
lines AS (SELECT line_id, shop_code, {_day_cols(day, 'cy')}, {_day_cols(prior_day, 'py')} FROM cur),
sums AS (
  SELECT r.region,
         coalesce(sum(pieces_cy), 0)::BIGINT AS pcy, coalesce(sum(units_cy), 0)::BIGINT AS ucy,
         coalesce(sum(value_cy), 0)::DECIMAL(28,2) AS vcy,
         coalesce(sum(pieces_py), 0)::BIGINT AS ppy, coalesce(sum(units_py), 0)::BIGINT AS upy,
         coalesce(sum(value_py), 0)::DECIMAL(28,2) AS vpy
  FROM lines l JOIN regions r ON l.shop_code = r.code GROUP BY r.region),
al AS (
  SELECT s.region, pcy AS act_pieces, ucy AS act_units, vcy AS act_value,
         t.tgt_pieces, t.tgt_units, t.tgt_value,
         ppy AS py_pieces, upy AS py_units, vpy AS py_value
  FROM sums s LEFT JOIN tg t ON s.region = t.region)"""
    return "WITH " + ",".join(
        [
            mtd_ctes(day),
            CLEAN_REGIONS,
            _current_lines_cte(),
            rate_cte(month),
            targets_cte(month, "daily"),
            lines,
            card_select(gen="generado", deliv="entregado"),
        ]
    )


DAILY_SCORECARD_SQL = daily_card_sql()


def _format_sql() -> str:
    return f"""
SELECT metric, region,
       CASE WHEN metric = 'value' THEN '€' ELSE '' END || format('{{:,.0f}}', actual) AS actual_text,
       CASE WHEN pct_vs_fc = 0 THEN '+0.0%' ELSE format('{{:+.1f}}', pct_vs_fc) || '%' END AS fc_text,
       CASE WHEN pct_vs_py = 0 THEN '+0.0%' ELSE format('{{:+.1f}}', pct_vs_py) || '%' END AS py_text,
       CASE WHEN pct_vs_fc > 0 THEN 'positive' WHEN pct_vs_fc < 0 THEN 'negative' ELSE 'neutral' END AS fc_flag,
       CASE WHEN pct_vs_py > 0 THEN 'positive' WHEN pct_vs_py < 0 THEN 'negative' ELSE 'neutral' END AS py_flag
FROM ({MTD_SCORECARD_SQL})"""


FORMAT_SCORECARD_SQL = _format_sql()

_CUR_ALL = _current_lines_cte()
SIGNED_SALES_SQL = "WITH " + _CUR_ALL + f"""
SELECT line_id, shop_code,
  CASE WHEN status = 'Sold' AND sold_date = {lit_date(defaults.DAY)} THEN quantity
       WHEN status = 'Returned' AND return_date = {lit_date(defaults.DAY)} THEN -quantity ELSE 0 END AS units,
  (CASE WHEN status = 'Sold' AND sold_date = {lit_date(defaults.DAY)} THEN price
       WHEN status = 'Returned' AND return_date = {lit_date(defaults.DAY)} THEN -price ELSE 0 END)::DECIMAL(18,2) AS value
FROM cur"""

TRIAL_ACTIVATIONS_SQL = "WITH " + _CUR_ALL + f"""
SELECT line_id, shop_code,
  CASE WHEN order_type = 'Trial' AND effective_date = {lit_date(defaults.DAY)} THEN quantity ELSE 0 END AS trials
FROM cur"""

SHOP_SCORECARD_SQL = "WITH " + ",".join([
    mtd_ctes(),
    rate_cte(_MONTH),
    f"""
per_shop AS (
  SELECT year, shop_code,
         sum(coalesce(trials_activated, 0) + coalesce(direct_orders, 0)) AS pieces,
         sum(coalesce(sales_units, 0)) AS units, sum(coalesce(sales_value, 0))::DECIMAL(28,2) AS value
  FROM mtd GROUP BY year, shop_code),
tgs AS (
  SELECT code AS shop_code, sum({num('tr_pieces', '0')}) + sum({num('do_pieces', '0')}) AS tgt_pieces,
         sum({num('sales_u', '0')}) AS tgt_units, sum({num('sales_eur', '0')}) AS tgt_value
  FROM sales_targets WHERE month = {lit_date(_MONTH)} AND code IS NOT NULL GROUP BY code),
labels AS (
  SELECT code AS shop_code, min(upper(region)) AS region FROM shop_regions
  WHERE region IS NOT NULL AND region <> 'N/A N/A' GROUP BY code),
j AS (
  SELECT c.shop_code, l.region, c.pieces, c.units, c.value, t.tgt_pieces, t.tgt_units, t.tgt_value,
         p.pieces AS py_pieces, p.units AS py_units, p.value AS py_value
  FROM (SELECT * FROM per_shop WHERE year = 'CY') c
  LEFT JOIN tgs t ON c.shop_code = t.shop_code
  LEFT JOIN (SELECT * FROM per_shop WHERE year = 'PY') p ON c.shop_code = p.shop_code
  LEFT JOIN labels l ON c.shop_code = l.shop_code),
card AS (""" + "\n  UNION ALL ".join(
        f"SELECT '{m}' AS metric, shop_code, region, {m}::DOUBLE AS actual, "
        f"coalesce(tgt_{m}::DOUBLE * (SELECT {r} FROM rate), 0.0) AS forecast, "
        f"coalesce(py_{m}, 0)::DOUBLE AS prior FROM j"
        for m, r in (("pieces", "gen"), ("units", "entr"), ("value", "entr"))
    ) + ")",
]) + """
SELECT metric, shop_code, region, actual, forecast, prior,
       CASE WHEN forecast = 0 THEN 0.0 ELSE (actual - forecast) / forecast * 100 END AS pct_vs_fc,
       CASE WHEN prior = 0 THEN 0.0 ELSE (actual - prior) / prior * 100 END AS pct_vs_py
FROM card"""
