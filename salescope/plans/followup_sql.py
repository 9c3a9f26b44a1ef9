"""DuckDB statements of what the follow-up jobs return for the default parameters."""

from __future__ import annotations

from salescope.operators.yoy import FUNNEL_METRICS
from salescope.plans import defaults
from salescope.plans.checks_sql import CURRENT_ORDER_LINES_SQL
from salescope.plans.drilldown_sql import _pairs_cte
from salescope.plans.geography_sql import RESOLUTION_CTES
from salescope.plans.sql_fragments import mtd_ctes

_LINES = f"cur AS (SELECT * FROM ({CURRENT_ORDER_LINES_SQL}) WHERE shop_code IS NOT NULL)"


def _metric(name: str) -> str:
    return f"""
  SELECT month, shop_code, '{name}' AS metric, coalesce(o.{name}, 0)::DECIMAL(28,2) AS orders_total,
         coalesce(s.{name}, 0)::DECIMAL(28,2) AS shop_days_total,
         (coalesce(o.{name}, 0) - coalesce(s.{name}, 0))::DECIMAL(28,2) AS difference
  FROM o FULL JOIN s USING (month, shop_code)"""


RECONCILE_ORDERS_WITH_SHOP_DAYS_SQL = f"""
WITH {_LINES},
ev AS (
  SELECT shop_code, effective_date AS d, quantity AS trials, 0 AS units, 0 AS value FROM cur WHERE order_type = 'Trial'
  UNION ALL SELECT shop_code, sold_date, 0, quantity, price FROM cur WHERE status = 'Sold'
  UNION ALL SELECT shop_code, return_date, 0, -quantity, -price FROM cur WHERE status = 'Returned'),
o AS (SELECT date_trunc('month', d)::DATE AS month, shop_code, sum(trials) AS trials, sum(units) AS units,
             sum(value) AS value FROM ev WHERE d IS NOT NULL GROUP BY ALL),
s AS (SELECT date_trunc('month', date)::DATE AS month, shop_code, sum(trials_activated) AS trials,
             sum(sales_units) AS units, sum(sales_value) AS value
      FROM (SELECT DISTINCT * FROM shop_days) GROUP BY ALL)
{_metric("trials")} UNION ALL {_metric("units")} UNION ALL {_metric("value")}"""

TRIAL_OUTCOMES_SQL = f"""
WITH {_LINES},
t AS (SELECT *, date_trunc('month', effective_date)::DATE AS cohort, coalesce(quantity, 0) AS q,
             coalesce(date_trunc('month', sold_date) = date_trunc('month', effective_date), false) AS same
      FROM cur WHERE order_type = 'Trial'),
n AS (
  SELECT cohort, shop_code, sum(q)::BIGINT AS trials,
         coalesce(sum(q) FILTER (WHERE status = 'Sold' AND same), 0)::BIGINT AS sold_same_month,
         coalesce(sum(q) FILTER (WHERE status = 'Sold' AND NOT same), 0)::BIGINT AS sold_later,
         coalesce(sum(q) FILTER (WHERE status = 'Returned'), 0)::BIGINT AS returned,
         coalesce(sum(q) FILTER (WHERE status = 'Cancelled'), 0)::BIGINT AS cancelled,
         coalesce(sum(q) FILTER (WHERE status NOT IN ('Sold', 'Returned', 'Cancelled')), 0)::BIGINT AS pending,
         median(sold_date - effective_date) FILTER (WHERE status = 'Sold')::DOUBLE AS median_days
  FROM t GROUP BY ALL)
SELECT cohort, shop_code, trials, sold_same_month, sold_later, returned, cancelled, pending,
       CASE WHEN trials = 0 THEN 0.0 ELSE (sold_same_month + sold_later) / trials * 100 END AS conversion_pct, median_days
FROM n"""

PACING_RATES_FROM_HISTORY_SQL = """
WITH u AS (
  SELECT * FROM shop_days
  QUALIFY row_number() OVER (PARTITION BY shop_code, date ORDER BY loaded_at DESC, src_file DESC, src_row DESC) = 1),
d AS (
  SELECT date_trunc('month', date)::DATE AS month, working_day AS dia,
         sum(coalesce(trials_activated, 0) + coalesce(direct_orders, 0)) AS p, sum(coalesce(sales_units, 0)) AS n
  FROM u WHERE working_day IS NOT NULL GROUP BY ALL)
SELECT month, dia,
       (sum(p) OVER w)::DOUBLE / nullif(sum(p) OVER m, 0)::DOUBLE AS gen,
       (sum(n) OVER w)::DOUBLE / nullif(sum(n) OVER m, 0)::DOUBLE AS entr,
       p::DOUBLE / nullif(sum(p) OVER m, 0)::DOUBLE AS generado,
       n::DOUBLE / nullif(sum(n) OVER m, 0)::DOUBLE AS entregado
FROM d WINDOW m AS (PARTITION BY month), w AS (PARTITION BY month ORDER BY dia)"""

PROVINCE_WEEKLY_TREND_SQL = f"""
WITH RECURSIVE {mtd_ctes(defaults.MONTH_END)}, {_pairs_cte()}, {RESOLUTION_CTES.strip()},
kept AS (
  SELECT shop_code, iso_week, province FROM mtd WHERE year = 'CY'
  QUALIFY row_number() OVER (PARTITION BY shop_code, iso_week ORDER BY date, src_file, src_row) = 1),
named AS (
  SELECT r.resolved AS province, p.* FROM pairs p JOIN kept k USING (shop_code, iso_week)
  JOIN res r ON r.province = k.province WHERE r.resolved IS NOT NULL),
weeks AS (
  SELECT province, unnest(range(min(iso_week), max(iso_week) + 1))::INTEGER AS iso_week FROM named GROUP BY province)
""" + "\nUNION ALL ".join(
    f"""SELECT w.province, '{m}' AS metric, w.iso_week, coalesce(sum({m}_cy), 0)::BIGINT AS cy,
       coalesce(sum({m}_py), 0)::BIGINT AS py
FROM weeks w LEFT JOIN named n ON n.province = w.province AND n.iso_week = w.iso_week GROUP BY ALL"""
    for m in FUNNEL_METRICS
)
