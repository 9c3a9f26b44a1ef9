"""DuckDB statements of what the jobs on shops return for the default parameters."""

from __future__ import annotations

from salescope.plans import defaults
from salescope.plans.checks_sql import CURRENT_ORDER_LINES_SQL
from salescope.plans.sql_fragments import CLEAN_REGIONS, coord, lit_date

_LATEST = """
latest AS (
  SELECT * FROM shop_days
  QUALIFY row_number() OVER (PARTITION BY shop_code, date ORDER BY loaded_at DESC, src_file DESC, src_row DESC) = 1)"""

MONTH_REVISIONS_SQL = """
WITH r AS (SELECT DISTINCT *, date_trunc('month', date)::DATE AS month, loaded_at::DATE AS load_day FROM shop_days),
d AS (SELECT DISTINCT month, load_day FROM r),
state AS (
  SELECT d.month, d.load_day, r.load_day AS own_day, r.shop_code, r.date, trials_activated, sales_units, sales_value,
         min(r.load_day) OVER (PARTITION BY d.month, d.load_day, shop_code, date) AS first_day
  FROM d JOIN r ON r.month = d.month AND r.load_day <= d.load_day
  QUALIFY row_number() OVER (PARTITION BY d.month, d.load_day, shop_code, date
                             ORDER BY loaded_at DESC, src_file DESC, src_row DESC) = 1)
SELECT month, load_day, count(*) FILTER (WHERE first_day = load_day) AS new_days,
       count(*) FILTER (WHERE own_day = load_day AND first_day < load_day) AS restated_days,
       coalesce(sum(trials_activated), 0)::BIGINT AS trials, coalesce(sum(sales_units), 0)::BIGINT AS units,
       coalesce(sum(sales_value), 0)::DECIMAL(28,2) AS value
FROM state GROUP BY month, load_day"""

SALES_CHANGE_DRIVERS_SQL = f"""
WITH {_LATEST.strip()}, {CLEAN_REGIONS.strip()},
m AS (SELECT shop_code, year(date) AS y, month(date) AS m, sum(coalesce(sales_value, 0))::DOUBLE AS v,
             sum(coalesce(sales_units, 0))::DOUBLE AS u FROM latest GROUP BY ALL),
p AS (
  SELECT make_date({defaults.REPORT_YEAR}, coalesce(a.m, b.m), 1) AS month, coalesce(a.shop_code, b.shop_code) AS code,
         a.v AS v1, a.u AS u1, b.v AS v0, b.u AS u0
  FROM (SELECT * FROM m WHERE y = {defaults.REPORT_YEAR}) a
  FULL JOIN (SELECT * FROM m WHERE y = {defaults.REPORT_YEAR - 1}) b
    ON a.shop_code IS NOT DISTINCT FROM b.shop_code AND a.m = b.m),
c AS (
  SELECT month, code, coalesce(v0, 0) AS prior, CASE WHEN v0 IS NULL THEN v1 ELSE 0 END AS opened,
         CASE WHEN v1 IS NULL THEN -v0 ELSE 0 END AS closed,
         CASE WHEN v0 IS NULL OR v1 IS NULL THEN 0 WHEN u0 > 0 THEN (u1 - u0) * v0 / u0 ELSE v1 - v0 END AS volume,
         coalesce(v1, 0) AS actual
  FROM p WHERE month IN (SELECT month FROM p GROUP BY month HAVING count(v0) > 0 AND count(v1) > 0)),
r AS (SELECT month, region, prior, opened, closed, volume,
             CASE WHEN opened <> 0 OR closed <> 0 THEN 0 ELSE actual - prior - volume END AS price, actual
      FROM c JOIN regions USING (code))
SELECT month, region, false AS is_total, sum(prior) AS prior, sum(opened) AS opened, sum(closed) AS closed,
       sum(volume) AS volume, sum(price) AS price, sum(actual) AS actual FROM r GROUP BY month, region
UNION ALL
SELECT month, 'Total', true, sum(prior), sum(opened), sum(closed), sum(volume), sum(price), sum(actual)
FROM r GROUP BY month"""

TRIAL_BACKLOG_SQL = f"""
WITH ended AS (
  SELECT line_id, min(modified_at)::DATE AS ended FROM order_lines
  WHERE status IN ('Sold', 'Returned', 'Cancelled') GROUP BY line_id),
t AS (
  SELECT shop_code, effective_date AS opens, coalesce(quantity, 0) AS pieces,
         CASE WHEN ended IS NULL THEN DATE '9999-12-31' ELSE greatest(ended, effective_date) END AS settles
  FROM ({CURRENT_ORDER_LINES_SQL}) LEFT JOIN ended USING (line_id)
  WHERE order_type = 'Trial' AND shop_code IS NOT NULL AND effective_date <= {lit_date(defaults.CALENDAR_END)}),
days AS (
  SELECT unnest(generate_series({lit_date(defaults.CALENDAR_START)}, {lit_date(defaults.CALENDAR_END)}, INTERVAL 1 DAY))::DATE AS day)
SELECT day, s.shop_code, coalesce(sum(pieces) FILTER (WHERE opens = day), 0)::BIGINT AS opened,
       coalesce(sum(pieces) FILTER (WHERE settles = day), 0)::BIGINT AS settled,
       coalesce(sum(pieces) FILTER (WHERE settles > day), 0)::BIGINT AS open, min(opens) FILTER (WHERE settles > day) AS oldest
FROM days CROSS JOIN (SELECT DISTINCT shop_code FROM t) s LEFT JOIN t ON t.shop_code = s.shop_code AND t.opens <= day
GROUP BY day, s.shop_code"""

_TEXTS = ("shop_descr", "area_code", "area_manager", "shop_address", "province")

SHOP_DIRECTORY_SQL = f"""
WITH {_LATEST.strip()}, {CLEAN_REGIONS.strip()},
codes AS (
  SELECT shop_code FROM shop_days UNION SELECT code FROM shop_regions UNION SELECT shop_code FROM shop_geocodes
  UNION SELECT code FROM sales_targets),
d AS (SELECT shop_code, {", ".join(f"arg_max({c}, date) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _TEXTS)},
             min(date) AS first_day, max(date) AS last_day FROM latest GROUP BY shop_code),
m AS (SELECT code AS shop_code, min(region) AS mapped FROM regions GROUP BY code HAVING count(DISTINCT region) = 1),
u AS (SELECT code, month, upper(region) AS region FROM sales_targets WHERE region IS NOT NULL AND region <> 'N/A N/A'
      QUALIFY month = max(month) OVER (PARTITION BY code)),
p AS (SELECT code AS shop_code, min(region) AS planned FROM u GROUP BY code HAVING count(DISTINCT region) = 1),
g AS (SELECT shop_code, {coord("latitude")} AS latitude, {coord("longitude")} AS longitude FROM shop_geocodes
      WHERE {coord("latitude")} BETWEEN -90 AND 90 AND {coord("longitude")} BETWEEN -180 AND 180
      QUALIFY row_number() OVER (PARTITION BY shop_code ORDER BY {coord("latitude")}, {coord("longitude")}) = 1)
SELECT shop_code, {", ".join(_TEXTS)}, first_day, last_day, coalesce(mapped, planned) AS region,
       CASE WHEN mapped IS NOT NULL THEN 'map' WHEN planned IS NOT NULL THEN 'targets' END AS region_source, latitude, longitude
FROM codes LEFT JOIN d USING (shop_code) LEFT JOIN m USING (shop_code) LEFT JOIN p USING (shop_code) LEFT JOIN g USING (shop_code)
WHERE shop_code IS NOT NULL"""
