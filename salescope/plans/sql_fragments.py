"""DuckDB SQL fragments used to state what the jobs return.

The DuckDB statements in ``*_sql.py`` beside each plan module are built
from these pieces; each fragment is written for the default report
parameters of :mod:`salescope.plans.defaults`.  Tables are referenced by
their extract names (shop_days, order_lines, ...).
"""

from __future__ import annotations

from salescope.functions.parsing import DATE_TEXT_PATTERN, NUMBER_PATTERN
from salescope.operators.periods import month_end, month_start, prior_year
from salescope.plans import defaults


def lit_date(d) -> str:
    return f"DATE '{d.isoformat()}'"


def num(expr: str, fill: str | None = None, precision: int = 18, scale: int = 2) -> str:
    """Lenient numeric text -> DECIMAL, rounded half-even, like parse_decimal."""
    t = f"trim({expr})"
    body = (
        f"TRY_CAST(round_even(TRY_CAST(CASE WHEN regexp_full_match({t}, '{NUMBER_PATTERN}') "
        f"THEN {t} END AS DECIMAL(38,18)), {scale}) AS DECIMAL({precision},{scale}))"
    )
    if fill is not None:
        return f"coalesce({body}, {fill}::DECIMAL({precision},{scale}))"
    return body


def coord(expr: str) -> str:
    """Lenient coordinate text -> DOUBLE, like parse_coordinate."""
    t = f"trim({expr})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{NUMBER_PATTERN}') "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def date_text(expr: str) -> str:
    """Lenient date text -> DATE, like parse_date_text."""
    t = f"trim({expr})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{DATE_TEXT_PATTERN}') "
        f"THEN try_strptime(substr({t}, 1, 10), '%Y-%m-%d')::DATE END)"
    )


def mtd_ctes(as_of=defaults.AS_OF, align: str = "own") -> str:
    """CTEs cut(cy, py) and mtd (distinct month-to-date rows with a year tag)."""
    py_as_of = prior_year(as_of)
    cy_m = f"{lit_date(month_start(as_of))} AND {lit_date(month_end(as_of))}"
    py_m = f"{lit_date(month_start(py_as_of))} AND {lit_date(month_end(py_as_of))}"
    py_cut = "cut.cy" if align == "working_day" else "cut.py"
    return f"""
cut AS (
  SELECT max(working_day) FILTER (WHERE date BETWEEN {lit_date(month_start(as_of))} AND {lit_date(as_of)})::INTEGER AS cy,
         max(working_day) FILTER (WHERE date BETWEEN {lit_date(month_start(py_as_of))} AND {lit_date(py_as_of)})::INTEGER AS py
  FROM shop_days),
mtd AS (
  SELECT DISTINCT CASE WHEN s.date BETWEEN {cy_m} THEN 'CY' ELSE 'PY' END AS year, s.*
  FROM shop_days s, cut
  WHERE (s.date BETWEEN {cy_m} AND s.working_day <= cut.cy)
     OR (s.date BETWEEN {py_m} AND s.working_day <= {py_cut}))"""


CLEAN_REGIONS = """
regions AS (
  SELECT code, upper(region) AS region FROM shop_regions
  WHERE region IS NOT NULL AND region <> 'N/A N/A')"""


def rate_cte(month, dia_expr: str = "cut.cy") -> str:
    """CTE rate(gen, entr, generado, entregado): first row by src_row."""
    return f"""
rate AS (
  SELECT gen, entr, generado, entregado FROM (
    SELECT p.*, row_number() OVER (ORDER BY src_row) AS rn
    FROM pacing_rates p, cut WHERE p.month = {lit_date(month)} AND p.dia = {dia_expr})
  WHERE rn = 1)"""


def targets_cte(month, period: str = "mtd") -> str:
    """CTE tg(region, tgt_pieces, tgt_units, tgt_value): exact monthly sums."""
    keep = "region IS NOT NULL"
    if period == "daily":
        keep += " AND region <> 'N/A N/A'"
    pieces = (
        f"sum({num('tr_pieces', '0')}) + sum({num('do_pieces', '0')})"
        if period == "mtd"
        else f"sum({num('tr_pieces', '0')})"
    )
    return f"""
tg AS (
  SELECT upper(region) AS region, {pieces} AS tgt_pieces,
         sum({num('sales_u', '0')}) AS tgt_units, sum({num('sales_eur', '0')}) AS tgt_value
  FROM sales_targets WHERE month = {lit_date(month)} AND {keep}
  GROUP BY upper(region))"""


def card_select(aligned: str = "al", gen: str = "gen", deliv: str = "entr",
                extra: str = "", where: str = "") -> str:
    """Scorecard rows (regions and Total) from an aligned CTE and the rate CTE.

    ``extra`` prefixes select items (such as a period tag); ``where`` filters.
    """
    def paced(tgt: str, rate: str) -> str:
        return f"coalesce({tgt}::DOUBLE * (SELECT {rate} FROM rate), 0.0)"

    parts = []
    for m, rate in (("pieces", gen), ("units", deliv), ("value", deliv)):
        parts.append(
            f"SELECT '{m}' AS metric, region, false AS is_total, act_{m}::DOUBLE AS actual, "
            f"{paced('tgt_' + m, rate)} AS forecast, py_{m}::DOUBLE AS prior FROM {aligned}"
        )
        parts.append(
            f"SELECT '{m}', 'Total', true, coalesce(sum(act_{m}), 0)::DOUBLE, "
            f"{paced('coalesce(sum(tgt_' + m + '), 0)', rate)}, "
            f"coalesce(sum(py_{m}), 0)::DOUBLE FROM {aligned}"
        )
    union = "\n  UNION ALL ".join(parts)
    return f"""
card AS (
  {union})
SELECT {extra}metric, region, is_total, actual, forecast, prior,
       CASE WHEN forecast = 0 THEN 0.0 ELSE (actual - forecast) / forecast * 100 END AS pct_vs_fc,
       CASE WHEN prior = 0 THEN 0.0 ELSE (actual - prior) / prior * 100 END AS pct_vs_py
FROM card{where}"""
