"""DuckDB statements of the history jobs: one card statement per period, unioned.

A period is reported only when its working-day cut-off exists and its pacing
rate row exists.
"""

from __future__ import annotations

import datetime as dt

from salescope.operators.periods import month_end, prior_year
from salescope.plans import defaults
from salescope.plans.scorecards_sql import daily_card_sql, mtd_card_sql
from salescope.plans.sql_fragments import lit_date

_VALID = " WHERE EXISTS (SELECT 1 FROM rate) AND (SELECT cy FROM cut) IS NOT NULL"


def _tagged(sql: str, tag: str) -> str:
    # Each card statement ends with "FROM card"; tag and filter its rows.
    head, _, _ = sql.rpartition("SELECT metric, region, is_total")
    body = sql[len(head):]
    body = body.replace("SELECT metric, region", f"SELECT {tag}, metric, region", 1)
    return "(" + head + body + _VALID + ")"


def daily_all_days_sql(month=defaults.REPORT_MONTH) -> str:
    first = month
    days = [first + dt.timedelta(days=i) for i in range((month_end(first) - first).days + 1)]
    parts = [_tagged(daily_card_sql(d, prior_year(d)), f"{lit_date(d)} AS day") for d in days]
    return "\nUNION ALL\n".join(parts)


def mtd_by_month_sql(year: int = defaults.REPORT_YEAR) -> str:
    parts = []
    for m in range(1, 13):
        first = dt.date(year, m, 1)
        parts.append(_tagged(mtd_card_sql(as_of=month_end(first)), f"{lit_date(first)} AS month"))
    return "\nUNION ALL\n".join(parts)


DAILY_SCORECARD_ALL_DAYS_SQL = daily_all_days_sql()
MTD_SCORECARD_BY_MONTH_SQL = mtd_by_month_sql()
