"""Default report parameters of the packaged jobs.

Every job takes its parameters as keyword arguments; these are the values used
when a job is run without them (a mid-month report date in the current year,
the same calendar day a year earlier, and the first province of the map).
"""

from __future__ import annotations

import datetime as dt

AS_OF = dt.date(2024, 9, 18)
DAY = dt.date(2024, 9, 18)
PRIOR_DAY = dt.date(2023, 9, 18)
PROVINCE = "Valdoria"
REPORT_YEAR = 2024
REPORT_MONTH = dt.date(2024, 9, 1)
CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2024, 12, 31)
TREND_METRIC = "trials_activated"
HISTORY_START = dt.date(2024, 1, 1)
HISTORY_END = dt.date(2024, 12, 31)
REFRESH_DAY = dt.date(2024, 9, 30)
REFRESH_PRIOR_DAY = dt.date(2023, 9, 29)
MONTH_END = dt.date(2024, 9, 30)
FORECAST_START = dt.date(2024, 1, 1)
FORECAST_END = dt.date(2024, 12, 1)
