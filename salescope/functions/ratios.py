"""The two zero-base percentage rules of the reports.

They differ on purpose: scorecards show 0 % against a zero base, while the
year-on-year shop-week changes show +100 % or -100 % by the sign of the
current value.  Neither takes the absolute value of the base, so a negative
base flips the sign (50 against -100 gives -150).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _dbl(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def delta(actual: Column | str, base: Column | str) -> Column:
    return _dbl(actual) - _dbl(base)


def variance_pct(actual: Column | str, base: Column | str) -> Column:
    """(actual - base) / base * 100, or 0 when the base is 0."""
    a, b = _dbl(actual), _dbl(base)
    return F.when(b == 0, F.lit(0.0)).otherwise((a - b) / b * 100.0)


def change_pct(cy: Column | str, py: Column | str) -> Column:
    """(cy - py) / py * 100; a zero prior gives 100, -100 or 0 by the sign of cy."""
    c, p = _dbl(cy), _dbl(py)
    zero_rule = (
        F.when(c > 0, F.lit(100.0)).when(c < 0, F.lit(-100.0)).otherwise(F.lit(0.0))
    )
    return F.when(p == 0, zero_rule).otherwise((c - p) / p * 100.0)
