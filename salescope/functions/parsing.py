"""Lenient parsing of the text fields that extracts carry.

All parsing is done with native expressions (regex test, ``try_`` casts), so it
stays inside whole-stage codegen and never raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Numeric text: optional sign, digits with at most one decimal point (at least
# one digit), optional exponent.  Decimal commas and thousands separators are
# not numbers.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# A calendar date yyyy-MM-dd, alone or followed by one space and hh:mm:ss.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"

# Wide enough to hold any DECIMAL(18,2) before the final rounding step.
_WIDE = T.DecimalType(38, 18)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """NULL, empty or only spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def parse_decimal(c: Column | str, fill: float | int | None = None,
                  precision: int = 18, scale: int = 2) -> Column:
    """Lenient text -> DECIMAL(precision, scale), rounded half-even.

    Text that is not a plain number (see ``NUMBER_PATTERN``) or that overflows
    the type becomes ``fill`` (NULL by default).
    """
    t = F.trim(_col(c))
    wide = F.when(t.rlike(NUMBER_PATTERN), t.try_cast(_WIDE))
    out = F.bround(wide, scale).try_cast(T.DecimalType(precision, scale))
    if fill is not None:
        out = F.coalesce(out, F.lit(fill).cast(T.DecimalType(precision, scale)))
    return out


def parse_double(c: Column | str, fill: float | int | None = None) -> Column:
    """Lenient text -> DOUBLE with the same number rule, rounded to 2 decimals."""
    return parse_decimal(c, fill).cast(T.DoubleType())


def parse_coordinate(c: Column | str) -> Column:
    """Lenient text -> DOUBLE degrees; full precision, NULL when not a number."""
    t = F.trim(_col(c))
    v = F.when(t.rlike(NUMBER_PATTERN), t.try_cast(T.DoubleType()))
    # try_cast to double accepts NaN and Infinity spellings; the pattern has
    # already rejected them, but keep non-finite values out defensively.
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def parse_date_text(c: Column | str) -> Column:
    """Lenient date text -> DATE; anything but a real yyyy-MM-dd day is NULL.

    A trailing ``hh:mm:ss`` time is allowed and dropped.  No placeholder date
    is ever substituted for missing values.
    """
    t = F.trim(_col(c))
    return F.when(
        t.rlike(DATE_TEXT_PATTERN),
        F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"),
    )


def date_parse_failed(c: Column | str, parsed: Column) -> Column:
    """True when the text is present (not blank) yet did not parse."""
    return ~is_blank(c) & parsed.isNull()
