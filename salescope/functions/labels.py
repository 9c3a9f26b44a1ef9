"""Text forms of figures for the report tables.

``format_number`` rounds the exact binary value half-even, the same as
Python's ``format``; ``format_string('%.2f')`` would round the shortest decimal
form half-up instead, so it is not used for rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markers shown before a positive and a negative year-on-year change.
UP_MARK = "🟢"
DOWN_MARK = "🔴"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grouped(c: Column | str, decimals: int) -> Column:
    """Comma thousands separators, ``decimals`` places, exact ties to even."""
    return F.format_number(_col(c), decimals)


def plain_fixed(c: Column | str, decimals: int) -> Column:
    """Fixed decimals without separators, exact ties to even."""
    return F.regexp_replace(F.format_number(_col(c), decimals), ",", "")


def trend_label(change: Column | str) -> Column:
    """'N/A', 'No Change', '🟢 +12.50%' or '🔴 -12.50%'."""
    x = _col(change)
    return (
        F.when(x.isNull(), F.lit("N/A"))
        .when(x == 0, F.lit("No Change"))
        .when(x > 0, F.concat(F.lit(f"{UP_MARK} +"), plain_fixed(x, 2), F.lit("%")))
        .otherwise(F.concat(F.lit(f"{DOWN_MARK} "), plain_fixed(x, 2), F.lit("%")))
    )


def signed_pct_text(pct: Column | str) -> Column:
    """'+12.5%', '-3.0%'; zero reads '+0.0%'."""
    x = _col(pct)
    body = plain_fixed(x, 1)
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(
            F.when((x == 0) | ~body.startswith("-"), F.lit("+")).otherwise(F.lit("")),
            F.when(x == 0, F.lit("0.0")).otherwise(body),
            F.lit("%"),
        )
    )


def sign_flag(x: Column | str) -> Column:
    x = _col(x)
    return F.when(x > 0, "positive").when(x < 0, "negative").when(x == 0, "neutral")


def money_label(name: Column | str, value: Column | str) -> Column:
    """'Shop name: €1,234.50'; a negative value reads '€-1,234.50'."""
    return F.concat(_col(name), F.lit(": €"), grouped(value, 2))


def funnel_label(conversion_pct: Column | str, value: Column | str) -> Column:
    """'50.0% (1,200)'."""
    return F.concat(
        plain_fixed(conversion_pct, 1), F.lit("% ("), grouped(value, 0), F.lit(")")
    )
