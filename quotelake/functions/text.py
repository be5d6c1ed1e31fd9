"""Text of names and numbers for the dashboard, and numbers read from text.

Numbers are rounded from their exact binary value, as correctly rounded
decimal formatting does: 2.675 shows as 2.67, because the stored double lies
just below 2.675.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def capitalize(c) -> Column:
    """First character upper case, all others lower case ('usd-coin' -> 'Usd-coin')."""
    s = _col(c)
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))


def number(c) -> Column:
    """Text as a double, NULL when it is no number; Java's '1d' and '1f' are none."""
    text = _col(c)
    return F.when(~text.rlike(r"[0-9.][dDfF]\s*$"), text.try_cast("double"))


def fixed(x: Column, digits: int, grouped: bool = True) -> Column:
    """``x`` with ``digits`` decimals, rounded from its exact binary value, ties to even.

    The whole part and the fraction are written apart, since both are exact as
    doubles; a fraction that rounds up to 1 is carried.  From 9e18 on there is
    no fraction left to round.
    """
    size = F.abs(x)
    whole = F.floor(size)
    fraction = size - whole
    if digits:
        text = F.format_number(fraction, digits)
        whole, rest = whole + text.startswith("1").cast("long"), F.substring(text, 2, digits + 1)
    else:
        up = (fraction > 0.5) | ((fraction == 0.5) & (whole % 2 == 1))
        whole, rest = whole + up.cast("long"), F.lit("")
    shown = F.concat(F.format_number(whole, 0) if grouped else whole.cast("string"), rest)
    sign = F.when(x.cast("string").startswith("-"), "-").otherwise("")
    return (F.when(F.isnan(x), "nan").when(size == float("inf"), F.concat(sign, F.lit("inf")))
            .when(size >= 9e18, F.concat(sign, F.format_number(size, digits)))
            .otherwise(F.concat(sign, shown)))


def money_label(c) -> Column:
    """'$' and the value with thousands separators and two decimals: '$43,210.50'."""
    x = _col(c)
    return F.when(x.isNotNull(), F.concat(F.lit("$"), fixed(x, 2)))


def whole_money_label(c) -> Column:
    """'$' and the value rounded to a whole number with separators: '$1,234'."""
    x = _col(c)
    return F.when(x.isNotNull(), F.concat(F.lit("$"), fixed(x, 0)))


def billions_label(c) -> Column:
    """A value already in billions, one decimal with separators and 'B': '1,234.6B'."""
    x = _col(c)
    return F.when(x.isNotNull(), F.concat(fixed(x, 1), F.lit("B")))


def pct_change_label(c) -> Column:
    """'-1.23% (24h)'; a missing value shows as 'nan% (24h)' like the dashboard."""
    x = _col(c)
    return F.concat(F.when(x.isNull(), F.lit("nan")).otherwise(fixed(x, 2, grouped=False)), F.lit("% (24h)"))
