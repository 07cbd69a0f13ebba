"""Exact money arithmetic on decimals.

Sums are taken in decimal and widened to ``decimal(18,2)``; the narrower
``decimal(10,2)`` of a single price would overflow on regional totals.
Quotients that must be rounded to a fixed number of places are computed from
integer multiples so that rounding, halves away from zero, happens exactly once
(a decimal quotient would be rounded first to the division's own scale).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOTAL = T.DecimalType(18, 2)
_INT = T.DecimalType(38, 0)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(c) -> Column:
    """Sum of the non-null amounts as decimal(18,2); NULL when there are none."""
    return F.sum(_col(c)).cast(TOTAL)


def line_total(quantity, price) -> Column:
    """quantity * price as decimal(18,2); NULL when either is NULL."""
    return (_col(quantity) * _col(price)).cast(TOTAL)


def div_round_half_away(n, d) -> Column:
    """Integer n / integer d rounded to an integer, halves away from zero.

    NULL when d is 0 or either side is NULL.
    """
    n = _col(n).cast(_INT)
    d = _col(d).cast(_INT)
    num = (F.abs(n) * 2 + F.abs(d)).cast(_INT)
    den = (F.abs(d) * 2).cast(_INT)
    magnitude = F.when(d != 0, F.call_function("div", num, den))
    return (F.signum(n) * F.signum(d)).cast("long") * magnitude


def cents(c) -> Column:
    """A decimal amount with two places as an integer number of hundredths."""
    return (_col(c) * 100).cast(_INT)


def percent_change(current, previous, places: int = 2) -> Column:
    """(current - previous) / previous * 100, rounded half away from zero.

    Computed exactly from the amounts in hundredths; NULL when previous is
    NULL or 0, or current is NULL. Result type decimal(18, places).
    """
    scale = 10 ** places
    n = (cents(current) - cents(previous)) * F.lit(100 * scale)
    k = div_round_half_away(n, cents(previous))
    return (k.cast(_INT) / F.lit(scale)).cast(T.DecimalType(18, places))


def exact_mean_double(total_hundredths, count) -> Column:
    """Mean of amounts, as a double, given their sum in hundredths and their
    count; NULL when count is 0. It lets a mean be assembled from partial sums
    and counts."""
    n = _col(count)
    return F.when(n > 0, _col(total_hundredths).cast("double") / (n * 100).cast("double"))
