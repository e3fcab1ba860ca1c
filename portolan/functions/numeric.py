"""Exact numeric helpers: amount parsing and half-up rounding of quotients.

Rates and money figures are rounded half up on the exact quotient (1 of 16 is
6.3 %, not 6.2 %). Doing that with doubles is wrong near the half-way points,
so quotients are rounded with integer arithmetic on decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-point scale for money: amounts carry at most four decimals.
MONEY = "decimal(38,4)"
_MONEY_UNITS = 10_000

_DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_amount(text: Column) -> Column:
    """Amount text to double: commas removed, read as a decimal number.

    Empty text, NaN, infinities and any other text give null.
    """
    bare = F.regexp_replace(text, ",", "")
    number = bare.try_cast("double")
    return F.when(bare.rlike(_DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)


def money(c: Column) -> Column:
    """A money column as an exact fixed-point decimal, for exact sums; amounts too large for it give null."""
    return c.try_cast(MONEY)


def total_money(c: Column) -> Column:
    """The sum of a money column as a double: exact, unless it holds amounts that only a double can."""
    exact = F.sum(money(c)).cast("double")
    return F.when(F.count(c) > F.count(money(c)), F.sum(c)).otherwise(exact)


def _integral(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def round_half_up_quotient(numerator: Column, denominator: Column, digits: int) -> Column:
    """round_half_up(numerator / denominator, digits) as a double, computed exactly.

    ``numerator`` may be integral, decimal or double (read with four decimals);
    ``denominator`` must be integral. A null or non-positive denominator gives null.
    floor((2 N 10^d + D) / 2D) / 10^d with N, D scaled to integers.
    """
    n = _integral(numerator.cast(MONEY) * F.lit(_MONEY_UNITS))
    d = _integral(denominator) * F.lit(_MONEY_UNITS)
    a = n * F.lit(2 * 10**digits) + d
    b = d * F.lit(2)
    q = ((a - F.pmod(a, b)) / b).cast("long")
    return F.when(_integral(denominator) > 0, q / F.lit(float(10**digits)))


def pct_half_up(part: Column, whole: Column, digits: int = 1) -> Column:
    """100 * part / whole rounded half up, for counts."""
    return round_half_up_quotient(part.cast("long") * F.lit(100), whole, digits)
