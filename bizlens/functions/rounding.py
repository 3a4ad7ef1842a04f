"""Exact rounding rules.

Two rules appear in the reports:

* Totals cast to an integer round halves to even (2.5 -> 2, 3.5 -> 4). That is
  ``bround`` applied once to an exact sum, returned as ``long``.
* Means shown with two decimals round halves away from zero. Dividing first and
  rounding afterwards would round twice, so the mean is computed from the
  exact sum and count with one integer division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money(col, scale: int = 2, precision: int = 12) -> Column:
    """A float or double amount taken as its value rounded to ``scale`` decimals."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double").cast(f"decimal({precision},{scale})")


def half_even_long(value: Column) -> Column:
    """Round an exact or floating value to the nearest integer, halves to even."""
    return F.bround(value, 0).cast("long")


def integer_divide(a: Column, b: Column) -> Column:
    """floor(a / b) for non-negative integral decimals, computed exactly."""
    exact_multiple = a - F.pmod(a, b)
    return (exact_multiple / b).cast("decimal(38,0)")


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded to an integer, halves away from zero.

    Both arguments must be integral. NULL when the denominator is 0 or NULL.
    """
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    magnitude = integer_divide(F.abs(num) * 2 + den, den * 2)
    return F.when(den > 0, F.when(num < 0, -magnitude).otherwise(magnitude))


def mean_half_up(total: Column, count: Column, digits: int) -> Column:
    """Mean with ``digits`` decimals, halves away from zero, as an exact decimal.

    ``total`` is an exact sum (integer or decimal with at most ``digits``
    decimals) and ``count`` the number of values in it. NULL when the count is 0.
    """
    units = rounded_ratio(total * F.lit(10 ** digits), count)
    return (units / F.lit(10 ** digits)).cast(f"decimal(38,{digits})")


def mean_half_even(total: Column, count: Column) -> Column:
    """Mean of two-decimal amounts as an integer, halves to even, from their exact sum; NULL when the count is 0."""
    cents, hundreds = (total * 100).cast("decimal(38,0)"), F.when(count > 0, count * 100).cast("decimal(38,0)")
    rest = F.pmod(cents, hundreds)
    whole = ((cents - rest) / hundreds).cast("long")
    up = (rest * 2 > hundreds) | ((rest * 2 == hundreds) & (F.pmod(whole, F.lit(2)) == 1))
    return whole + up.cast("long")
