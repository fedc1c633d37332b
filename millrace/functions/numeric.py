"""Exact rounding of decimals and of integer ratios.

Means are rounded from the exact ratio ``sum / count`` in integer arithmetic on
decimal(38,0): the quotient and remainder decide the tie, so no intermediate
rounding of a decimal division can move a value across a rounding boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, scale: int, precision: int = 38) -> Column:
    """Round a decimal with halves to the even neighbour, typed decimal(precision, scale)."""
    return F.bround(col, scale).cast(f"decimal({precision},{scale})")


def _ratio(num: Column, den: Column, digits: int, precision: int, tie_even: bool) -> Column:
    unit = F.lit(10 ** digits).cast("decimal(38,0)")
    a = F.abs(num.cast("decimal(38,0)")) * unit
    d = den.cast("decimal(38,0)")
    r = a % d
    q = ((a - r) / d).cast("decimal(38,0)")
    if tie_even:
        up = F.when(r * 2 > d, F.lit(1)).when(r * 2 == d, q % 2).otherwise(F.lit(0))
    else:
        up = F.when(r * 2 >= d, F.lit(1)).otherwise(F.lit(0))
    magnitude = (q + up).cast("decimal(38,0)")
    signed = F.when(num < 0, -magnitude).otherwise(magnitude)
    return (signed / unit).cast(f"decimal({precision},{digits})")


def ratio_half_even(num: Column, den: Column, digits: int, precision: int = 38) -> Column:
    """``num / den`` rounded to ``digits`` places, halves to even.

    ``num`` and ``den`` must hold whole numbers and ``den`` must be positive; scale
    decimal inputs to whole units (cents, tenths) first.  NULL when ``den`` is NULL.
    """
    return _ratio(num, den, digits, precision, tie_even=True)


def ratio_half_up(num: Column, den: Column, digits: int, precision: int = 38) -> Column:
    """``num / den`` rounded to ``digits`` places, halves away from zero."""
    return _ratio(num, den, digits, precision, tie_even=False)
