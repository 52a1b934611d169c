"""The two rounding rules of the reports.

Dashboard figures round half to even on the binary double (598.5 -> 598,
1.015 -> 1.01). SQL-style reports compute ratios exactly and round half away
from zero; for counts that is done in integer arithmetic, so no floating
error can move a value across a rounding boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, digits: int = 0) -> Column:
    """``rint(x * 10^d) / 10^d`` as a double."""
    if digits == 0:
        return F.rint(c)
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def ratio_half_up(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to a whole number, exactly.

    Both inputs are integers (longs); null when ``den`` is 0 or null.
    """
    n = num.cast("long")
    d = den.cast("long")
    mag = F.floor((F.abs(n) * 2 + F.abs(d)) / (F.abs(d) * 2)).cast("long")
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(d != 0, mag * sign)


def percent_half_up(part: Column, whole: Column, digits: int = 2) -> Column:
    """``100 * part / whole`` computed exactly and rounded half away from zero."""
    scale = 10 ** digits
    return (ratio_half_up(part.cast("long") * F.lit(100 * scale), whole) / F.lit(float(scale)))
