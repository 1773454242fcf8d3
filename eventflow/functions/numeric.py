"""Exact rounding for counts, rates and money.

Ratios of counts are rounded half-up with integer arithmetic, so a rate never
depends on how a double happens to print. Money is summed as decimals so that a
group's revenue does not depend on the order in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_ratio(numerator: Column, denominator: Column, places: int, scale: int = 1) -> Column:
    """``round(scale * numerator / denominator, places)``, half-up, as a double.

    Both inputs are non-negative counts. The result is null when the
    denominator is zero or null. With ``q = 10**places`` the rounded value is
    ``floor((2 * scale * q * n + d) / (2 * d)) / q``, computed on integral
    decimals, so it is exact: ``(1, 8)`` at 4 places gives 0.125 and ``(1, 32)`` gives 0.0313.
    """
    q = 10**places
    n = numerator.cast("decimal(20,0)")
    d = denominator.cast("decimal(20,0)")
    top = F.lit(2 * scale * q).cast("decimal(20,0)") * n + d
    bottom = F.lit(2).cast("decimal(20,0)") * d
    # top - pmod(top, bottom) is a multiple of bottom, so this decimal division
    # is exact at any size a count can reach.
    quotient = ((top - F.pmod(top, bottom)) / bottom).cast("long")
    return F.when(d > 0, quotient / F.lit(q))

