"""Ratios rounded the way Python's ``round`` rounds a float.

Python rounds the exact binary value of a double to the nearest decimal and
breaks exact ties to even.  Spark's ``round`` works on the shortest decimal
form instead (``round(1/16, 3)`` gives 0.063 where Python gives 0.062) and
``bround`` breaks ties that are not exact in binary (3/80 gives 0.038 where
Python gives 0.037).  This module decides the rounding direction with exact
integer and floating-point steps, so results agree with Python for any counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _exact_div(num: Column, den: Column) -> Column:
    """Floor of ``num / den`` for non-negative longs, computed exactly."""
    return ((num - F.pmod(num, den)) / den).cast("long")


def rounded_ratio(k: Column, n: Column, digits: int = 3) -> Column:
    """``round(k / n, digits)`` as Python computes it, for counts ``0 <= k``, ``0 < n``.

    Null when ``n`` is null or zero.  With ``x`` the double ``k / n`` and ``q`` the
    integer part of ``x * 10**digits``, ``x`` is compared with the midpoint
    ``(2q + 1) / (2 * 10**digits)`` by splitting ``x`` into a single-precision head
    and an exact tail, so that both products are exact and only the sign of the
    final sum, which rounding preserves, is used.
    """
    scale = 10**digits
    k = k.cast("long")
    n = n.cast("long")
    x = k.cast("double") / n.cast("double")
    q = _exact_div(k * F.lit(scale), n)
    head = x.cast("float").cast("double")
    excess = (head * F.lit(2.0 * scale) - (F.lit(2) * q + F.lit(1)).cast("double")) + (x - head) * F.lit(
        2.0 * scale
    )
    up = F.when(excess > 0, 1).when((excess == 0) & (F.pmod(q, F.lit(2)) == 1), 1).otherwise(0)
    return F.when(n > 0, (q + up).cast("double") / F.lit(float(scale)))
