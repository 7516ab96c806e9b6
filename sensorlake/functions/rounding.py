"""Two-decimal rounding rules for published window metrics.

Spark's ``round`` and ``bround`` work on the printed decimal value of a
double. Published sensor metrics are rounded on the double itself, in one of
two ways, so neither built-in gives the right answer near ties:

* ``half_up_2``: ``floor(x * 100 + 0.5) / 100`` (the lookup profile).
* ``half_even_2``: nearest hundredth of the exact binary value, exact ties to
  the even hundredth, as Python's ``round(x, 2)`` (the snapshot profile).

Both stay plain column arithmetic, so they compile into whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp splitting constant for doubles: 2**27 + 1.
_SPLITTER = 134217729.0


def half_up_2(x: Column) -> Column:
    """Round to two decimals, ties toward +infinity after scaling by 100.

    From 2**53 / 100 on, a double has no hundredths left and stays as it is.
    """
    rounded = F.floor(x * F.lit(100.0) + F.lit(0.5)).cast("double") / F.lit(100.0)
    return F.when(F.abs(x) < F.lit(2.0**53 / 100), rounded).otherwise(x)


def half_even_2(x: Column) -> Column:
    """Round to the nearest hundredth of the exact binary value of ``x``.

    ``p = x * 100`` is rounded; ``e`` recovers the rounding error of that
    product (Dekker's error-free split), so an apparent tie ``p = k + 0.5`` is
    resolved by the sign of the true remainder, and only exact ties go to the
    even neighbour (``rint``).
    """
    p = x * F.lit(100.0)
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(100.0) - p) + lo * F.lit(100.0)
    fl = F.floor(p).cast("double")
    tie = (p - fl) == F.lit(0.5)
    rounded = (
        F.when(tie & (err > 0), fl + F.lit(1.0))
        .when(tie & (err < 0), fl)
        .otherwise(F.rint(p))
    )
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(rounded / F.lit(100.0))
