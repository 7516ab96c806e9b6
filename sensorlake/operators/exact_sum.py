"""Sums of doubles that come out the same in whatever order rows are added.

Adding doubles rounds after every step, so a plain sum changes in its last
bits with the partitioning, a retry or a merge of stored partials, and a mean
near a tie is published one hundredth higher or lower. Here each value is cut
into whole numbers on a fixed grid (its *limbs*), which add up without
rounding; the total is rounded once, at the end.

Limbs are plain long columns: they are summed on the map side and in stream
state like any count, and can be stored and added up again later.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Unit of each limb, largest first. A limb has 30 bits, so a long holds the sum of 2**33.
UNITS = (2.0**30, 1.0, 2.0**-30, 2.0**-60)
#: Values from here on (and infinities and NaN) are added as doubles.
LARGEST = 2.0**60


def _limbs(x: Column) -> list[Column]:
    """``x`` in whole multiples of each unit; what is below the last one is cut off."""
    limbs, rest = [], F.when(F.abs(x) < LARGEST, x.cast("double"))
    for unit in UNITS:
        limb = (rest * F.lit(1 / unit)).cast("long")
        limbs.append(limb)
        rest = rest - limb * F.lit(unit)
    return limbs


def exact_parts(x: Column) -> Column:
    """Aggregate: the exact sum of ``x`` as a struct that ``merged_parts`` can add to others.

    Nulls are skipped; ``n`` counts the values. ``huge`` is the plain sum of
    values of 2**60 or more, infinities and NaN, and null if there are none.
    """
    sums = [F.coalesce(F.sum(limb), F.lit(0).cast("long")).alias(f"l{i}") for i, limb in enumerate(_limbs(x))]
    huge = F.sum(F.when(~(F.abs(x) < LARGEST), x.cast("double")))
    return F.struct(F.count(x).alias("n"), *sums, huge.alias("huge"))


def merged_parts(parts: Column) -> Column:
    """Aggregate: the sum of stored ``exact_parts``."""
    names = ["n", *(f"l{i}" for i in range(len(UNITS)))]
    return F.struct(*(F.coalesce(F.sum(parts[n]), F.lit(0).cast("long")).alias(n) for n in names), F.sum(parts["huge"]).alias("huge"))


def parts_total(parts: Column) -> Column:
    """The sum that ``parts`` stands for, as a double; null if it has no values.

    The limbs are added with the rounding error of the one step that can cancel
    digits. Up to 2**23 values, this is the double nearest to the true sum;
    beyond, limbs no longer fit a double and its last bit may differ, but never
    with the order of the values.
    """
    top, one, low, lowest = (parts[f"l{i}"].cast("double") * F.lit(unit) for i, unit in enumerate(UNITS))
    high = top + one
    total = high + low
    added = total - high
    error = (high - (total - added)) + (low - added)
    exact = total + (error + lowest)
    return F.when(parts["n"] > 0, exact + F.coalesce(parts["huge"], F.lit(0.0)))


def exact_sum(x: Column) -> Column:
    """Aggregate: the sum of the non-null values, whatever their order; null if there are none."""
    return parts_total(exact_parts(x))


def exact_mean(x: Column) -> Column:
    """Aggregate: ``exact_sum`` over the number of non-null values; null if there are none."""
    parts = exact_parts(x)
    return F.when(parts["n"] > 0, parts_total(parts) / parts["n"])
