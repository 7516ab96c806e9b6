"""Exact medians of continuous values without holding a group in one buffer.

The one-pass median (``F.median``) keeps a
value-to-count map per group, which is small when values repeat (humidity
in hundredths) but grows with the rows when nearly every value is distinct
(delays in microseconds). For such values the median is found by selection
in two passes:

1. Count values per (group, coarse bucket); cumulative counts per group tell
   which bucket holds the lower and the upper middle rank, and each rank's
   position inside its bucket.
2. Keep only the rows in those (at most two) buckets per group, count them
   per distinct value, and walk the cumulative counts inside the bucket to
   the exact values.

Both passes aggregate map-side before shuffling; no task holds more than the
distinct values of one bucket of one group. The result is exact: the middle
value, or the mean of the two middle values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` where null keys match (a null id is a group)."""
    renamed = right.select(*[F.col(c).alias(f"_r{c}") if c in on else F.col(c) for c in right.columns])
    cond = [left[c].eqNullSafe(renamed[f"_r{c}"]) for c in on]
    joined = left.join(renamed, cond, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop(*[f"_r{c}" for c in on])


def two_pass_median(df: DataFrame, keys: Sequence[str], value: str, bucket: Column) -> DataFrame:
    """Exact median of ``value`` per ``keys``; nulls are skipped.

    ``bucket`` must be non-decreasing in ``value`` (a range bucket of it).
    Output: ``keys`` and ``median``; groups without a value are absent.
    """
    keys = list(keys)
    values = df.select(*keys, F.col(value).alias("_v"), bucket.alias("_b")).filter(F.col("_v").isNotNull())

    per_bucket = values.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    by_group = Window.partitionBy(*keys)
    ordered = by_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    spans = per_bucket.select(
        *keys,
        "_b",
        "_cnt",
        F.coalesce(F.sum("_cnt").over(ordered), F.lit(0)).alias("_before"),
        F.sum("_cnt").over(by_group).alias("_n"),
    )
    ranks = spans.select(
        *keys,
        "_b",
        "_before",
        "_cnt",
        F.explode(
            F.array(
                F.struct(F.lit("lo").alias("which"), F.floor((F.col("_n") + 1) / 2).alias("rank")),
                F.struct(F.lit("hi").alias("which"), (F.floor(F.col("_n") / 2) + 1).alias("rank")),
            )
        ).alias("_r"),
    )
    targets = ranks.filter((F.col("_r.rank") > F.col("_before")) & (F.col("_r.rank") <= F.col("_before") + F.col("_cnt"))).select(
        *keys, "_b", F.col("_r.which").alias("_which"), (F.col("_r.rank") - F.col("_before")).alias("_pos")
    )

    in_targets = _join(values, targets.select(*keys, "_b").distinct(), [*keys, "_b"], "left_semi")
    distinct_values = in_targets.groupBy(*keys, "_b", "_v").agg(F.count(F.lit(1)).alias("_c"))
    inside = Window.partitionBy(*keys, "_b").orderBy("_v")
    walked = distinct_values.select(
        *keys,
        "_b",
        "_v",
        (F.sum("_c").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_c")).alias("_upto"),
        "_c",
    )
    picked = _join(walked, targets, [*keys, "_b"]).filter(
        (F.col("_pos") > F.col("_upto")) & (F.col("_pos") <= F.col("_upto") + F.col("_c"))
    )
    return picked.groupBy(*keys).agg(
        ((F.max(F.when(F.col("_which") == "lo", F.col("_v"))) + F.max(F.when(F.col("_which") == "hi", F.col("_v")))) / F.lit(2.0)).alias(
            "median"
        )
    )
