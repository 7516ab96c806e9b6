"""Consecutive values per key, without putting a whole key on one task.

Gaps between consecutive offsets of a topic partition, or consecutive event
times of a device type, need the values of a key in order. A window
partitioned by the key alone would sort a hot key (a third of the data, say)
in one task. Instead values are bucketed by range: consecutive pairs inside a
bucket come from a window over (key, bucket), and pairs that straddle two
buckets from the tiny per-bucket (min, max) table ordered per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_pairs(df: DataFrame, keys: Sequence[str], value: str, bucket: Column) -> DataFrame:
    """All pairs (prev, next) of consecutive distinct ``value``s per ``keys``.

    ``bucket`` must be non-decreasing in ``value`` (a range bucket). Output
    columns: ``keys``, ``prev``, ``next``.
    """
    keys = list(keys)
    values = df.select(*keys, F.col(value).alias("_v"), bucket.alias("_b")).filter(F.col("_v").isNotNull())
    # Repeats collapse map-side before any shuffle; only distinct values of a
    # bucket are ever ordered together.
    values = values.dropDuplicates(keys + ["_b", "_v"])

    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_v")
    inner = values.select(*keys, F.lag("_v").over(in_bucket).alias("prev"), F.col("_v").alias("next")).filter(
        F.col("prev").isNotNull()
    )

    spans = values.groupBy(*keys, "_b").agg(F.min("_v").alias("_first"), F.max("_v").alias("_last"))
    across_buckets = Window.partitionBy(*keys).orderBy("_b")
    crossing = spans.select(*keys, F.lag("_last").over(across_buckets).alias("prev"), F.col("_first").alias("next")).filter(
        F.col("prev").isNotNull()
    )
    return inner.unionByName(crossing)


def range_bucket(value: Column, width: int) -> Column:
    """Range bucket of an integer value."""
    return F.floor(value / F.lit(width)).cast("bigint")
