"""Compact partials: stored window accumulators that stay small and merge again.

A stored partial lists every humidity one task saw. Kept for months, those
lists are as large as the readings. A compact partial holds the same facts of
all partials of a (type id, window) in one row: counts, the exact temperature
sum, and each different humidity once with its number of occurrences. Compact
partials merge into coarser ones or into final statistics, with the same
results as the original lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.timefmt import floor_to
from sensorlake.operators.exact_sum import exact_parts, merged_parts, parts_total
from sensorlake.operators.windows import HOUR

KEYS = ["id", "window_start", "window_end"]
_SUMMED = ["partial_count", "reading_count"]


def _in_windows(rows: DataFrame, seconds: int) -> DataFrame:
    start = floor_to(F.col("window_start"), seconds)
    return rows.withColumn("window_start", start).withColumn("window_end", F.col("window_start") + F.make_dt_interval(secs=F.lit(seconds)))


def _gathered(counted: DataFrame) -> DataFrame:
    """One row per window from rows that each bring one value and its count, and perhaps counts and sums."""
    run = F.when(F.col("value").isNotNull(), F.struct("value", "count"))
    return counted.groupBy(*KEYS).agg(
        *(F.sum(c).alias(c) for c in _SUMMED),
        merged_parts(F.col("temperature")).alias("temperature"),
        F.array_sort(F.collect_list(run)).alias("humidities"),
    )


def _per_value(rows: DataFrame, first: Column, value: Column, count: Column, temperature: Column) -> DataFrame:
    """Rows of equal value in a window put together; only ``first`` rows of a partial bring its counts and sum."""
    return rows.groupBy(*KEYS, value.alias("value")).agg(
        F.sum(count).alias("count"),
        *(F.sum(F.when(first, F.col(c))).alias(c) for c in _SUMMED),
        temperature.alias("temperature"),
    )


def compact_partials(partials: DataFrame, seconds: int = HOUR) -> DataFrame:
    """Stored partials as one compact partial per id and epoch-aligned window.

    Returns (id, window_start, window_end, partial_count, reading_count,
    temperature, humidities); ``humidities`` is sorted by value and leaves out
    nulls, ``temperature`` is read with ``parts_total``. Equal values are
    counted before the shuffle, so a busy window is spread over tasks by value.
    """
    listed = _in_windows(partials, seconds).withColumn("partial_count", F.lit(1).cast("long"))
    exploded = listed.select(*KEYS, *_SUMMED, "sum_temperature", F.posexplode_outer("humidities").alias("place", "h"))
    first = F.coalesce(F.col("place"), F.lit(0)) == 0
    sums = exact_parts(F.when(first, F.col("sum_temperature")))
    return _gathered(_per_value(exploded, first, F.col("h"), F.lit(1), sums))


def merge_compact(compact: DataFrame, seconds: int) -> DataFrame:
    """Compact partials put together into coarser epoch-aligned windows."""
    runs = _exploded(_in_windows(compact, seconds))
    first = F.coalesce(F.col("place"), F.lit(0)) == 0
    sums = merged_parts(F.when(first, F.col("temperature")))
    return _gathered(_per_value(runs, first, F.col("run.value"), F.col("run.count"), sums))


def compact_statistics(compact: DataFrame, seconds: int) -> DataFrame:
    """Final statistics of epoch-aligned windows from finer compact partials.

    The exact median weighs each value by its count, so no list is unfolded to
    single readings. The mean is null for windows without readings.
    """
    runs = _exploded(_in_windows(compact, seconds))
    first = F.coalesce(F.col("place"), F.lit(0)) == 0
    stats = runs.groupBy(*KEYS).agg(
        *(F.sum(F.when(first, F.col(c))).alias(c) for c in _SUMMED),
        parts_total(merged_parts(F.when(first, F.col("temperature")))).alias("sum_temperature"),
        F.percentile(F.col("run.value"), 0.5, F.coalesce(F.col("run.count"), F.lit(0))).alias("median_humidity"),
    )
    mean = F.when(F.col("reading_count") != 0, F.col("sum_temperature") / F.col("reading_count"))
    return stats.select(*KEYS, *_SUMMED, "sum_temperature", mean.alias("avg_temperature"), "median_humidity")


def _exploded(compact: DataFrame) -> DataFrame:
    return compact.select(*KEYS, *_SUMMED, "temperature", F.posexplode_outer("humidities").alias("place", "run"))
