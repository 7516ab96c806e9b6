"""Stored window accumulators: merge, roll up and finalise.

A stored partial holds a reading count, a temperature sum and the list of
humidities one task saw for an (id, one-minute window). Merging adds counts
and sums and pools the lists; the exact median of the pooled values needs
every element, so lists are exploded into rows and fed to the same
partial-mergeable median aggregate as raw readings (its buffer grows with
distinct values, not with elements). One aggregation computes everything:
the first exploded row of each partial carries its count and sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.timefmt import floor_to
from sensorlake.operators.exact_sum import exact_sum
from sensorlake.operators.windows import HOUR


def _merge(partials: DataFrame, keys: list[str]) -> DataFrame:
    exploded = partials.select(
        *keys,
        "reading_count",
        "sum_temperature",
        F.posexplode_outer("humidities").alias("_pos", "_h"),
    )
    first = F.col("_pos").isNull() | (F.col("_pos") == F.lit(0))
    merged = exploded.groupBy(*keys).agg(
        F.count(F.when(first, F.lit(1))).alias("partial_count"),
        F.sum(F.when(first, F.col("reading_count"))).alias("reading_count"),
        exact_sum(F.when(first, F.col("sum_temperature"))).alias("sum_temperature"),
        F.median("_h").alias("median_humidity"),
    )
    return merged.withColumn(
        "avg_temperature",
        F.when(F.col("reading_count") != F.lit(0), F.col("sum_temperature") / F.col("reading_count")),
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """One row per (id, window_start, window_end) from all its partials."""
    return _merge(partials, ["id", "window_start", "window_end"]).select(
        "id",
        "window_start",
        "window_end",
        "partial_count",
        "reading_count",
        "sum_temperature",
        "avg_temperature",
        "median_humidity",
    )


def rollup_partials(partials: DataFrame, seconds: int = HOUR) -> DataFrame:
    """Roll one-minute partials up into coarser epoch-aligned windows."""
    keyed = partials.withColumn("hour_start", floor_to(F.col("window_start"), seconds)).withColumn(
        "hour_end", F.col("hour_start") + F.make_dt_interval(secs=F.lit(seconds))
    )
    return _merge(keyed, ["id", "hour_start", "hour_end"]).select(
        "id",
        "hour_start",
        "hour_end",
        "partial_count",
        "reading_count",
        "sum_temperature",
        "avg_temperature",
        "median_humidity",
    )


def list_median(values: Column) -> Column:
    """Exact median of the non-null elements of an array column."""
    vals = F.array_sort(F.filter(values, lambda x: x.isNotNull()))
    n = F.size(vals)
    lo = F.try_element_at(vals, F.floor((n + 1) / 2).cast("int"))
    hi = F.try_element_at(vals, (F.floor(n / 2) + 1).cast("int"))
    return F.when(n > 0, (lo + hi) / F.lit(2.0))


def finalise_partials(partials: DataFrame) -> DataFrame:
    """Size, range and exact median of each partial's own humidity list."""
    vals = F.array_sort(F.filter(F.col("humidities"), lambda x: x.isNotNull()))
    n = F.size(vals)
    return partials.select(
        "partial_id",
        n.cast("bigint").alias("value_count"),
        F.when(n > 0, F.try_element_at(vals, F.lit(1))).alias("min_humidity"),
        F.when(n > 0, F.try_element_at(vals, F.lit(-1))).alias("max_humidity"),
        list_median(F.col("humidities")).alias("median_humidity"),
    )


def window_value_lists(readings: DataFrame, seconds: int = 60) -> DataFrame:
    """Every temperature and humidity of each (id, window) as sorted lists.

    The lists are the output, so each window's values are gathered into one
    row; a window is bounded by its length in time.
    """
    w = F.window(F.col("event_time"), f"{seconds} seconds")
    return (
        readings.filter(F.col("event_time").isNotNull())
        .groupBy(F.col("id"), w.start.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("reading_count"),
            F.array_sort(F.collect_list("temperature")).alias("temperatures"),
            F.array_sort(F.collect_list("humidity")).alias("humidities"),
        )
    )
