"""Event-time window statistics per device type.

One aggregation serves batch backfills and Structured Streaming: readings
are grouped by type id and an epoch-aligned tumbling window, and each group
gets a count, a mean temperature and an exact median humidity.

The exact median is the mean of the two middle values (or the middle value).
Its buffer is a value-to-count map, so a group costs memory in its *distinct*
values, never in its rows, and map-side partial aggregation runs before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.exact_sum import exact_mean

MINUTE = 60
HOUR = 3600
DAY = 86400


def duration(seconds: int) -> str:
    return f"{int(seconds)} seconds"


def add_window(df: DataFrame, seconds: int, time_col: str = "event_time") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the epoch-aligned tumbling window."""
    w = F.window(F.col(time_col), duration(seconds))
    return df.withColumn("window_start", w.start).withColumn("window_end", w.end)


def window_aggregates(temperature: str = "temperature", humidity: str = "humidity") -> list[Column]:
    """Counts, mean temperature and exact median humidity of a group."""
    return [
        F.count(F.lit(1)).alias("reading_count"),
        F.count(F.col(temperature)).alias("temperature_count"),
        exact_mean(F.col(temperature)).alias("avg_temperature"),
        F.median(humidity).alias("median_humidity"),
    ]


def window_stats(readings: DataFrame, seconds: int = MINUTE, time_col: str = "event_time") -> DataFrame:
    """Per (id, window): reading_count, temperature_count, avg_temperature,
    median_humidity (unrounded). Null ids form their own group; rows with a
    null event time belong to no window and are left out.
    """
    w = F.window(F.col(time_col), duration(seconds))
    return (
        readings.filter(F.col(time_col).isNotNull())
        .groupBy(F.col("id"), w.alias("w"))
        .agg(*window_aggregates())
        .select(
            "id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "reading_count",
            "temperature_count",
            "avg_temperature",
            "median_humidity",
        )
    )


def zero_defaults(readings: DataFrame) -> DataFrame:
    """Lookup rules for typed readings: a null id counts as 0 and null
    measures as 0.0."""
    return readings.withColumns(
        {
            "id": F.coalesce(F.col("id"), F.lit(0)),
            "temperature": F.coalesce(F.col("temperature"), F.lit(0.0)),
            "humidity": F.coalesce(F.col("humidity"), F.lit(0.0)),
        }
    )
