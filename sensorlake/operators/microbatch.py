"""Replay the topic as fixed micro-batches of broker time.

A batch holds the readings whose ``broker_ts`` falls in one epoch-aligned
interval; batches run in time order and empty intervals make no batch. The
watermark in force during a batch is the greatest event time of all earlier
batches minus the delay. A reading is dropped when its window end is at or
before that watermark. After each batch every window with a kept reading and
an end at or before the new watermark is emitted, once.

Because the watermark never decreases, a window closes in the first batch
whose watermark reaches its end. Each batch that raises the watermark closes
exactly the window ends in (previous watermark, new watermark]; these
intervals do not overlap, so the closing batch of a window end is the next step
of the watermark at or after it. Both running searches work in two levels,
inside an hour and then over a table with one row per hour that occurs, so
neither many batches nor an outlying event time costs more than its own rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.rounding import half_up_2
from sensorlake.functions.timefmt import floor_to
from sensorlake.operators.exact_sum import exact_mean
from sensorlake.operators.windows import add_window
from sensorlake.sources.topic import dedupe_entries


# Width of the buckets inside which batches and watermark steps are ordered.
BUCKET_SECONDS = 3600


@dataclass
class Replay:
    batches: DataFrame
    windows: DataFrame


def _interval(seconds: int):
    return F.expr(f"INTERVAL {int(seconds)} SECONDS")


def _watermarks(per_batch: DataFrame, delay_seconds: int) -> DataFrame:
    """``per_batch`` with the watermark before and after each batch."""
    hourly = per_batch.withColumn("_hour", floor_to(F.col("batch_start"), BUCKET_SECONDS))
    earlier_hours = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hourly.groupBy("_hour").agg(F.max("_batch_max").alias("_hour_max"))
    carried = hours.select("_hour", F.max("_hour_max").over(earlier_hours).alias("_carried"))
    inside = Window.partitionBy("_hour").orderBy("batch_start")
    before = F.max("_batch_max").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    after = F.max("_batch_max").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    delay = _interval(delay_seconds)
    return (
        hourly.join(carried, on="_hour")
        .withColumn("watermark_before", F.greatest("_carried", before) - delay)
        .withColumn("watermark_after", F.greatest("_carried", after) - delay)
        .drop("_hour", "_carried")
    )


def _closing_batches(batches: DataFrame, windows: DataFrame) -> DataFrame:
    """(window_end, batch_start) for every window end that a batch closes."""
    raised = F.col("watermark_before").isNull() | (F.col("watermark_after") > F.col("watermark_before"))
    steps = batches.filter(raised).select(F.col("watermark_after").alias("_at"), F.col("batch_start").alias("_batch"))
    ends = windows.select(F.col("window_end").alias("_at"), F.lit(None).cast("timestamp").alias("_batch")).distinct()
    points = steps.union(ends).withColumn("_hour", floor_to(F.col("_at"), BUCKET_SECONDS))
    # Later steps belong to later batches, so the next step is the lowest batch that follows.
    following = Window.partitionBy("_hour").orderBy("_at", F.asc_nulls_first("_batch")).rowsBetween(1, Window.unboundedFollowing)
    later_hours = Window.orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = points.groupBy("_hour").agg(F.min("_batch").alias("_first"))
    later = hours.select("_hour", F.min("_first").over(later_hours).alias("_later"))
    closing = points.withColumn("_next", F.min("_batch").over(following)).filter(F.col("_batch").isNull()).join(later, on="_hour")
    found = closing.select(F.col("_at").alias("window_end"), F.coalesce("_next", "_later").alias("batch_start"))
    return found.filter(F.col("batch_start").isNotNull())


def replay(readings: DataFrame, batch_seconds: int = 10, delay_seconds: int = 5, window_seconds: int = 60) -> Replay:
    """Replay ``readings`` (topic readings, copies allowed) as micro-batches.

    ``batches``: batch_start, rows_in, rows_dropped, watermark_before,
    watermark_after, windows_emitted. ``windows``: batch_start, id,
    window_end, reading_count, avg_temperature, median_humidity (rounded
    half up to two decimals).
    """
    with_batch = add_window(readings, window_seconds).withColumn("batch_start", floor_to(F.col("broker_ts"), batch_seconds))
    base = dedupe_entries(with_batch)

    per_batch = base.groupBy("batch_start").agg(
        F.max("event_time").alias("_batch_max"),
        F.count(F.lit(1)).alias("rows_in"),
    )
    batches = _watermarks(per_batch, delay_seconds)

    marked = base.join(batches.select("batch_start", "watermark_before"), on="batch_start").withColumn(
        "_dropped", F.coalesce(F.col("window_end") <= F.col("watermark_before"), F.lit(False))
    )
    dropped = marked.groupBy("batch_start").agg(F.count(F.when(F.col("_dropped"), F.lit(1))).alias("rows_dropped"))
    kept = marked.filter(~F.col("_dropped"))
    stats = kept.groupBy("id", "window_end").agg(
        F.count(F.lit(1)).alias("reading_count"),
        exact_mean(F.col("temperature")).alias("_avg"),
        F.median("humidity").alias("_med"),
    )

    windows = stats.join(_closing_batches(batches, stats), on="window_end").select(
        "batch_start",
        "id",
        "window_end",
        "reading_count",
        half_up_2(F.col("_avg")).alias("avg_temperature"),
        half_up_2(F.col("_med")).alias("median_humidity"),
    )
    emitted = windows.groupBy("batch_start").agg(F.count(F.lit(1)).alias("windows_emitted"))
    progress = (
        batches.join(dropped, on="batch_start", how="left")
        .join(emitted, on="batch_start", how="left")
        .select(
            "batch_start",
            "rows_in",
            F.coalesce(F.col("rows_dropped"), F.lit(0)).cast("bigint").alias("rows_dropped"),
            "watermark_before",
            "watermark_after",
            F.coalesce(F.col("windows_emitted"), F.lit(0)).cast("bigint").alias("windows_emitted"),
        )
    )
    return Replay(progress, windows)
