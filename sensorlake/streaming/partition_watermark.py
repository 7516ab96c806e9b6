"""A streaming lookup job whose watermark waits for the slowest topic partition.

A watermark taken from the newest reading of all closes windows that a lagging
partition still has readings for. Here every partition has its own newest event
time. After each hour of broker time the watermark moves to the smallest of
those that sent a reading in that hour; it never moves back, and a partition
without readings holds nothing up.

A micro-batch may hold one hour or many: the watermark is worked out hour by
hour inside it, so results do not depend on how the topic is cut into batches of
whole hours. Where batches are shorter, each one's share of an hour counts as an
hour of its own.

Spark's own watermark is one maximum per stream, so this job keeps its state in
tables, one write with one marker per micro-batch and step:

decoded   every entry of the batch, typed, or with the reason for its rejection
progress  newest event time per hour and partition, and the watermark around each hour
readings  by what becomes of them: late, closed (published now) or open (carried on)
windows   closed windows with their type name, unrounded
results   the same as JSON records

Every step reads what the one before stored, so a batch repeated after a crash
goes on where it stopped. Only readings of open windows are carried along.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.timefmt import floor_to
from sensorlake.operators.enrich import enrich
from sensorlake.operators.windows import DAY, HOUR, add_window, window_aggregates
from sensorlake.plans.results import records
from sensorlake.profiles import LOOKUP, Profile
from sensorlake.session import output_dir
from sensorlake.sources import sinks, tables
from sensorlake.sources.dimension import DimensionReader
from sensorlake.sources.topic import ENTRY_KEY, READING_COLUMNS, decode_entries, dedupe_entries
from sensorlake.streaming.intake import timed_parts

LATE, CLOSED, OPEN = "late", "closed", "open"
READING = "kafka_partition int, kafka_offset long, broker_ts timestamp, id int, event_time timestamp, temperature double, humidity double"
SCHEMAS = {
    "decoded": f"{READING}, reason string, msg_text string, hour timestamp",
    "progress": "hour timestamp, kafka_partition int, newest timestamp, before timestamp, watermark timestamp",
    "readings": f"{READING}, window_end timestamp, before timestamp, kind string",
    "windows": "id int, window_end timestamp, closed_in timestamp, type_name string, reading_count long, "
    "avg_temperature double, median_humidity double",
}


def stored(spark: SparkSession, output: str, step: str, batch_id: int | None = None) -> DataFrame:
    """What a step stored for one micro-batch, or for all; no rows if there is nothing."""
    parts = sinks.completed_parts(spark, posixpath.join(output, step)) if batch_id is None else {}
    one = None if batch_id is None else sinks.completed(spark, posixpath.join(output, step, f"batch={batch_id}"))
    found = [one] if one else list(parts.values())
    if not found:
        return spark.createDataFrame([], SCHEMAS[step])
    return spark.read.schema(SCHEMAS[step]).option("basePath", posixpath.join(output, step)).parquet(*found)


def advance(decoded: DataFrame, earlier: DataFrame, delay_seconds: int) -> DataFrame:
    """Progress after a micro-batch, from its decoded entries and the progress before it.

    Rows without an hour carry the partitions and the watermark of earlier batches.
    """
    left = F.timestamp_micros(F.lit(earlier.agg(F.unix_micros(F.max("watermark"))).first()[0]).cast("long"))
    seen = decoded.where("reason is null").groupBy("hour", "kafka_partition").agg(F.max("event_time").alias("newest"))
    carried = earlier.groupBy("kafka_partition").agg(F.max("newest").alias("newest"))
    so_far = F.max("newest").over(Window.partitionBy("kafka_partition").orderBy(F.col("hour").asc_nulls_first()))
    newest = seen.unionByName(carried, allowMissingColumns=True).withColumn("newest", so_far)
    slowest = newest.where("hour is not null").groupBy("hour").agg(F.min("newest").alias("slowest"))
    # One row per hour of the batch, so a single ordering is small.
    hours = Window.orderBy("hour")
    reached = F.max("slowest").over(hours) - F.expr(f"INTERVAL {delay_seconds} SECONDS")
    marks = slowest.select("hour", F.greatest(left, reached).alias("watermark"))
    marks = marks.withColumn("before", F.coalesce(F.lag("watermark").over(hours), left))
    return newest.join(marks, "hour", "left").select(
        "hour", "kafka_partition", "newest", "before", F.coalesce("watermark", left).alias("watermark")
    )


def process_batch(batch: DataFrame, batch_id: int, output: str, read_dimension: DimensionReader, prof: Profile = LOOKUP) -> None:
    """Decode one micro-batch, move the watermark, and publish the windows that close."""
    spark = batch.sparkSession

    def write(df: DataFrame, step: str, *args: object, **options: str) -> None:
        sinks.write_once(df, posixpath.join(output, step, f"batch={batch_id}"), *args, **options)

    write(decode_entries(batch, prof.rules, keep_text=True).withColumn("hour", floor_to(F.col("broker_ts"), HOUR)), "decoded")
    decoded = stored(spark, output, "decoded", batch_id)
    write(advance(decoded, stored(spark, output, "progress", batch_id - 1), prof.delay_seconds), "progress")
    progress = stored(spark, output, "progress", batch_id)

    marks = progress.where("hour is not null").select("hour", "before", "watermark").distinct()
    hours = marks.select(F.unix_micros("hour"), F.unix_micros("watermark")).orderBy("hour").collect()
    last = F.timestamp_micros(F.lit(hours[-1][1] if hours else None).cast("long"))
    valid = add_window(decoded.where("reason is null"), prof.window_seconds)
    # Copies of an entry share its broker time, so they come in the same hour.
    fresh = dedupe_entries(valid).join(marks, "hour").select(*READING_COLUMNS, "window_end", "before")
    held = stored(spark, output, "readings", batch_id - 1).where(F.col("kind") == OPEN).drop("kind", "before")
    kind = F.when(F.col("window_end") <= F.col("before"), LATE).when(F.col("window_end") <= last, CLOSED).otherwise(OPEN)
    write(fresh.unionByName(held, allowMissingColumns=True).withColumn("kind", kind), "readings", partition_by="kind")

    closing = stored(spark, output, "readings", batch_id).where(F.col("kind") == CLOSED)
    named = enrich(closing.groupBy("id", "window_end").agg(*window_aggregates()), read_dimension(), prof.join)
    # The watermark never moves back: as many hours as left it before the window's end come before the one that closed it.
    open_for = F.size(F.filter(F.lit([mark for _, mark in hours]).cast("array<long>"), lambda mark: mark < F.unix_micros("window_end")))
    closed_in = F.timestamp_micros(F.get(F.lit([hour for hour, _ in hours]).cast("array<long>"), open_for))
    write(named.withColumn("closed_in", closed_in).select(*stored(spark, output, "windows", -1).columns), "windows")
    write(records(stored(spark, output, "windows", batch_id), prof), "results", "json", sinks.JSON_NULLS)


def start(
    entries: DataFrame, read_dimension: DimensionReader, output: str, checkpoint: str, prof: Profile = LOOKUP, trigger: dict | None = None
) -> StreamingQuery:
    """Follow a stream of topic entries and publish each window once, when it closes."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, output, read_dimension, prof)

    return (
        entries.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def dropped_readings(spark: SparkSession, output: str) -> DataFrame:
    """Readings dropped since the job first started, with the watermark that had passed their window."""
    late = stored(spark, output, "readings").where(F.col("kind") == LATE)
    return late.select(*READING_COLUMNS, "window_end", F.col("before").alias("watermark"))


def quarantined(spark: SparkSession, output: str) -> DataFrame:
    """Rejected entries with the first reason that applies, each once."""
    return dedupe_entries(stored(spark, output, "decoded").where("reason is not null").select(*ENTRY_KEY, "reason", "msg_text"))


def run_in_parts(spark: SparkSession, entries: DataFrame, read_dimension: DimensionReader, out: str, seconds: int = DAY) -> str:
    """Follow a landed topic, restarted after every ``seconds`` of broker time (whole hours); returns the output folder."""
    output = posixpath.join(out, "output")
    for part in timed_parts(entries, posixpath.join(out, "parts"), seconds):
        start(part, read_dimension, output, posixpath.join(out, "checkpoint")).awaitTermination()
    return output


def partition_watermark_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows that the job publishes over the landed topic, with the hour in which each closed."""
    out = output_dir(spark, "partition_watermark_stream")
    output = run_in_parts(spark, tables.topic(spark, data_dir), lambda: tables.device_types(spark, data_dir), out)
    return stored(spark, output, "windows").drop("batch", "attempt")
