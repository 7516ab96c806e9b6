"""A streaming lookup job in two steps that keeps what it drops.

The intake decodes every topic entry once and sorts it: readings whose window is
still open, late readings whose window has closed, and rejected payloads with a
reason. The results job reads the open readings as a stream and publishes each
window when it closes.

Each micro-batch of the intake is one write with one marker, and leaves a
progress row: the newest event time so far and how many readings were dropped so
far. The next batch, in this run or after a restart, takes its watermark from
that row, so where the job stops changes nothing. A batch repeated after a crash
finds its write complete, or writes the same rows again and is read once.

The results job never drops anything itself: it has seen no newer event times
than the intake had when it let a reading pass.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake import schemas
from sensorlake.functions.timefmt import floor_to
from sensorlake.plans.results import publish
from sensorlake.profiles import LOOKUP, Profile
from sensorlake.session import output_dir
from sensorlake.sources import sinks, tables
from sensorlake.sources.dimension import DimensionReader
from sensorlake.sources.topic import ENTRY_KEY, READING_COLUMNS, decode_entries, dedupe_entries
from sensorlake.streaming.jobs import closed_windows, read_results, topic_file_stream

READING, LATE, REJECTED = "reading", "late", "rejected"
PROGRESS = "batch long, newest timestamp, dropped long"
SORTED = (
    "kafka_partition int, kafka_offset long, broker_ts timestamp, id int, event_time timestamp, temperature double, "
    "humidity double, reason string, msg_text string, window_end timestamp, watermark timestamp"
)
PART_SECONDS = 6 * 3600


def progress(spark: SparkSession, output: str) -> DataFrame:
    """One row per finished micro-batch: newest event time and dropped readings, both since the job first started."""
    parts = sinks.completed_parts(spark, posixpath.join(output, "progress"))
    return spark.read.schema(PROGRESS).parquet(*parts.values()) if parts else spark.createDataFrame([], PROGRESS)


def newest_before(spark: SparkSession, output: str, batch_id: int) -> tuple:
    """(newest event time, dropped readings) that a batch continues from; only the last progress row is read."""
    found = sinks.completed(spark, posixpath.join(output, "progress", f"batch={batch_id - 1}"))
    row = spark.read.schema(PROGRESS).parquet(found).first() if found else None
    return (row.newest, row.dropped) if row else (None, 0)


def store_batch(batch: DataFrame, batch_id: int, output: str, prof: Profile, drop_late: bool = True) -> DataFrame:
    """Decode and sort the entries of one micro-batch, and note the progress; returns what is stored.

    Without ``drop_late``, readings of closed windows count as readings too.
    """
    spark = batch.sparkSession
    newest, dropped = newest_before(spark, output, batch_id)
    watermark = F.lit(newest).cast("timestamp") - F.expr(f"INTERVAL {prof.delay_seconds} SECONDS")
    decoded = decode_entries(batch, prof.rules, keep_text=True)
    # Not F.window, which leaves out rows without an event time.
    window_end = floor_to(F.col("event_time"), prof.window_seconds) + F.expr(f"INTERVAL {prof.window_seconds} SECONDS")
    rows = decoded.withColumn("window_end", window_end).withColumn("watermark", watermark)
    late = F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False)) & F.lit(drop_late)
    kind = F.when(F.col("reason").isNotNull(), REJECTED).when(late, LATE).otherwise(READING)
    path = posixpath.join(output, "entries", f"batch={batch_id}")
    sinks.write_once(rows.withColumn("kind", kind), path, partition_by="kind")
    written = spark.read.schema(f"{SORTED}, kind string").parquet(sinks.completed(spark, path))
    sinks.write_once(
        written.agg(
            F.lit(batch_id).cast("long").alias("batch"),
            F.greatest(F.max("event_time"), F.lit(newest).cast("timestamp")).alias("newest"),
            (F.count_distinct(*(F.when(F.col("kind") == LATE, F.col(k)) for k in ENTRY_KEY)) + dropped).alias("dropped"),
        ),
        posixpath.join(output, "progress", f"batch={batch_id}"),
    )
    return written


def start_intake(
    entries: DataFrame, output: str, checkpoint: str, prof: Profile = LOOKUP, trigger: dict | None = None
) -> StreamingQuery:
    """Sort topic entries into open readings, late readings and rejects, micro-batch by micro-batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, batch_id, output, prof)

    return (
        entries.writeStream.option("checkpointLocation", posixpath.join(checkpoint, "intake"))
        .foreachBatch(write_batch)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_results(
    spark: SparkSession,
    read_dimension: DimensionReader,
    output: str,
    checkpoint: str,
    prof: Profile = LOOKUP,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish each window of the intake's open readings once, when it closes, as JSON records.

    A crashed write of the intake may leave files that repeat readings; they
    are copies of the same entries, which count once.
    """
    readings = spark.readStream.schema(SORTED).parquet(posixpath.join(output, "entries", "batch=*", "attempt=*", f"kind={READING}"))
    stats = closed_windows(readings, prof.delay_seconds, prof.window_seconds)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        path = posixpath.join(output, "results", f"batch={batch_id}")
        sinks.write_once(publish(batch, read_dimension(), prof), path, "json", sinks.JSON_NULLS)

    return (
        stats.writeStream.outputMode("append")
        .option("checkpointLocation", posixpath.join(checkpoint, "results"))
        .foreachBatch(write_batch)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def sorted_entries(spark: SparkSession, output: str, kind: str) -> DataFrame:
    """What the intake has written of one kind, every entry once."""
    entries = posixpath.join(output, "entries")
    found = sinks.completed_parts(spark, entries)
    if not found:
        return spark.createDataFrame([], SORTED)
    rows = spark.read.schema(f"{SORTED}, kind string").option("basePath", entries).parquet(*found.values())
    return dedupe_entries(rows.where(F.col("kind") == kind))


def late_readings(spark: SparkSession, output: str) -> DataFrame:
    """Readings that were dropped because their window had closed, with the watermark in force."""
    return sorted_entries(spark, output, LATE).select(*READING_COLUMNS, "window_end", "watermark")


def quarantined(spark: SparkSession, output: str) -> DataFrame:
    """Rejected entries with the first reason that applies, each once."""
    return sorted_entries(spark, output, REJECTED).select(*ENTRY_KEY, "reason", "msg_text")


def timed_parts(entries: DataFrame, folder: str, seconds: int = PART_SECONDS) -> Iterator[DataFrame]:
    """Streams over the entries of one broker-time interval each, in time order.

    Intervals are aligned to the epoch. The entries are written once, a folder
    per interval, and every stream reads a folder of its own.
    """
    spark = entries.sparkSession
    interval = (F.floor(F.unix_seconds("broker_ts") / seconds) * seconds).alias("part")
    entries.select(*schemas.TOPIC_ENTRY.fieldNames(), interval).write.partitionBy("part").parquet(folder)
    for row in spark.read.parquet(folder).select("part").distinct().orderBy("part").toLocalIterator():
        yield topic_file_stream(spark, folder, f"part={row.part}")


def run_in_parts(
    spark: SparkSession, entries: DataFrame, out: str, read_dimension: DimensionReader | None = None, publish_every: int = 5
) -> str:
    """Run the job over a landed topic in timed parts, stopping and restarting it after each.

    The results job, if a dimension is given, runs after every few parts and at
    the end. Returns the folder with all output.
    """
    output, checkpoint = posixpath.join(out, "output"), posixpath.join(out, "checkpoint")
    for number, part in enumerate(timed_parts(entries, posixpath.join(out, "parts")), 1):
        start_intake(part, output, checkpoint).awaitTermination()
        if read_dimension and number % publish_every == 0:
            start_results(spark, read_dimension, output, checkpoint).awaitTermination()
    if read_dimension and sinks.completed_parts(spark, posixpath.join(output, "entries")):
        start_results(spark, read_dimension, output, checkpoint).awaitTermination()
    return output


def stream_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results of the lookup job when it is stopped and restarted all along the topic."""
    out = output_dir(spark, "stream_restart_recovery")
    output = run_in_parts(spark, tables.topic(spark, data_dir), out, lambda: tables.device_types(spark, data_dir))
    return read_results(spark, output)


def stream_dropped_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that the lookup job drops while it follows the topic in six-hour parts."""
    output = run_in_parts(spark, tables.topic(spark, data_dir), output_dir(spark, "stream_dropped_readings"))
    return late_readings(spark, output)
