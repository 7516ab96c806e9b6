"""Window results that are published again whenever late readings reach them.

No reading is dropped. After every micro-batch, each closed window that has just
closed or has just got a reading is published with a revision number.

Messages are first written to an outbox, then sent, then marked as sent. A batch
that is repeated after a crash finds its outbox, asks the destination which
messages have arrived, and sends only the others, so nothing is sent twice and
nothing is lost. For that, a message carries its batch and number beside its
value; a topic keeps them as record headers, a folder as columns.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.timefmt import floor_to, hh_mm
from sensorlake.operators.enrich import enrich
from sensorlake.operators.windows import window_aggregates
from sensorlake.profiles import LOOKUP, Profile
from sensorlake.session import output_dir
from sensorlake.sources import sinks, tables
from sensorlake.sources.dimension import DimensionReader
from sensorlake.streaming.intake import PART_SECONDS, READING, newest_before, sorted_entries, store_batch, timed_parts

WINDOW = ["id", "window_end"]
PUBLISHED = (
    "id int, window_end timestamp, revision int, part_start timestamp, type_name string, "
    "reading_count long, avg_temperature double, median_humidity double"
)
OUTBOX = f"{PUBLISHED}, number long, value string"
MESSAGE = "batch long, number long, value string"


class Destination(Protocol):
    """Where messages (batch, number, value) go, and which of a batch have arrived."""

    def send(self, messages: DataFrame) -> None: ...

    def arrived(self, spark: SparkSession, batch_id: int) -> DataFrame: ...


@dataclass
class MessageFolder:
    """Messages in a folder of Parquet files."""

    path: str

    def send(self, messages: DataFrame) -> None:
        messages.write.mode("append").partitionBy("batch").parquet(self.path)

    def arrived(self, spark: SparkSession, batch_id: int) -> DataFrame:
        if not sinks.exists(spark, posixpath.join(self.path, f"batch={batch_id}")):
            return spark.createDataFrame([], MESSAGE)
        return spark.read.schema(MESSAGE).parquet(self.path).where(F.col("batch") == batch_id)


def published(spark: SparkSession, output: str, before: int | None = None) -> DataFrame:
    """All messages of the outbox with their parts, of batches under ``before`` if that is given."""
    parts = sinks.completed_parts(spark, posixpath.join(output, "outbox"))
    chosen = [path for name, path in parts.items() if before is None or int(name.split("=")[1]) < before]
    return spark.read.schema(OUTBOX).parquet(*chosen) if chosen else spark.createDataFrame([], OUTBOX)


def revised_windows(spark: SparkSession, output: str, batch_id: int, stored: DataFrame, prof: Profile) -> DataFrame:
    """Statistics and revision of each closed window that a batch closes or adds a reading to."""
    delay = F.expr(f"INTERVAL {prof.delay_seconds} SECONDS")
    closed_before = F.lit(newest_before(spark, output, batch_id)[0]).cast("timestamp") - delay
    closed = F.lit(newest_before(spark, output, batch_id + 1)[0]).cast("timestamp") - delay
    readings = sorted_entries(spark, output, READING)
    touched = stored.where(F.col("kind") == READING).select(*WINDOW)
    # Before the first reading no window had closed, and the batch itself brings all readings.
    closing = readings.where(F.col("window_end") > closed_before).select(*WINDOW)
    due = touched.union(closing).where(F.col("window_end") <= closed).distinct()
    path = posixpath.join(output, "due", f"batch={batch_id}")
    sinks.write_once(due, path)
    due = spark.read.schema("id int, window_end timestamp").parquet(sinks.completed(spark, path))
    # Older windows are skipped by the files' statistics.
    recent = F.col("window_end") >= F.lit(due.agg(F.min("window_end")).first()[0]).cast("timestamp")
    stats = readings.where(recent).join(due, WINDOW, "left_semi").groupBy(*WINDOW).agg(*window_aggregates())
    last = published(spark, output, before=batch_id).where(recent).groupBy(*WINDOW).agg(F.max("revision").alias("last"))
    return stats.join(last, WINDOW, "left").withColumn("revision", F.coalesce(F.col("last") + 1, F.lit(0)))


def start_revisions(
    entries: DataFrame,
    read_dimension: DimensionReader,
    destination: Destination,
    output: str,
    checkpoint: str,
    prof: Profile = LOOKUP,
    part_seconds: int = PART_SECONDS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish windows when they close and whenever they change afterwards."""
    spark = entries.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        outbox, sent = (posixpath.join(output, step, f"batch={batch_id}") for step in ("outbox", "sent"))
        if sinks.completed(spark, sent):
            return
        if not sinks.completed(spark, outbox):
            stored = store_batch(batch, batch_id, output, prof, drop_late=False)
            first = stored.agg(floor_to(F.min("broker_ts"), part_seconds)).first()[0]
            named = enrich(revised_windows(spark, output, batch_id, stored, prof), read_dimension(), how=prof.join)
            record = F.struct(
                hh_mm(F.col("window_end")).alias(prof.label),
                "type_name",
                *(prof.round2(F.col(c)).alias(c) for c in ("avg_temperature", "median_humidity")),
            )
            rows = named.withColumn("part_start", F.lit(first).cast("timestamp")).withColumn("number", F.monotonically_increasing_id())
            rows = rows.withColumn("value", F.to_json(record, sinks.JSON_NULLS))
            sinks.write_once(rows.select(*(name.split(" ")[0] for name in OUTBOX.split(", "))), outbox)
        messages = spark.read.schema(OUTBOX).parquet(sinks.completed(spark, outbox))
        messages = messages.select(F.lit(batch_id).cast("long").alias("batch"), "number", "value")
        destination.send(messages.join(destination.arrived(spark, batch_id).select("number"), "number", "left_anti").select("batch", "number", "value"))
        sinks.write_once(messages.agg(F.count("*").alias("messages")), sent)

    return (
        entries.writeStream.option("checkpointLocation", posixpath.join(checkpoint, "revisions"))
        .foreachBatch(write_batch)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def publish_result_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything the revising lookup job publishes while it follows the topic in six-hour parts, restarted after each."""
    out = output_dir(spark, "publish_result_revisions")
    output, checkpoint = posixpath.join(out, "output"), posixpath.join(out, "checkpoint")
    messages = MessageFolder(posixpath.join(out, "messages"))
    for part in timed_parts(tables.topic(spark, data_dir), posixpath.join(out, "parts")):
        start_revisions(part, lambda: tables.device_types(spark, data_dir), messages, output, checkpoint).awaitTermination()
    return published(spark, output).drop("number", "value")
