"""Publish readings and results as keyless JSON messages.

Readings go out in the wire format sensors send (``event_time`` as
``yyyy-MM-dd HH:mm:ss`` UTC); results in the output record format. Nulls
are written as JSON ``null``. Messages are written to a folder of text files
here; ``to_kafka_records`` shapes the same rows for a Kafka sink.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.timefmt import wire_time
from sensorlake.plans.backfill import backfill_results
from sensorlake.profiles import SNAPSHOT
from sensorlake.session import output_dir
from sensorlake.sources import sinks, tables


def reading_messages(readings: DataFrame) -> DataFrame:
    """``seq, msg_key, msg_value`` for each reading row."""
    payload = readings.select(
        "seq",
        F.col("id"),
        wire_time(F.col("event_time")).alias("event_time"),
        F.col("temperature"),
        F.col("humidity"),
    )
    return payload.select(
        "seq",
        F.lit(None).cast("binary").alias("msg_key"),
        sinks.json_record("id", "event_time", "temperature", "humidity").alias("msg_value"),
    )


def result_messages(results: DataFrame) -> DataFrame:
    """One JSON result record per row of a results table."""
    return results.select(sinks.json_record(*results.columns).alias("msg_value"))


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every archived reading as a message and return the messages."""
    messages = reading_messages(tables.archive(spark, data_dir))
    path = output_dir(spark, "publish_readings")
    sinks.write_table(messages, posixpath.join(path, "messages"))
    written = spark.read.parquet(posixpath.join(path, "messages"))
    sinks.write_messages(written, posixpath.join(path, "text"))
    return written


def export_results_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot backfill results as output-topic records, written to a folder."""
    results = backfill_results(tables.archive(spark, data_dir), tables.device_types(spark, data_dir), SNAPSHOT)
    path = output_dir(spark, "export_results_json")
    sinks.write_messages(result_messages(results), path)
    return spark.read.text(path).select(F.col("value").alias("msg_value"))
