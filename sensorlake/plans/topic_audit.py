"""Audits of the landed topic: delays, skew, schema drift, retries, volume.

Each audit works on distinct entries (copies at one partition and offset
count once). Entries are reduced to narrow columns before any shuffle, and
low-cardinality groupings (per partition, per field set) rely on map-side
partial aggregation, so a hot group never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.payload import STRICT, decode_payload, field_names
from sensorlake.functions.timefmt import floor_to, seconds_between, utc_day
from sensorlake.operators.median import two_pass_median
from sensorlake.operators.windows import HOUR
from sensorlake.sources import tables
from sensorlake.sources.topic import ENTRY_KEY, dedupe_entries, topic_readings


def arrival_delays(readings: DataFrame) -> DataFrame:
    """Per (id, broker hour): distribution of broker_ts - event_time.

    Delays are nearly all distinct (microseconds), so the exact median uses
    two-pass selection over whole-second buckets instead of a per-group
    value map that would grow with a hot group's rows.
    """
    delayed = readings.select(
        "id",
        floor_to(F.col("broker_ts"), HOUR).alias("hour"),
        seconds_between(F.col("broker_ts"), F.col("event_time")).alias("delay"),
    )
    stats = delayed.groupBy("id", "hour").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.max("delay").alias("max_delay"),
        F.count(F.when(F.col("delay") > 5, F.lit(1))).alias("over_5s"),
        F.count(F.when(F.col("delay") < 0, F.lit(1))).alias("ahead"),
    )
    medians = two_pass_median(delayed, ["id", "hour"], "delay", F.floor(F.col("delay")))
    return stats.join(medians, on=["id", "hour"], how="left").select(
        "id", "hour", "reading_count", F.col("median").alias("median_delay"), "max_delay", "over_5s", "ahead"
    )


def partition_skew(readings: DataFrame) -> DataFrame:
    """Per partition: newest event time and how far it trails the newest overall."""
    per_partition = readings.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.max("event_time").alias("max_event_time"),
        F.max("broker_ts").alias("max_broker_ts"),
    )
    newest = F.max("max_event_time").over(Window.partitionBy())
    return per_partition.select(
        "kafka_partition",
        "reading_count",
        "max_event_time",
        "max_broker_ts",
        seconds_between(newest, F.col("max_event_time")).alias("behind_seconds"),
    )


def schema_audit(entries: DataFrame) -> DataFrame:
    """Entries per set of payload field names, with first and last broker time."""
    narrow = entries.select(*ENTRY_KEY, "broker_ts", field_names(F.col("msg_value")).alias("fields"))
    return (
        dedupe_entries(narrow)
        .groupBy("fields")
        .agg(
            F.count(F.lit(1)).alias("entry_count"),
            F.min("broker_ts").alias("first_broker_ts"),
            F.max("broker_ts").alias("last_broker_ts"),
        )
    )


def retries(entries: DataFrame) -> DataFrame:
    """Byte-identical payloads at two or more offsets of one partition.

    The first pass shuffles only (partition, offset, digest) to find digests
    seen at several offsets; only entries with such a digest carry their
    bytes into the exact grouping, which compares the payloads themselves.
    """
    keyed = entries.filter(F.col("msg_value").isNotNull()).select(
        *ENTRY_KEY, F.sha2(F.col("msg_value"), 256).alias("_digest")
    )
    candidates = (
        dedupe_entries(keyed)
        .groupBy("kafka_partition", "_digest")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select("kafka_partition", "_digest")
    )
    repeated = entries.filter(F.col("msg_value").isNotNull()).select(
        *ENTRY_KEY, "msg_value", F.sha2(F.col("msg_value"), 256).alias("_digest")
    ).join(candidates, on=["kafka_partition", "_digest"], how="left_semi")
    return (
        dedupe_entries(repeated)
        .groupBy("kafka_partition", "msg_value")
        .agg(
            F.min("kafka_offset").alias("first_offset"),
            F.max("kafka_offset").alias("last_offset"),
            F.count(F.lit(1)).alias("entry_count"),
        )
        .filter(F.col("entry_count") > 1)
    )


def throughput(entries: DataFrame) -> DataFrame:
    """Per (partition, broker hour): entries, bytes and strict-rule rejects."""
    rows = entries.withColumn("_bytes", F.coalesce(F.octet_length("msg_value"), F.lit(0)))
    judged = decode_payload(rows, STRICT, keep=[*ENTRY_KEY, "broker_ts", "_bytes"]).select(
        *ENTRY_KEY, "broker_ts", "_bytes", F.col("reason").isNotNull().alias("_invalid")
    )
    return (
        dedupe_entries(judged)
        .groupBy("kafka_partition", floor_to(F.col("broker_ts"), HOUR).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("entry_count"),
            F.sum("_bytes").cast("bigint").alias("total_bytes"),
            F.max("_bytes").cast("bigint").alias("max_bytes"),
            F.count(F.when(F.col("_invalid"), F.lit(1))).alias("invalid_strict"),
        )
    )


def unknown_ids(readings: DataFrame, dimension: DataFrame) -> DataFrame:
    """Ids with readings but no dimension row; the lookup join drops them."""
    per_id = readings.groupBy("id").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    return per_id.join(dimension.select("id"), on="id", how="left_anti")


# Plausible physical ranges of a reading; values outside are sensor faults
# (such as 850.0 or -273.15 sent by a failing probe).
TEMPERATURE_RANGE = (-90.0, 100.0)
HUMIDITY_RANGE = (0.0, 100.0)


def faults(
    readings: DataFrame,
    temperature_range: tuple[float, float] = TEMPERATURE_RANGE,
    humidity_range: tuple[float, float] = HUMIDITY_RANGE,
) -> DataFrame:
    """Per (id, UTC day): readings, readings outside the plausible ranges,
    their extreme temperatures and the first and last fault time."""
    t, h = F.col("temperature"), F.col("humidity")
    fault = (t < temperature_range[0]) | (t > temperature_range[1]) | (h < humidity_range[0]) | (h > humidity_range[1])
    marked = readings.select("id", "event_time", "temperature", F.coalesce(fault, F.lit(False)).alias("_fault"))
    at_fault = F.col("_fault")
    return marked.groupBy("id", utc_day(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.count(F.when(at_fault, F.lit(1))).alias("fault_count"),
        F.min(F.when(at_fault, t)).alias("min_fault_temperature"),
        F.max(F.when(at_fault, t)).alias("max_fault_temperature"),
        F.min(F.when(at_fault, F.col("event_time"))).alias("first_fault_time"),
        F.max(F.when(at_fault, F.col("event_time"))).alias("last_fault_time"),
    )


def sensor_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faulty readings per type and day among the readings the lookup job uses."""
    return faults(topic_readings(tables.topic(spark, data_dir), STRICT))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_delays(topic_readings(tables.topic(spark, data_dir), STRICT))


def partition_event_time_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    return partition_skew(topic_readings(tables.topic(spark, data_dir), STRICT))


def payload_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return schema_audit(tables.topic(spark, data_dir))


def retried_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return retries(tables.topic(spark, data_dir))


def topic_throughput_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return throughput(tables.topic(spark, data_dir))


def unknown_type_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return unknown_ids(topic_readings(tables.topic(spark, data_dir), STRICT), tables.device_types(spark, data_dir))
