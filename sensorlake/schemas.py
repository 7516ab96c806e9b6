"""Declared schemas of the sensor tables, payloads and results.

Schemas are fixed and passed explicitly; nothing is inferred from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One landed entry of the reading topic.
TOPIC_ENTRY = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
    ]
)

# A typed reading kept for backfills.
ARCHIVE_READING = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# A stored one-minute window accumulator built by one task.
WINDOW_PARTIAL = T.StructType(
    [
        T.StructField("partial_id", T.LongType()),
        T.StructField("task_index", T.IntegerType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("reading_count", T.LongType()),
        T.StructField("sum_temperature", T.DoubleType()),
        T.StructField("humidities", T.ArrayType(T.DoubleType())),
    ]
)

# One commit of a consumer group.
CONSUMER_COMMIT = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

# The device-type dimension; the key on id is declared but not enforced.
DEVICE_TYPE = T.StructType(
    [T.StructField("id", T.IntegerType()), T.StructField("type_name", T.StringType())]
)

# A change event of the dimension.
DEVICE_TYPE_CHANGE = T.StructType(
    [
        T.StructField("lsn", T.LongType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("op", T.StringType()),
        T.StructField("type_name", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)

# A parsed reading of the topic.
TOPIC_READING = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
    ]
)

# A published lookup result record.
LOOKUP_RESULT = T.StructType(
    [
        T.StructField("time", T.StringType()),
        T.StructField("type_name", T.StringType()),
        T.StructField("avg_temperature", T.DoubleType()),
        T.StructField("median_humidity", T.DoubleType()),
    ]
)

# A published snapshot result record.
SNAPSHOT_RESULT = T.StructType(
    [
        T.StructField("window_time", T.StringType()),
        T.StructField("type_name", T.StringType()),
        T.StructField("avg_temperature", T.DoubleType()),
        T.StructField("median_humidity", T.DoubleType()),
    ]
)
