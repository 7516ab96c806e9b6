"""Seeded synthetic readings for load tests, generated in parallel.

Values are derived from a hash of the row number and the seed, not from
``rand``, so the same seed gives the same table however the rows are
partitioned. Defaults follow the sensor simulator: type ids 1-4,
temperature uniform on 15-32 and humidity uniform on 40-85 with two
decimals, one reading per second from ``start``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.timefmt import wire_time
from sensorlake.sources import sinks

_HASH_RANGE = 1_000_000


def _uniform(seed: int, salt: str, n: Column) -> Column:
    """Deterministic value in [0, 1) from the row number."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), n), F.lit(_HASH_RANGE)) / F.lit(float(_HASH_RANGE))


def synthetic_readings(
    spark: SparkSession,
    rows: int,
    seed: int = 42,
    start: dt.datetime = dt.datetime(2026, 6, 6, tzinfo=dt.timezone.utc),
    type_ids: int = 4,
    seconds_per_reading: float = 1.0,
    partitions: int | None = None,
) -> DataFrame:
    """``rows`` readings ``id, event_time, temperature, humidity``."""
    n = F.col("id")
    base = spark.range(0, rows, numPartitions=partitions or spark.sparkContext.defaultParallelism)
    start_micros = int(start.timestamp() * 1_000_000)
    return base.select(
        (F.floor(_uniform(seed, "id", n) * type_ids) + 1).cast("int").alias("id"),
        F.timestamp_micros(F.lit(start_micros) + (n * F.lit(int(seconds_per_reading * 1_000_000))).cast("long")).alias("event_time"),
        F.round(F.lit(15.0) + _uniform(seed, "temperature", n) * F.lit(17.0), 2).alias("temperature"),
        F.round(F.lit(40.0) + _uniform(seed, "humidity", n) * F.lit(45.0), 2).alias("humidity"),
    )


def synthetic_messages(readings: DataFrame) -> DataFrame:
    """Readings as keyless wire-format JSON messages (``key``, ``value``)."""
    wire = readings.select("id", wire_time(F.col("event_time")).alias("event_time"), "temperature", "humidity")
    return sinks.to_kafka_records(wire, sinks.json_record("id", "event_time", "temperature", "humidity"))
