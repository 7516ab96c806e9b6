"""Jobs over the typed reading archive (and, for the daily summary, the topic).

* ``archive_dedupe``: drop resent readings before a backfill.
* ``reading_gaps``: periods in which a device type sent nothing.
* ``approx_window_median`` / ``approx_daily_quantiles``: rank-bounded
  quantile sketches for groups too large for exact medians.
* ``daily_type_summary``: per type and UTC day over archive and topic.
* ``window_value_lists``: sorted value lists per window.
* ``window_apply``: a caller's function over each window's readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.payload import LENIENT
from sensorlake.functions.timefmt import utc_day
from sensorlake.operators import apply as window_functions
from sensorlake.operators.exact_sum import exact_mean
from sensorlake.operators.partials import window_value_lists as value_lists
from sensorlake.operators.sequences import consecutive_pairs, range_bucket
from sensorlake.operators.windows import HOUR
from sensorlake.session import output_dir
from sensorlake.sources import sinks, tables
from sensorlake.sources.topic import dedupe_entries, parsed_readings

# Relative rank error of the quantile sketches (1 / accuracy).
SKETCH_ACCURACY = 1000
READING_FIELDS = ["id", "event_time", "temperature", "humidity"]


def dedupe_readings(archive: DataFrame) -> DataFrame:
    """One row per distinct reading (id, event_time, temperature, humidity;
    nulls match nulls): the earliest copy by ``seq`` and the copy count.

    ``min`` of a struct led by ``seq`` and ``count`` both merge map-side, so a
    reading resent a huge number of times costs no more than any other.
    """
    grouped = archive.groupBy(*READING_FIELDS).agg(
        F.min(F.struct("seq", "id", "event_time", "temperature", "humidity", "received_at")).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
    )
    return grouped.select("_first.*", "copies")


def archive_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated archive as a table and return it."""
    path = output_dir(spark, "archive_dedupe")
    sinks.write_table(dedupe_readings(tables.archive(spark, data_dir)), path)
    return spark.read.parquet(path)


def gaps(archive: DataFrame, gap_seconds: int = 900, bucket_seconds: int = 86_400) -> DataFrame:
    """Consecutive distinct event times of an id more than ``gap_seconds`` apart."""
    times = archive.filter(F.col("id").isNotNull() & F.col("event_time").isNotNull()).select(
        "id", F.unix_micros("event_time").alias("_t")
    )
    pairs = consecutive_pairs(times, ["id"], "_t", range_bucket(F.col("_t"), bucket_seconds * 1_000_000))
    return pairs.filter(F.col("next") - F.col("prev") > F.lit(gap_seconds * 1_000_000)).select(
        "id",
        F.timestamp_micros("prev").alias("gap_start"),
        F.timestamp_micros("next").alias("gap_end"),
        ((F.col("next") - F.col("prev")) / F.lit(1_000_000)).cast("bigint").alias("gap_seconds"),
    )


def reading_gaps(spark: SparkSession, data_dir: str, gap_seconds: int = 900) -> DataFrame:
    return gaps(tables.archive(spark, data_dir), gap_seconds)


def approx_window_median(spark: SparkSession, data_dir: str, window_seconds: int = HOUR) -> DataFrame:
    """Hourly approximate median humidity per id, rank error under 0.1 %."""
    archive = tables.archive(spark, data_dir).filter(F.col("event_time").isNotNull() & F.col("humidity").isNotNull())
    w = F.window("event_time", f"{window_seconds} seconds")
    return archive.groupBy(F.col("id"), w.alias("w")).agg(
        F.count("humidity").alias("humidity_count"),
        F.percentile_approx("humidity", 0.5, SKETCH_ACCURACY).alias("approx_median_humidity"),
    ).select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "humidity_count", "approx_median_humidity")


def approx_daily_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """5th, 50th and 95th percentile temperature per id and UTC day."""
    archive = tables.archive(spark, data_dir).filter(F.col("event_time").isNotNull() & F.col("temperature").isNotNull())
    q = F.percentile_approx("temperature", [0.05, 0.5, 0.95], SKETCH_ACCURACY)
    return (
        archive.groupBy(F.col("id"), utc_day(F.col("event_time")).alias("day"))
        .agg(F.count("temperature").alias("temperature_count"), q.alias("_q"))
        .select(
            "id",
            "day",
            "temperature_count",
            F.col("_q")[0].alias("p05"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p95"),
        )
    )


def daily_summary(archive: DataFrame, entries: DataFrame) -> DataFrame:
    """Per (id, UTC day) over archive rows and lenient topic readings.

    Topic copies (same partition and offset) count once; archive rows all
    count. The day groups are coarse, so aggregation relies on map-side
    partial aggregates, never on collecting a day's readings.
    """
    parsed = parsed_readings(entries, LENIENT, ["kafka_partition", "kafka_offset", *READING_FIELDS])
    topic = dedupe_entries(parsed).select(*READING_FIELDS)
    readings = archive.select(*READING_FIELDS).unionByName(topic).filter(F.col("event_time").isNotNull())
    return readings.groupBy(F.col("id"), utc_day(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.count("temperature").alias("temperature_count"),
        exact_mean(F.col("temperature")).alias("avg_temperature"),
        F.median("humidity").alias("median_humidity"),
    )


def daily_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_summary(tables.archive(spark, data_dir), tables.topic(spark, data_dir))


def window_value_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_lists(tables.archive(spark, data_dir))


def window_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default per-window function over every archived window."""
    return window_functions.apply_to_windows(
        tables.archive(spark, data_dir), window_functions.window_profile, window_functions.WINDOW_PROFILE_SCHEMA
    )

