"""Late data, corrections and micro-batch replays of the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.payload import STRICT
from sensorlake.functions.timefmt import floor_to
from sensorlake.operators import lateness, microbatch
from sensorlake.operators.windows import HOUR
from sensorlake.session import output_dir
from sensorlake.sources import sinks, tables
from sensorlake.sources.topic import parsed_readings


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each strict reading with the watermark it met, late at 5 s and 0 s."""
    marked = lateness.mark_late(parsed_readings(tables.topic(spark, data_dir), STRICT), delays=(5, 0))
    return marked.select("kafka_partition", "kafka_offset", "event_time", "window_end", "prior_max", "late_5s", "late_0s")


def late_corrections(spark: SparkSession, data_dir: str, delay_seconds: int = 5) -> DataFrame:
    """Windows that lost late readings: emitted result next to the full one."""
    marked = lateness.mark_late(parsed_readings(tables.topic(spark, data_dir), STRICT), delays=(delay_seconds,))
    path = output_dir(spark, "late_corrections")
    sinks.write_table(marked.select("id", "window_end", "temperature", "humidity", f"late_{delay_seconds}s"), path)
    return lateness.window_corrections(spark.read.parquet(path), delay_seconds)


# Watermark delays compared by the tuning report, in seconds.
CANDIDATE_DELAYS = (0, 5, 30, 60)


def delay_tuning(readings: DataFrame, delays=CANDIDATE_DELAYS) -> DataFrame:
    """Per broker hour: readings, and readings each candidate delay would drop."""
    marked = lateness.mark_late(readings, delays=delays)
    return marked.groupBy(floor_to(F.col("broker_ts"), HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("reading_count"),
        *[F.count(F.when(F.col(f"late_{d}s"), F.lit(1))).alias(f"late_{d}s") for d in delays],
    )


def late_delay_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many strict readings each candidate watermark delay would drop,
    per broker hour, to choose the delay by measured loss."""
    return delay_tuning(parsed_readings(tables.topic(spark, data_dir), STRICT))


def microbatch_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows each ten-second micro-batch closes, with lookup metrics."""
    return microbatch.replay(parsed_readings(tables.topic(spark, data_dir), STRICT)).windows


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch: watermark before and after, rows taken and dropped,
    windows closed."""
    return microbatch.replay(parsed_readings(tables.topic(spark, data_dir), STRICT)).batches
