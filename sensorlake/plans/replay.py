"""Recompute streaming results from the whole landed topic in one batch.

Unlike the stream, a replay has no watermark: every reading counts and every
window is output, including windows a stream would still hold open. Invalid
entries are written to a quarantine folder with their reason.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sensorlake import schemas
from sensorlake.operators.windows import HOUR
from sensorlake.plans.results import publish, topic_window_stats
from sensorlake.profiles import LOOKUP, SNAPSHOT, Profile
from sensorlake.session import output_dir
from sensorlake.sources import sinks, tables
from sensorlake.sources.topic import WINDOW_INPUT, decode_to_table, parsed_readings


@dataclass
class ReplayOutput:
    results: DataFrame
    results_path: str
    quarantine_path: str


def replay_results(entries: DataFrame, dimension: DataFrame, profile: Profile, window_seconds: int | None = None) -> DataFrame:
    """Results of ``profile`` from raw topic entries."""
    seconds = window_seconds or profile.window_seconds
    return results_from_readings(parsed_readings(entries, profile.rules, WINDOW_INPUT), dimension, profile, seconds)


def results_from_readings(readings: DataFrame, dimension: DataFrame, profile: Profile, seconds: int) -> DataFrame:
    """Results of ``profile`` from decoded topic readings (copies allowed)."""
    return publish(topic_window_stats(readings, seconds), dimension, profile)


def run_replay(
    spark: SparkSession,
    entries: DataFrame,
    dimension: DataFrame,
    profile: Profile,
    out: str,
    window_seconds: int | None = None,
) -> ReplayOutput:
    results_path = posixpath.join(out, "results")
    quarantine_path = posixpath.join(out, "quarantine")
    decoded = decode_to_table(entries, profile.rules, posixpath.join(out, "decoded"))
    sinks.write_table(decoded.quarantine, quarantine_path)
    seconds = window_seconds or profile.window_seconds
    sinks.write_json_records(results_from_readings(decoded.readings, dimension, profile, seconds), results_path)
    schema = schemas.LOOKUP_RESULT if profile.label == "time" else schemas.SNAPSHOT_RESULT
    return ReplayOutput(spark.read.schema(schema).json(results_path), results_path, quarantine_path)


def lookup_topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_replay(
        spark, tables.topic(spark, data_dir), tables.device_types(spark, data_dir), LOOKUP, output_dir(spark, "lookup_topic_replay")
    ).results


def snapshot_topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_replay(
        spark,
        tables.topic(spark, data_dir),
        tables.device_types(spark, data_dir),
        SNAPSHOT,
        output_dir(spark, "snapshot_topic_replay"),
    ).results


def hourly_lookup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup results with one-hour windows, for readings too sparse per minute."""
    return replay_results(tables.topic(spark, data_dir), tables.device_types(spark, data_dir), LOOKUP, HOUR)
