"""Batch jobs over the typed reading archive.

* ``window_metrics``: unrounded per-(id, minute) statistics.
* ``lookup_backfill`` / ``snapshot_backfill``: the streaming results
  recomputed for every archived window; rows without an event time are
  counted and set aside, results are written as JSON records.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.operators.windows import MINUTE, window_stats, zero_defaults
from sensorlake.plans.results import publish
from sensorlake.profiles import LOOKUP, SNAPSHOT, Profile
from sensorlake.session import output_dir
from sensorlake.sources import sinks, tables


@dataclass
class BackfillOutput:
    results: DataFrame
    results_path: str
    set_aside_path: str
    set_aside_rows: int


def window_metrics(spark: SparkSession, data_dir: str, window_seconds: int = MINUTE) -> DataFrame:
    """Per (id, window): reading_count, temperature_count, avg_temperature,
    median_humidity over all archived readings, unrounded."""
    return window_stats(tables.archive(spark, data_dir), window_seconds)


def backfill_results(archive: DataFrame, dimension: DataFrame, profile: Profile) -> DataFrame:
    """Result records of ``profile`` for every window of an archive."""
    readings = archive.filter(F.col("event_time").isNotNull())
    if profile.zero_defaults:
        readings = zero_defaults(readings)
    stats = window_stats(readings, profile.window_seconds)
    return publish(stats, dimension, profile)


def run_backfill(spark: SparkSession, archive: DataFrame, dimension: DataFrame, profile: Profile, out: str) -> BackfillOutput:
    """Write results as JSON records under ``out/results`` and archive rows
    without an event time under ``out/no_event_time``."""
    results_path = posixpath.join(out, "results")
    set_aside_path = posixpath.join(out, "no_event_time")
    sinks.write_table(archive.filter(F.col("event_time").isNull()), set_aside_path)
    set_aside_rows = spark.read.parquet(set_aside_path).count()
    sinks.write_json_records(backfill_results(archive, dimension, profile), results_path)
    schema = schemas.LOOKUP_RESULT if profile.label == "time" else schemas.SNAPSHOT_RESULT
    results = spark.read.schema(schema).json(results_path)
    return BackfillOutput(results, results_path, set_aside_path, set_aside_rows)


def lookup_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_backfill(
        spark, tables.archive(spark, data_dir), tables.device_types(spark, data_dir), LOOKUP, output_dir(spark, "lookup_backfill")
    )
    return out.results


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_backfill(
        spark,
        tables.archive(spark, data_dir),
        tables.device_types(spark, data_dir),
        SNAPSHOT,
        output_dir(spark, "snapshot_backfill"),
    )
    return out.results
