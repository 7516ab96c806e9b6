"""Readers for the landed sensor tables.

Every table is one Parquet dataset under a data folder; callers pass the
folder. Column selection and filters applied downstream reach the Parquet
scan (``ReadSchema`` / ``PushedFilters``), so readers do not project here.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sensorlake import schemas

TOPIC = "sensor_messages"
ARCHIVE = "reading_archive"
PARTIALS = "window_partials"
OFFSETS = "consumer_offsets"
DIMENSION = "device_types"
DIMENSION_LOG = "device_type_log"

_SCHEMAS = {
    TOPIC: schemas.TOPIC_ENTRY,
    ARCHIVE: schemas.ARCHIVE_READING,
    PARTIALS: schemas.WINDOW_PARTIAL,
    OFFSETS: schemas.CONSUMER_COMMIT,
    DIMENSION: schemas.DEVICE_TYPE,
    DIMENSION_LOG: schemas.DEVICE_TYPE_CHANGE,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference)."""
    reader = spark.read
    schema = _SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TOPIC)


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ARCHIVE)


def partials(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PARTIALS)


def commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OFFSETS)


def device_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DIMENSION)


def device_type_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DIMENSION_LOG)
