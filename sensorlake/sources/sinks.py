"""Result sinks: JSON records, message folders and tables.

Nulls are always written out as JSON ``null``; Spark's JSON writer omits
null fields unless told otherwise.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

JSON_NULLS = {"ignoreNullFields": "false"}
# Marks an attempt whose files are all in place; readers of folders skip names that start with "_".
COMPLETE = "_COMPLETE"


def json_record(*columns: str) -> Column:
    """One JSON object per row holding ``columns``, nulls written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), JSON_NULLS)


def _glob(spark: SparkSession, pattern: str) -> list[str]:
    """Folders of the marker files that ``pattern`` finds, in order of their names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def exists(spark: SparkSession, path: str) -> bool:
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def completed(spark: SparkSession, path: str) -> str | None:
    """The folder that holds the completed write of ``path``, if there is one."""
    return next(iter(_glob(spark, posixpath.join(path, "attempt=*", COMPLETE))), None)


def completed_parts(spark: SparkSession, root: str) -> dict[str, str]:
    """For every folder in ``root`` with a completed write, its name and where the rows are."""
    parts: dict[str, str] = {}
    for found in _glob(spark, posixpath.join(root, "*", "attempt=*", COMPLETE)):
        parts.setdefault(found.split("/")[-2], found)
    return parts


def write_once(
    df: DataFrame, path: str, fmt: str = "parquet", options: dict[str, str] | None = None, partition_by: str | None = None
) -> None:
    """Write ``df`` below ``path`` unless a completed write is already there.

    Used where a write may be replayed (a micro-batch after a restart, a
    dimension version). Every attempt has a folder of its own and is marked
    when all its files are in place, so what a crash left behind is neither
    read nor removed; readers go through ``completed`` or ``completed_parts``.
    """
    spark = df.sparkSession
    if completed(spark, path):
        return
    attempt = posixpath.join(path, f"attempt={uuid.uuid4().hex}")
    writer = df.write.options(**(options or {})).format(fmt)
    (writer.partitionBy(partition_by) if partition_by else writer).save(attempt)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(attempt, COMPLETE)
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, False).close()


def write_json_records(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines to a folder, nulls kept."""
    df.write.mode("errorifexists").options(**JSON_NULLS).json(path)


def write_messages(df: DataFrame, path: str, value_col: str = "msg_value") -> None:
    """Write message values as a folder of text files, one message per line."""
    df.select(F.col(value_col).cast("string").alias("value")).write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def write_kafka(records: DataFrame, options: dict[str, str]) -> None:
    """Publish ``key``/``value`` rows to Kafka (at least once)."""
    records.write.format("kafka").options(**options).save()


def to_kafka_records(df: DataFrame, value: Column) -> DataFrame:
    """Shape rows for the Kafka sink: a null key and a string value."""
    return df.select(F.lit(None).cast("binary").alias("key"), value.cast("string").alias("value"))
