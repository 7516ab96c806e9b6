"""Readers of the device-type dimension.

A reader is a function returning a fresh DataFrame of ``id, type_name``.
The streaming lookup job calls it for every micro-batch, so each window sees
the dimension as it is when the window is emitted; the snapshot job calls it
once and keeps a copy.

* ``jdbc_reader``: the database table, read through Spark's JDBC source.
  The declared key is not enforced, so duplicate ids are passed through.
* ``parquet_reader``: a Parquet folder, listed again on every call so new
  files are seen.

``only_keys`` narrows what a reader returns to the ids of one batch, so that a
table too large to read per batch is queried by key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas

DimensionReader = Callable[[], DataFrame]

#: Ids that one query to the dimension may list; some databases refuse more.
MOST_KEYS = 1000


def jdbc_options(
    url: str,
    table: str,
    user: str | None = None,
    password: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> dict[str, str]:
    """Options for ``spark.read.format("jdbc")``; credentials come from the caller."""
    options = {"url": url, "dbtable": table}
    if user is not None:
        options["user"] = user
    if password is not None:
        options["password"] = password
    if partition_column is not None:
        options.update(
            {
                "partitionColumn": partition_column,
                "lowerBound": str(lower_bound),
                "upperBound": str(upper_bound),
                "numPartitions": str(num_partitions),
            }
        )
    return options


def jdbc_reader(spark: SparkSession, options: dict[str, str]) -> DimensionReader:
    """A reader that queries the database table on every call."""

    def read() -> DataFrame:
        return spark.read.format("jdbc").options(**options).load().select("id", "type_name")

    return read


def parquet_reader(spark: SparkSession, path: str) -> DimensionReader:
    """A reader that lists and reads a Parquet folder on every call."""

    def read() -> DataFrame:
        return spark.read.schema(schemas.DEVICE_TYPE).parquet(path)

    return read


def only_keys(dimension: DataFrame, stats: DataFrame, most: int = MOST_KEYS) -> DataFrame:
    """The dimension's rows for the ids in ``stats``, filtered where they are stored.

    The ids become a filter that JDBC sources put into their query and Parquet
    scans use to skip row groups. Beyond ``most`` different ids only their range
    is filtered, so neither the driver nor the query grows with the batch.
    ``stats`` is run for this; cache it if it is costly.
    """
    ids = stats.where(F.col("id").isNotNull()).select("id").distinct()
    keys = [row.id for row in ids.limit(most + 1).collect()]
    if len(keys) <= most:
        return dimension.where(F.col("id").isin(keys))
    low, high = ids.agg(F.min("id"), F.max("id")).first()
    return dimension.where(F.col("id").between(low, high))
