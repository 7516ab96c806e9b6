"""Jobs over stored window accumulators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import compact, partials as ops
from sensorlake.operators.windows import DAY, HOUR
from sensorlake.session import output_dir
from sensorlake.sources import sinks, tables


def merge_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final one-minute statistics from the partials of parallel tasks."""
    return ops.merge_partials(tables.partials(spark, data_dir))


def rollup_partials_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hour statistics from one-minute partials, without the readings."""
    return ops.rollup_partials(tables.partials(spark, data_dir))


def rollup_partials_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-day statistics by way of an hourly store of compact partials.

    The store is what stays when the one-minute lists are deleted.
    """
    store = output_dir(spark, "compact-partials")
    sinks.write_table(compact.compact_partials(tables.partials(spark, data_dir), HOUR), store)
    return compact.compact_statistics(spark.read.parquet(store), DAY).withColumnsRenamed(
        {"window_start": "day_start", "window_end": "day_end"}
    )


def median_from_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, range and exact median of each stored humidity list."""
    return ops.finalise_partials(tables.partials(spark, data_dir))
