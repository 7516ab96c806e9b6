"""Jobs on consumer-group commits and topic completeness."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import offsets as ops
from sensorlake.operators.sequences import consecutive_pairs, range_bucket
from sensorlake.session import output_dir
from sensorlake.sources import sinks, tables

DEFAULT_GROUP = "analytics-lookup"


def offset_holes(entries: DataFrame, bucket_width: int = ops.OFFSET_BUCKET) -> DataFrame:
    """Holes between consecutive distinct offsets of each partition."""
    pairs = consecutive_pairs(
        entries.select("kafka_partition", "kafka_offset"),
        ["kafka_partition"],
        "kafka_offset",
        range_bucket(F.col("kafka_offset"), bucket_width),
    )
    return pairs.filter(F.col("next") - F.col("prev") > 1).select(
        "kafka_partition",
        F.col("prev").alias("after_offset"),
        F.col("next").alias("next_offset"),
        (F.col("next") - F.col("prev") - F.lit(1)).alias("missing"),
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return offset_holes(tables.topic(spark, data_dir))


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rewinds(tables.commits(spark, data_dir))


def consumer_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.lag_report(tables.commits(spark, data_dir), tables.topic(spark, data_dir))


def resume(
    spark: SparkSession,
    entries: DataFrame,
    commits: DataFrame,
    group_id: str,
    process: Callable[[DataFrame], DataFrame],
    commit_log: str,
) -> DataFrame:
    """Resume ``group_id`` from its committed positions.

    ``process`` receives the pending entries, writes them and returns what it
    wrote. Only then are the new positions, taken from the written entries,
    appended to ``commit_log``: a failure before that point replays the same
    entries, and entries that arrive meanwhile are left to the next run.
    """
    pending = ops.pending_entries(commits, entries, group_id)
    written = process(pending)
    ops.next_positions(written, group_id).write.mode("append").parquet(commit_log)
    return written


def resume_pending_messages(spark: SparkSession, data_dir: str, group_id: str = DEFAULT_GROUP) -> DataFrame:
    """Entries ``group_id`` must still read; written out, then committed."""
    out = output_dir(spark, "resume_pending_messages")
    pending_path = posixpath.join(out, "pending")

    def write_pending(pending: DataFrame) -> DataFrame:
        sinks.write_table(pending, pending_path)
        return spark.read.parquet(pending_path)

    return resume(
        spark,
        tables.topic(spark, data_dir),
        tables.commits(spark, data_dir),
        group_id,
        write_pending,
        posixpath.join(out, "commits"),
    )
