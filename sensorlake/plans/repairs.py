"""Jobs that make good what an outage or a crash left missing or wrong."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.enrich import enrich
from sensorlake.operators.windows import MINUTE, add_window, window_aggregates
from sensorlake.plans.results import records
from sensorlake.profiles import LOOKUP
from sensorlake.session import output_dir
from sensorlake.sources import sinks, tables
from sensorlake.sources.topic import READING_COLUMNS, dedupe_entries, parsed_readings

STOPPED_AT = dt.datetime(2026, 6, 6, 10, tzinfo=dt.timezone.utc)
RESTARTED_AT = dt.datetime(2026, 6, 6, 11, tzinfo=dt.timezone.utc)

BATCH = ["seq_from", "seq_to"]
PARTIAL_KEY = [*BATCH, "id", "window_start", "window_end"]


def missed_windows(entries: DataFrame, stopped_at: dt.datetime, restarted_at: dt.datetime, path: str) -> DataFrame:
    """Windows of the topic that no run of the lookup job published in full.

    The first run read the entries before ``stopped_at``, the second those from
    ``restarted_at`` on; each published the windows that its own newest event
    time, less the allowed delay, had passed. Windows that the second run still
    holds open are left to it. The statistics of all windows are written to
    ``path`` first, so the topic is decoded once.
    """
    spark = entries.sparkSession
    runs = {1: F.col("broker_ts") < F.lit(stopped_at), 2: F.col("broker_ts") >= F.lit(restarted_at)}
    readings = dedupe_entries(add_window(parsed_readings(entries, LOOKUP.rules, READING_COLUMNS), LOOKUP.window_seconds))
    seen = [F.count_if(read).alias(f"read_{run}") for run, read in runs.items()]
    newest = [F.max(F.when(read, F.col("event_time"))).alias(f"newest_{run}") for run, read in runs.items()]
    sinks.write_table(readings.groupBy("id", "window_end").agg(*window_aggregates(), *seen, *newest), path)
    stats = spark.read.parquet(path)
    delay = LOOKUP.delay_seconds * 1_000_000
    marks = stats.agg(*(F.unix_micros(F.max(f"newest_{run}")) - delay for run in runs)).first()
    passed = {run: F.col("window_end") <= F.timestamp_micros(F.lit(mark).cast("long")) for run, mark in zip(runs, marks)}

    def published(run: int) -> Column:
        return F.coalesce((F.col(f"read_{run}") > 0) & passed[run], F.lit(False))

    whole = [published(run) & (F.col(f"read_{run}") == F.col("reading_count")) for run in runs]
    times = (published(1).cast("int") + published(2).cast("int")).alias("published_runs")
    return stats.where(passed[2] & ~whole[0] & ~whole[1]).select(
        "id", "window_end", times, "reading_count", "avg_temperature", "median_humidity"
    )


def outage_backfill(
    spark: SparkSession, data_dir: str, stopped_at: dt.datetime = STOPPED_AT, restarted_at: dt.datetime = RESTARTED_AT
) -> DataFrame:
    """Results that the lookup job never published, or published incomplete, because
    it lost its progress and restarted at the newest entries; also published as JSON records."""
    out = output_dir(spark, "outage_backfill")
    missed = missed_windows(tables.topic(spark, data_dir), stopped_at, restarted_at, posixpath.join(out, "windows"))
    named = enrich(missed, tables.device_types(spark, data_dir), LOOKUP.join).select(
        "id", "window_end", "type_name", "published_runs", "reading_count", "avg_temperature", "median_humidity"
    )
    sinks.write_table(named, posixpath.join(out, "backfill"))
    written = spark.read.schema(named.schema).parquet(posixpath.join(out, "backfill"))
    sinks.write_json_records(records(written, LOOKUP), posixpath.join(out, "results"))
    return written


def batch_readings(archive: DataFrame, batches: DataFrame) -> DataFrame:
    """Archive rows with an event time, once for each batch whose sequence numbers hold them.

    Both sides meet on sections of the sequence as long as the average batch, so
    the join has an equality to shuffle on, and batches of any length take at
    most two sections each on average.
    """
    length = F.col("seq_to") - F.col("seq_from") + 1
    section = batches.agg(F.ceil(F.avg(F.greatest(length, F.lit(1))))).first()[0] or 1

    def number(seq: str) -> Column:
        return F.floor(F.col(seq) / section)

    spread = batches.where(length > 0).withColumn("section", F.explode(F.sequence(number("seq_from"), number("seq_to"))))
    rows = archive.where(F.col("event_time").isNotNull()).withColumn("section", number("seq"))
    return rows.join(spread, "section").where(F.col("seq").between(F.col("seq_from"), F.col("seq_to"))).drop("section")


def repaired_partials(stored: DataFrame, archive: DataFrame) -> DataFrame:
    """What the store of archive partials should hold, and how each row compares with it.

    One row per batch, id (null is a group of its own) and one-minute window.
    ``kept_partial`` is the stored partial that already holds the right values.
    """
    readings = add_window(batch_readings(archive, stored.select(*BATCH).distinct()), MINUTE)
    in_order = F.sort_array(F.collect_list(F.struct("seq", "humidity")))
    right = readings.groupBy(*PARTIAL_KEY).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.coalesce(F.sum("temperature"), F.lit(0.0)).alias("sum_temperature"),
        F.transform(in_order, lambda r: r["humidity"]).alias("humidities"),
    )
    # Copies of a partial are counted before they meet, so a group holds different values only.
    values = ["reading_count", "sum_temperature", "humidities"]
    copies = stored.groupBy(*PARTIAL_KEY, *values).agg(F.count(F.lit(1)).alias("copies"), F.min("partial_id").alias("partial_id"))
    versions = copies.groupBy(*PARTIAL_KEY).agg(
        F.sum("copies").alias("stored_count"), F.collect_list(F.struct(*values, "partial_id")).alias("versions")
    )
    versions = versions.select(F.struct(*PARTIAL_KEY).alias("key"), "stored_count", "versions")

    def holds(version: Column) -> Column:
        return (
            (version["reading_count"] == F.col("reading_count"))
            & version["humidities"].eqNullSafe(F.col("humidities"))
            & (F.abs(version["sum_temperature"] - F.col("sum_temperature")) <= 1e-3)
        )

    kept = F.array_min(F.transform(F.filter("versions", holds), lambda version: version["partial_id"]))
    both = right.join(versions, F.struct(*PARTIAL_KEY).eqNullSafe(F.col("key")), "left").withColumn("kept_partial", kept)
    action = F.when(F.col("stored_count").isNull(), "added").when(F.col("kept_partial").isNotNull(), "kept").otherwise("replaced")
    count = F.coalesce("stored_count", F.lit(0)).cast("long").alias("stored_count")
    return both.select(*PARTIAL_KEY, *values, count, action.alias("action"), "kept_partial")


def removed_partials(stored: DataFrame, repaired: DataFrame) -> DataFrame:
    """Ids of stored partials that the repaired store does without: repeated, outdated, or without readings."""
    kept = repaired.where(F.col("kept_partial").isNotNull()).select(F.col("kept_partial").alias("partial_id"))
    return stored.select("partial_id").join(kept, "partial_id", "left_anti")


def archive_partials_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repaired store of archive partials, written as a table, with the removed partials listed beside it."""
    out = output_dir(spark, "archive_partials_repair")
    stored = tables.read_table(spark, data_dir, "archive_partials")
    sinks.write_table(repaired_partials(stored, tables.archive(spark, data_dir)), posixpath.join(out, "partials"))
    repaired = spark.read.parquet(posixpath.join(out, "partials"))
    sinks.write_table(removed_partials(stored, repaired), posixpath.join(out, "removed"))
    return repaired.drop("kept_partial")
