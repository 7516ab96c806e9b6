"""Loading a topic run by run, each run starting where the one before committed.

A run notes where it starts, stores the entries it reads as one write with a marker, typed readings
beside rejects with their reason, and only then commits positions taken from
what is stored. A run that is repeated after a crash in between finds its write
complete and commits the same positions; one that crashed before leaves nothing
that is read.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import offsets as ops
from sensorlake.plans.consumer_jobs import DEFAULT_GROUP
from sensorlake.session import output_dir
from sensorlake.sources import sinks, tables
from sensorlake.sources.topic import ENTRY_KEY, READING_COLUMNS, decode_entries

FIRST_UNTIL = dt.datetime(2026, 6, 7, 12, tzinfo=dt.timezone.utc)
STORED = "kafka_partition int, kafka_offset long, broker_ts timestamp, id int, event_time timestamp, temperature double, humidity double, reason string, msg_text string"
POSITIONS = "run int, kafka_partition int, from_offset long, entries long, readings long, committed_offset long"


def first_positions(entries: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """(kafka_partition, from_offset) where a group without stored positions starts: its last commit, else the end of the log."""
    held = ops.positions(commits.where(F.col("group_id") == group_id)).select("kafka_partition", F.col("committed_offset").alias("held"))
    ends = entries.groupBy("kafka_partition").agg((F.max("kafka_offset") + 1).alias("end"))
    return ends.join(held, "kafka_partition", "full").select("kafka_partition", F.coalesce("held", "end").alias("from_offset"))


def stored_positions(spark: SparkSession, store: str) -> DataFrame:
    """All committed positions, one row per run and partition."""
    runs = sinks.completed_parts(spark, posixpath.join(store, "positions"))
    return spark.read.schema(POSITIONS).parquet(*runs.values()) if runs else spark.createDataFrame([], POSITIONS)


def stored_readings(spark: SparkSession, store: str, rejected: bool = False) -> DataFrame:
    """The readings table that all runs have appended to, or the rejected entries."""
    runs = sinks.completed_parts(spark, posixpath.join(store, "entries"))
    rows = spark.read.schema(STORED).parquet(*runs.values()) if runs else spark.createDataFrame([], STORED)
    return rows.where("reason is not null").select(*ENTRY_KEY, "reason", "msg_text") if rejected else rows.where("reason is null").select(*READING_COLUMNS)


def store_entries(seen: DataFrame, start: DataFrame, store: str, run: int) -> None:
    """Write the entries of ``seen`` from the positions in ``start`` on, each once."""
    unread = seen.join(start, "kafka_partition").where(F.col("kafka_offset") >= F.col("from_offset"))
    decoded = decode_entries(unread, "strict", keep_text=True)
    sinks.write_once(decoded.dropDuplicates(ENTRY_KEY), posixpath.join(store, "entries", f"run={run}"))


def commit_positions(spark: SparkSession, partitions: DataFrame, start: DataFrame, store: str, run: int) -> None:
    """Record where the next run starts, going by the entries that ``run`` has stored."""
    stored = spark.read.schema(STORED).parquet(sinks.completed(spark, posixpath.join(store, "entries", f"run={run}")))
    read = stored.groupBy("kafka_partition").agg(
        F.count("*").alias("entries"), F.count_if(F.col("reason").isNull()).alias("readings"), (F.max("kafka_offset") + 1).alias("next")
    )
    rows = partitions.join(start, "kafka_partition", "left").join(read, "kafka_partition", "left").withColumn("from_offset", F.coalesce("from_offset", F.lit(0)))
    committed = rows.select(
        F.lit(run).alias("run"),
        "kafka_partition",
        F.col("from_offset").cast("long").alias("from_offset"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("entries", "readings")),
        F.coalesce("next", "from_offset").cast("long").alias("committed_offset"),
    )
    sinks.write_once(committed, posixpath.join(store, "positions", f"run={run}"))


def load_run(spark: SparkSession, seen: DataFrame, partitions: DataFrame, commits: DataFrame, store: str, run: int, group_id: str = DEFAULT_GROUP) -> None:
    """Load what ``group_id`` has not read of ``seen`` into ``store``, starting where run ``run - 1`` committed.

    ``partitions`` lists the topic's partitions; those that the group never
    committed start at the end of what the first run sees.
    """
    before = sinks.completed(spark, posixpath.join(store, "positions", f"run={run - 1}"))
    if before:
        start = spark.read.schema(POSITIONS).parquet(before).select("kafka_partition", F.col("committed_offset").alias("from_offset"))
    else:
        start = first_positions(seen, commits, group_id)
    # A partition that is in neither table starts at 0.
    start = partitions.join(start, "kafka_partition", "left").select("kafka_partition", F.coalesce("from_offset", F.lit(0)).alias("from_offset"))
    # Stored first: a run that is repeated starts where it did, though the log may have grown.
    path = posixpath.join(store, "starts", f"run={run}")
    sinks.write_once(start, path)
    start = spark.read.schema("kafka_partition int, from_offset long").parquet(sinks.completed(spark, path))
    store_entries(seen, start, store, run)
    commit_positions(spark, partitions, start, store, run)


def incremental_ingest(spark: SparkSession, data_dir: str, group_id: str = DEFAULT_GROUP, first_until: dt.datetime = FIRST_UNTIL) -> DataFrame:
    """Load the topic in two runs, the first seeing what the broker had before ``first_until``; lists what each run read and committed."""
    topic, commits = tables.topic(spark, data_dir), tables.commits(spark, data_dir)
    partitions = topic.select("kafka_partition").distinct()
    store = output_dir(spark, "incremental_ingest")
    for run, seen in enumerate((topic.where(F.col("broker_ts") < F.lit(first_until)), topic), 1):
        load_run(spark, seen, partitions, commits, store, run, group_id)
    return stored_positions(spark, store)
