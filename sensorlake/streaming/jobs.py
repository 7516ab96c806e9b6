"""The streaming window jobs (lookup and snapshot profiles).

One entry point, :func:`start`, takes the profile, the topic source, the
watermark delay and the window size. The plan per micro-batch:

decode payloads -> quarantine rejects (own query, own folder)
-> watermark on event time -> drop copies of an entry (state kept until its
   window closes)
-> tumbling windows per id (append mode: each window is emitted once, when
   the watermark passes its end; readings of closed windows are dropped and
   counted by Spark as ``numRowsDroppedByWatermark``)
-> join type names -> JSON records.

Type names: the lookup profile reads the dimension afresh for every
micro-batch, so a window sees the table as it is when the window is emitted;
the snapshot profile reads it once at first start and keeps a copy in the
checkpoint folder, so restarts keep the same copy.

Output is written by ``foreachBatch`` into one folder per batch id, written
once (a replayed batch whose folder is complete is skipped), and progress is
checkpointed, so a restart after a stop neither loses nor repeats output.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake import schemas
from sensorlake.functions.payload import ordinary
from sensorlake.operators.apply import WindowFunction, apply_to_collected, collect_windows
from sensorlake.operators.windows import duration, window_aggregates
from sensorlake.plans.results import publish
from sensorlake.profiles import Profile, profile as resolve_profile
from sensorlake.session import output_dir
from sensorlake.sources import sinks, tables
from sensorlake.sources.dimension import DimensionReader, only_keys
from sensorlake.sources.topic import ENTRY_KEY, WINDOW_INPUT, decode_entries, rows_where


@dataclass
class StreamJob:
    results: StreamingQuery
    quarantine: StreamingQuery
    output: str

    def stop(self) -> None:
        self.results.stop()
        self.quarantine.stop()

    def process_all_available(self) -> None:
        self.results.processAllAvailable()
        self.quarantine.processAllAvailable()


def topic_file_stream(spark: SparkSession, folder: str, file_glob: str = "sensor_messages.parquet") -> DataFrame:
    """Stream landed topic entries from what ``file_glob`` names in ``folder``: files, or folders of files.

    The last letter is put as a pattern, because a stream takes a single file
    only where a pattern finds it.
    """
    pattern = file_glob if "*" in file_glob else f"{file_glob[:-1]}[{file_glob[-1]}]"
    return spark.readStream.schema(schemas.TOPIC_ENTRY).parquet(posixpath.join(folder, pattern))


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, group_prefix: str, starting: str = "latest") -> DataFrame:
    """Stream topic entries from Kafka with the landed-table column names."""
    raw = (
        spark.readStream.format("kafka")
        .options(**kafka_source_options(bootstrap_servers, topic, group_prefix, starting))
        .load()
    )
    return raw.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("topic"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def kafka_source_options(bootstrap_servers: str, topic: str, group_prefix: str, starting: str = "latest") -> dict[str, str]:
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting,
        "groupIdPrefix": group_prefix,
    }


def window_stream(entries: DataFrame, prof: Profile, delay_seconds: int, window_seconds: int) -> DataFrame:
    """Closed-window statistics of a stream of topic entries."""
    decoded = decode_entries(entries, prof.rules, keep=ENTRY_KEY)
    return closed_windows(rows_where(decoded, F.col("reason").isNull(), WINDOW_INPUT), delay_seconds, window_seconds)


def closed_windows(readings: DataFrame, delay_seconds: int, window_seconds: int) -> DataFrame:
    """Closed-window statistics of a stream of typed readings, copies of an entry counting once."""
    windowed = readings.withWatermark("event_time", duration(delay_seconds)).withColumn(
        "w", F.window(F.col("event_time"), duration(window_seconds))
    )
    # Copies of an entry share its window. Keying the dedupe on the window
    # makes its state expire, and a copy count as late, exactly when the
    # window closes, so a reading behind the watermark still counts while
    # its window is open.
    distinct = windowed.dropDuplicates([*ENTRY_KEY, "w"])
    return distinct.groupBy(F.col("id"), F.col("w")).agg(*window_aggregates()).select(
        "id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "avg_temperature", "median_humidity"
    )


def frozen_dimension(spark: SparkSession, read_dimension: DimensionReader, checkpoint: str) -> DimensionReader:
    """Read the dimension once and keep the copy beside the checkpoint."""
    copy = posixpath.join(checkpoint, "dimension_copy")
    if not sinks.completed(spark, copy):
        sinks.write_once(read_dimension().select("id", "type_name"), copy)
    frozen = spark.read.schema(schemas.DEVICE_TYPE).parquet(sinks.completed(spark, copy))
    return lambda: frozen


def start(
    spark: SparkSession,
    entries: DataFrame,
    read_dimension: DimensionReader,
    output: str,
    checkpoint: str,
    profile: str | Profile = "lookup",
    delay_seconds: int | None = None,
    window_seconds: int | None = None,
    trigger: dict | None = None,
    kafka_sink: dict[str, str] | None = None,
    dimension_by_key: bool = False,
) -> StreamJob:
    """Start the results and quarantine queries of one profile.

    Results go to ``output/results`` as JSON records, one folder per batch;
    with ``kafka_sink`` options (``kafka.bootstrap.servers``, ``topic``) they
    are published as keyless JSON messages instead. With ``dimension_by_key``
    each batch asks the dimension for its own ids only.
    """
    prof = resolve_profile(profile)
    delay = prof.delay_seconds if delay_seconds is None else delay_seconds
    size = prof.window_seconds if window_seconds is None else window_seconds
    dimension = frozen_dimension(spark, read_dimension, checkpoint) if prof.frozen_dimension else read_dimension
    stats = window_stream(entries, prof, delay, size)
    results_path = posixpath.join(output, "results")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if not dimension_by_key:
            write_records(publish(batch, dimension(), prof), batch_id)
            return
        # The ids and the results both read the batch; its windows are computed once.
        batch.persist()
        try:
            write_records(publish(batch, only_keys(dimension(), batch), prof), batch_id)
        finally:
            batch.unpersist()

    def write_records(records: DataFrame, batch_id: int) -> None:
        if kafka_sink:
            sinks.write_kafka(sinks.to_kafka_records(records, sinks.json_record(*records.columns)), kafka_sink)
            return
        sinks.write_once(records, posixpath.join(results_path, f"batch={batch_id}"), "json", sinks.JSON_NULLS)

    trig = trigger or {"availableNow": True}
    results = (
        stats.writeStream.outputMode("append")
        .option("checkpointLocation", posixpath.join(checkpoint, "results"))
        .foreachBatch(write_batch)
        .trigger(**trig)
        .start()
    )
    # Most payloads need no second parse to tell that they aren't rejected.
    doubtful = entries.where(~ordinary(F.col("msg_value")))
    rejected = rows_where(
        decode_entries(doubtful, prof.rules, keep_text=True),
        F.col("reason").isNotNull(),
        [*ENTRY_KEY, "reason", "msg_text"],
    ).withColumn("profile", F.lit(prof.rules.name))
    quarantine = (
        rejected.writeStream.outputMode("append")
        .format("parquet")
        .option("path", posixpath.join(output, "quarantine"))
        .option("checkpointLocation", posixpath.join(checkpoint, "quarantine"))
        .trigger(**trig)
        .start()
    )
    return StreamJob(results, quarantine, output)


def windowed_readings(entries: DataFrame, prof: Profile, delay_seconds: int, window_seconds: int) -> DataFrame:
    """Typed readings of a stream with their window ``w``, copies of an entry left out."""
    readings = rows_where(
        decode_entries(entries, prof.rules, keep=ENTRY_KEY),
        F.col("reason").isNull(),
        [*ENTRY_KEY, "id", "event_time", "temperature", "humidity"],
    )
    # The window carries the watermark; the reading time travels as a plain
    # copy, since a stateful operator allows a single event-time column.
    windowed = readings.withWatermark("event_time", duration(delay_seconds)).select(
        *ENTRY_KEY,
        "id",
        F.col("event_time").alias("_time", metadata={}),
        "temperature",
        "humidity",
        F.window(F.col("event_time"), duration(window_seconds)).alias("w"),
    )
    return windowed.dropDuplicates([*ENTRY_KEY, "w"]).withColumnRenamed("_time", "event_time")


def start_window_function(
    spark: SparkSession,
    entries: DataFrame,
    fn: WindowFunction,
    schema: str,
    output: str,
    checkpoint: str,
    profile: str | Profile = "lookup",
    delay_seconds: int | None = None,
    window_seconds: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Run a caller's window function on every window of the stream once the
    watermark closes it; results go to ``output`` as Parquet, one folder per
    batch id, written once."""
    prof = resolve_profile(profile)
    delay = prof.delay_seconds if delay_seconds is None else delay_seconds
    size = prof.window_seconds if window_seconds is None else window_seconds
    collected = collect_windows(windowed_readings(entries, prof, delay, size), window_column="w")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.write_once(apply_to_collected(batch, fn, schema), posixpath.join(output, f"batch={batch_id}"))

    return (
        collected.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_results(spark: SparkSession, output: str, profile: str | Profile = "lookup") -> DataFrame:
    prof = resolve_profile(profile)
    schema = schemas.LOOKUP_RESULT if prof.label == "time" else schemas.SNAPSHOT_RESULT
    parts = sinks.completed_parts(spark, posixpath.join(output, "results"))
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(list(parts.values())).select(*schema.fieldNames())


def run_available(spark: SparkSession, data_dir: str, profile: str | Profile) -> DataFrame:
    """Run a profile's stream over the landed topic until all available
    entries are processed, and return the published results."""
    prof = resolve_profile(profile)
    out = output_dir(spark, f"{prof.name}_stream")
    job = start(
        spark,
        topic_file_stream(spark, data_dir),
        lambda: tables.device_types(spark, data_dir),
        posixpath.join(out, "output"),
        posixpath.join(out, "checkpoint"),
        prof,
    )
    job.results.awaitTermination()
    job.quarantine.awaitTermination()
    return read_results(spark, posixpath.join(out, "output"), prof)


def lookup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_available(spark, data_dir, "lookup")


def snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_available(spark, data_dir, "snapshot")
