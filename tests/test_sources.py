"""Sources and sinks: dimension readers, Kafka shapes, synthetic readings."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from sensorlake.sources import dimension, sinks, synthetic
from sensorlake.streaming import jobs


def test_synthetic_readings_do_not_depend_on_partitioning(spark):
    a = synthetic.synthetic_readings(spark, 5000, seed=7, partitions=2)
    b = synthetic.synthetic_readings(spark, 5000, seed=7, partitions=7)
    assert sorted(a.collect()) == sorted(b.collect())
    stats = a.agg(
        F.min("id"), F.max("id"), F.min("temperature"), F.max("temperature"), F.min("humidity"), F.max("humidity"),
        F.count_distinct("event_time"),
    ).first()
    assert (stats[0], stats[1]) == (1, 4)
    assert 15.0 <= stats[2] and stats[3] <= 32.0
    assert 40.0 <= stats[4] and stats[5] <= 85.0
    assert stats[6] == 5000
    assert a.filter(F.round("temperature", 2) != F.col("temperature")).count() == 0


def test_synthetic_messages_are_wire_format(spark):
    msgs = synthetic.synthetic_messages(synthetic.synthetic_readings(spark, 10, seed=1)).collect()
    assert all(m.key is None for m in msgs)
    first = json.loads(msgs[0].value)
    assert set(first) == {"id", "event_time", "temperature", "humidity"}
    assert first["event_time"] == "2026-06-06 00:00:00"


def test_parquet_reader_sees_new_files(spark, scratch_dir):
    path = os.path.join(scratch_dir, "types")
    spark.createDataFrame([(1, "a")], "id int, type_name string").write.parquet(path)
    read = dimension.parquet_reader(spark, path)
    assert read().count() == 1
    spark.createDataFrame([(2, "b")], "id int, type_name string").write.mode("append").parquet(path)
    assert read().count() == 2


def test_jdbc_options():
    # Made-up URL and credentials for the test.
    opts = dimension.jdbc_options(
        "jdbc:postgresql://db:5432/iot", "iot_device_types", user="u", password="p",
        partition_column="id", lower_bound=0, upper_bound=100, num_partitions=4,
    )
    assert opts == {
        "url": "jdbc:postgresql://db:5432/iot",
        "dbtable": "iot_device_types",
        "user": "u",
        "password": "p",
        "partitionColumn": "id",
        "lowerBound": "0",
        "upperBound": "100",
        "numPartitions": "4",
    }


def test_kafka_shapes(spark):
    assert jobs.kafka_source_options("b:9092", "sensor-readings", "analytics") == {
        "kafka.bootstrap.servers": "b:9092",
        "subscribe": "sensor-readings",
        "startingOffsets": "latest",
        "groupIdPrefix": "analytics",
    }
    rows = spark.createDataFrame([("15:06", None, 1.0, 2.0)], "time string, type_name string, avg_temperature double, median_humidity double")
    records = sinks.to_kafka_records(rows, sinks.json_record(*rows.columns))
    assert records.columns == ["key", "value"]
    r = records.first()
    assert r.key is None
    assert json.loads(r.value) == {"time": "15:06", "type_name": None, "avg_temperature": 1.0, "median_humidity": 2.0}


def test_outputs_go_under_the_checkpoint_folder(spark):
    from sensorlake.session import output_dir, work_root

    root = work_root(spark)
    assert root.rstrip("/").split("/")[-2] == "checkpoints"
    first, second = output_dir(spark, "job"), output_dir(spark, "job")
    assert first.startswith(root) and second.startswith(root) and first != second


def test_write_once_keeps_a_completed_write(spark, scratch_dir):
    path = os.path.join(scratch_dir, "batch=3")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id int, type_name string")
    sinks.write_once(first, path)
    sinks.write_once(spark.createDataFrame([(9, "z")], "id int, type_name string"), path)
    assert sorted(tuple(r) for r in spark.read.parquet(sinks.completed(spark, path)).collect()) == [(1, "a"), (2, "b")]


def test_write_once_ignores_what_a_crash_left(spark, scratch_dir):
    root = os.path.join(scratch_dir, "results")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id int, type_name string")
    # An attempt that stopped after some files were visible, made up here.
    rows.write.parquet(os.path.join(root, "batch=3", "attempt=0"))
    assert sinks.completed_parts(spark, root) == {}
    sinks.write_once(rows, os.path.join(root, "batch=3"))
    parts = sinks.completed_parts(spark, root)
    assert list(parts) == ["batch=3"] and spark.read.parquet(*parts.values()).count() == 2


def test_dimension_is_filtered_by_the_keys_of_a_batch(spark, scratch_dir):
    path = os.path.join(scratch_dir, "dimension")
    spark.range(100).selectExpr("cast(id AS int) AS id", "concat('type ', id) AS type_name").write.parquet(path)
    stats = spark.createDataFrame([(3,), (3,), (50,), (None,), (777,)], "id int")
    read = dimension.parquet_reader(spark, path)

    def scan_filters(df):
        return next(line for line in df._jdf.queryExecution().toString().splitlines() if "PushedFilters" in line)

    few = dimension.only_keys(read(), stats)
    assert sorted(r.id for r in few.collect()) == [3, 50]
    assert "In(id, [" in scan_filters(few)
    many = dimension.only_keys(read(), stats, most=2)
    assert sorted(r.id for r in many.collect()) == list(range(3, 100))
    assert "GreaterThanOrEqual(id,3)" in scan_filters(many)
    assert dimension.only_keys(read(), stats.limit(0)).count() == 0
