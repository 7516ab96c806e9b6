"""Streaming jobs driven file by file: window close, late data, dimension
freshness, and restart from a checkpoint."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sensorlake.streaming import jobs

UTC = dt.timezone.utc
ENTRY_SCHEMA = pa.schema(
    [
        ("kafka_partition", pa.int32()),
        ("kafka_offset", pa.int64()),
        ("broker_ts", pa.timestamp("us", tz="UTC")),
        ("topic", pa.string()),
        ("msg_key", pa.binary()),
        ("msg_value", pa.binary()),
    ]
)

# Invented readings, one list per step: (id, HH:MM:SS, temperature, humidity).
STEPS = [
    [(1, "15:05:01", 20, 40), (1, "15:05:50", 22, 50)],
    [(2, "15:06:04", 1, 1)],
    [(1, "15:05:10", 24, 90)],
    [(2, "15:06:05", 3, 3)],
    [(1, "15:05:59", 99, 99)],
    [(1, "15:07:05", 5, 5)],
]


class Script:
    def __init__(self, spark, root):
        self.spark = spark
        self.topic = os.path.join(root, "topic")
        self.dimension = os.path.join(root, "dimension")
        os.makedirs(self.topic)
        self.offset = 0
        self.set_dimension([(1, "v1")], version=0)

    def set_dimension(self, rows, version):
        path = os.path.join(self.dimension, f"v{version}")
        self.spark.createDataFrame(rows, "id int, type_name string").write.parquet(path)
        self.current = path

    def read_dimension(self):
        return self.spark.read.parquet(self.current)

    def write_step(self, step):
        rows = []
        for i, hms, t, h in STEPS[step]:
            payload = {"id": i, "event_time": f"2026-06-06 {hms}", "temperature": t, "humidity": h}
            self.offset += 1
            rows.append((0, self.offset, dt.datetime(2026, 6, 6, 16, tzinfo=UTC), "sensor-readings", None, json.dumps(payload).encode()))
        table = pa.Table.from_pylist([dict(zip(ENTRY_SCHEMA.names, r)) for r in rows], schema=ENTRY_SCHEMA)
        pq.write_table(table, os.path.join(self.topic, f"step{step}.parquet"))


def _start(spark, script, out, ckpt, profile, **options):
    entries = jobs.topic_file_stream(spark, script.topic, file_glob="*.parquet")
    return jobs.start(spark, entries, script.read_dimension, out, ckpt, profile, trigger={"processingTime": "0 seconds"}, **options)


def _results(spark, out, profile):
    if not os.path.exists(os.path.join(out, "results")):
        return set()
    return {tuple(r) for r in jobs.read_results(spark, out, profile).collect()}


def _run(spark, root, profile, restart_after=None, **options):
    script = Script(spark, root)
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    job = _start(spark, script, out, ckpt, profile, **options)
    seen, new_per_step = set(), []
    try:
        for step in range(len(STEPS)):
            if step == 5:
                script.set_dimension([(1, "v2"), (2, "v2b")], version=1)
            script.write_step(step)
            job.process_all_available()
            now = _results(spark, out, profile)
            new_per_step.append(now - seen)
            seen = now
            if restart_after == step:
                job.stop()
                job = _start(spark, script, out, ckpt, profile, **options)
    finally:
        job.stop()
    dropped = sum(
        op.get("numRowsDroppedByWatermark", 0) for p in job.results.recentProgress for op in p.get("stateOperators", [])
    )
    return new_per_step, dropped


LOOKUP_STEPS = [set(), set(), set(), {("15:06", "v1", 22.0, 50.0)}, set(), {("15:07", "v2b", 2.0, 2.0)}]
SNAPSHOT_STEPS = [set(), {("15:06", "v1", 21.0, 45.0)}, set(), set(), set(), {("15:07", None, 2.0, 2.0)}]


@pytest.mark.parametrize("by_key", [False, True])
def test_lookup_stream_script(spark, scratch_dir, by_key):
    steps, dropped = _run(spark, scratch_dir, "lookup", dimension_by_key=by_key)
    assert steps == LOOKUP_STEPS
    assert dropped == 1


def test_snapshot_stream_script(spark, scratch_dir):
    steps, _ = _run(spark, scratch_dir, "snapshot")
    assert steps == SNAPSHOT_STEPS


@pytest.mark.parametrize("restart_after", [1, 3])
def test_restart_neither_loses_nor_repeats(spark, scratch_dir, restart_after):
    steps, _ = _run(spark, scratch_dir, "lookup", restart_after=restart_after)
    assert steps == LOOKUP_STEPS


def test_window_function_runs_once_per_closed_window(spark, scratch_dir):
    from sensorlake.operators.apply import WINDOW_PROFILE_SCHEMA, window_profile

    script = Script(spark, scratch_dir)
    out, ckpt = os.path.join(scratch_dir, "fn_out"), os.path.join(scratch_dir, "fn_ckpt")
    entries = jobs.topic_file_stream(spark, script.topic, file_glob="*.parquet")
    query = jobs.start_window_function(
        spark, entries, window_profile, WINDOW_PROFILE_SCHEMA, out, ckpt, "lookup", trigger={"processingTime": "0 seconds"}
    )
    try:
        for step in range(len(STEPS)):
            script.write_step(step)
            query.processAllAvailable()
    finally:
        query.stop()
    rows = spark.read.parquet(out).select("id", "reading_count", "temperature_min", "temperature_max", "humidity_median").collect()
    assert sorted(tuple(r) for r in rows) == [(1, 3, 20.0, 24.0, 50.0), (2, 2, 1.0, 3.0, 2.0)]


def test_snapshot_restart_keeps_its_dimension_copy(spark, scratch_dir):
    steps, _ = _run(spark, scratch_dir, "snapshot", restart_after=3)
    assert steps == SNAPSHOT_STEPS


def test_topic_stored_as_a_folder_gives_the_same_results(spark, data_root, scratch_dir):
    one_file = os.path.join(data_root, "sf0.001")
    for name in ("sensor_messages", "device_types"):
        spark.read.parquet(f"{one_file}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (jobs.lookup_stream, jobs.snapshot_stream):
        results = [sorted(map(repr, job(spark, d).collect())) for d in (one_file, scratch_dir)]
        assert results[0] == results[1] and results[0]


def test_half_written_dimension_copy_is_not_used(spark, scratch_dir):
    types = spark.createDataFrame([(1, "v1")], "id int, type_name string")
    os.makedirs(os.path.join(scratch_dir, "dimension_copy", "attempt=0"))  # a copy that a crash interrupted
    for _ in range(2):
        frozen = jobs.frozen_dimension(spark, lambda: types, scratch_dir)
        assert [tuple(r) for r in frozen().collect()] == [(1, "v1")]
