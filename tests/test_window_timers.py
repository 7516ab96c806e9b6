"""A window function run by timers gives what it gives on collected lists."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc

from sensorlake.profiles import SNAPSHOT
from sensorlake.streaming import jobs, window_timers
from test_streaming import STEPS, Script

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
SCHEMA = "id int, minute timestamp, readings long, warmest double, last timestamp"


def test_timers_equal_collected_lists(spark, scratch_dir):
    def summary(window: pa.Table) -> pa.Table:
        return pa.table(
            {
                "id": window["id"][:1],
                "minute": window["window_start"][:1],
                "readings": [window.num_rows],
                "warmest": [pc.max(window["temperature"]).as_py()],
                "last": pa.array([pc.max(window["event_time"]).as_py()], pa.timestamp("us", tz="UTC")),
            }
        )

    script = Script(spark, scratch_dir)
    entries = jobs.topic_file_stream(spark, script.topic, file_glob="*.parquet")
    lists, timers = (os.path.join(scratch_dir, n) for n in ("lists", "timers"))
    spark.conf.set(PROVIDER, window_timers.ROCKSDB)
    try:
        for step in range(len(STEPS)):  # every step is a run of its own, resumed from the checkpoint
            script.write_step(step)
            jobs.start_window_function(spark, entries, summary, SCHEMA, lists, f"{lists}-state", SNAPSHOT).awaitTermination()
            readings = jobs.windowed_readings(entries, SNAPSHOT, SNAPSHOT.delay_seconds, SNAPSHOT.window_seconds)
            found = window_timers.apply_to_closed_windows(readings, summary, SCHEMA)
            sink = found.writeStream.format("parquet").option("checkpointLocation", f"{timers}-state").option("path", timers)
            sink.trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.unset(PROVIDER)
    got = sorted(map(tuple, spark.read.parquet(timers).collect()))
    want = sorted(map(tuple, spark.read.parquet(f"{lists}/batch=*/*").select("id", "minute", "readings", "warmest", "last").collect()))
    assert [r[:1] + r[2:4] for r in got] == [(1, 2, 22.0), (2, 2, 3.0)]
    assert got == want
