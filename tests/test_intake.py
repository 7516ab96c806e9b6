"""The streaming job that keeps what it drops, and runs that continue from stored positions, against plain replays."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from statistics import median

import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F
from topic_reference import rows

from sensorlake.plans import consumer_jobs, incremental
from sensorlake.sources import sinks, tables
from sensorlake.streaming import intake

UTC = dt.timezone.utc
MINUTE, DELAY, PART = dt.timedelta(minutes=1), dt.timedelta(seconds=5), 6 * 3600


def window_end(time: dt.datetime) -> dt.datetime:
    return time.replace(second=0, microsecond=0) + MINUTE


def replay(data_dir: str) -> tuple[list[tuple], list[tuple], dt.datetime]:
    """Kept and dropped readings of the topic in six-hour parts, and the last watermark."""
    parts = defaultdict(list)
    for row in rows(data_dir, "SELECT kafka_partition, kafka_offset, broker_ts, id, event_time, temperature, humidity FROM strict_readings")[1]:
        parts[int(row[2].timestamp()) // PART].append(row)
    kept, dropped, newest = [], [], None
    for _, part in sorted(parts.items()):
        mark = newest and newest - DELAY
        for row in part:
            late = mark is not None and window_end(row[4]) <= mark
            (dropped if late else kept).append((*row, window_end(row[4]), mark))
        newest = max([*(r[4] for r in part), *([newest] if newest else [])])
    return kept, dropped, newest - DELAY


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dropped_readings_equal_a_replay(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    _, dropped, _ = replay(data)
    got = intake.stream_dropped_readings(spark, data)
    assert dropped and got.where("window_end > watermark").isEmpty()
    assert_same_rows([tuple(r) for r in got.collect()], dropped, label="dropped")


@pytest.mark.parametrize("publish_every", [1, 4, 100])
def test_results_do_not_depend_on_where_the_job_stops(spark, data_root, scratch_dir, publish_every):
    data = os.path.join(data_root, "sf0.001")
    kept, dropped, mark = replay(data)
    windows = defaultdict(list)
    for row in kept:
        windows[row[3], row[7]].append(row[5:7])
    names = defaultdict(list)
    for r in tables.device_types(spark, data).collect():
        names[r.id].append(r.type_name)
    expected = []
    for (type_id, end), values in windows.items():
        mean = 100 * sum(t for t, _ in values) / len(values) + 0.5
        middle = 100 * median(h for _, h in values) + 0.5
        means = tuple({(mean + e) // 1 / 100 for e in (0, -1e-7, 1e-7)})
        expected += [(end.strftime("%H:%M"), name, means, middle // 1 / 100) for name in names[type_id] if end <= mark]
    output = intake.run_in_parts(spark, tables.topic(spark, data), scratch_dir, lambda: tables.device_types(spark, data), publish_every)
    found = [tuple(r) for r in intake.read_results(spark, output).collect()]
    assert_same_rows(found, expected, label="results", either=(2,))
    last = intake.progress(spark, output).orderBy(F.desc("batch")).first()
    assert last.dropped == len(dropped)
    rejected = {tuple(r) for r in rows(data, "SELECT kafka_partition, kafka_offset, reason, msg_text FROM strict_quarantine")[1]}
    assert sorted(map(repr, map(tuple, intake.quarantined(spark, output).collect()))) == sorted(map(repr, rejected))


def test_a_crash_between_write_and_progress_changes_nothing(spark, data_root, scratch_dir, monkeypatch):
    data = os.path.join(data_root, "sf0.001")
    parts = intake.timed_parts(tables.topic(spark, data), os.path.join(scratch_dir, "parts"))
    output, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "checkpoint")
    write, crash_at = sinks.write_once, {("entries", 3), ("progress", 5), ("progress", 6)}

    def crashing(df, path, *args, **options):
        step = os.path.basename(os.path.dirname(path)), int(path.rsplit("=", 1)[1])
        if step in crash_at:
            crash_at.discard(step)
            if step[0] == "entries":  # files of an attempt that was never marked complete
                df.write.partitionBy("kind").parquet(os.path.join(path, "attempt=0"))
            raise RuntimeError("made-up crash")
        write(df, path, *args, **options)

    monkeypatch.setattr(sinks, "write_once", crashing)
    crashes = 0
    for part in parts:
        while True:
            try:
                intake.start_intake(part, output, checkpoint).awaitTermination()
                break
            except Exception as error:
                assert "made-up crash" in str(error)
                crashes += 1
    assert crashes == 3
    kept, dropped, mark = replay(data)
    assert_same_rows([tuple(r) for r in intake.late_readings(spark, output).collect()], dropped, label="dropped")
    assert intake.progress(spark, output).agg(F.max("dropped")).first()[0] == len(dropped)
    intake.start_results(spark, lambda: spark.createDataFrame([(7, "x")], "id int, type_name string"), output, checkpoint).awaitTermination()
    ends = {r[7] for r in kept if r[3] == 7 and r[7] <= mark}
    assert intake.read_results(spark, output).count() == len(ends)


def expected_runs(data_dir: str, group: str, until: dt.datetime) -> list[tuple]:
    entries, valid, positions = defaultdict(dict), set(), {}
    for p, o, b in rows(data_dir, "SELECT DISTINCT kafka_partition, kafka_offset, broker_ts FROM sensor_messages")[1]:
        entries[p][o] = b
    valid = {tuple(r) for r in rows(data_dir, "SELECT kafka_partition, kafka_offset FROM strict_readings")[1]}
    for p, o, _ in sorted(rows(data_dir, f"SELECT kafka_partition, committed_offset, committed_at FROM consumer_offsets WHERE group_id = '{group}'")[1], key=lambda r: (r[2], r[1])):
        positions[p] = o
    found = []
    for run in (1, 2):
        for p, offsets in entries.items():
            seen = [o for o, b in offsets.items() if run == 2 or b < until]
            start = positions.get(p, max(seen, default=-1) + 1)
            read = [o for o in seen if o >= start]
            positions[p] = max(read, default=start - 1) + 1
            found.append((run, p, start, len(read), sum((p, o) in valid for o in read), positions[p]))
    return found


@pytest.mark.parametrize(("folder", "group"), [("sf0.01", consumer_jobs.DEFAULT_GROUP), ("odd", consumer_jobs.DEFAULT_GROUP), ("odd", "no such group")])
def test_each_run_starts_where_the_last_one_committed(spark, data_root, folder, group):
    data = os.path.join(data_root, folder)
    expected = expected_runs(data, group, incremental.FIRST_UNTIL)
    assert_same_rows([tuple(r) for r in incremental.incremental_ingest(spark, data, group).collect()], expected, label="runs")


def test_a_run_repeated_after_a_crash_commits_what_is_stored(spark, data_root, scratch_dir, monkeypatch):
    data = os.path.join(data_root, "sf0.001")
    topic, commits = tables.topic(spark, data), tables.commits(spark, data)
    partitions = topic.select("kafka_partition").distinct()
    first = topic.where(F.col("broker_ts") < F.lit(incremental.FIRST_UNTIL))
    with monkeypatch.context() as patch:
        patch.setattr(incremental, "commit_positions", lambda *_: (_ for _ in ()).throw(RuntimeError("made-up crash")))
        with pytest.raises(RuntimeError):
            incremental.load_run(spark, first, partitions, commits, scratch_dir, 1)
    # More entries are there when the run is repeated; they are left to the next one.
    for run, seen in ((1, topic), (2, topic)):
        incremental.load_run(spark, seen, partitions, commits, scratch_dir, run)
    got = [tuple(r) for r in incremental.stored_positions(spark, scratch_dir).collect()]
    assert_same_rows(got, expected_runs(data, consumer_jobs.DEFAULT_GROUP, incremental.FIRST_UNTIL), label="runs")
    assert incremental.stored_readings(spark, scratch_dir).count() == sum(r[4] for r in got)
    assert incremental.stored_readings(spark, scratch_dir, rejected=True).count() == sum(r[3] - r[4] for r in got)
