"""Repairs after outages, filled series and the slowest partition's watermark, against plain replays."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from statistics import fmean, median

import pytest
from compare import assert_same_rows, duckdb_rows
from pyspark.sql import functions as F
from topic_reference import rows

from sensorlake.plans import repairs, series
from sensorlake.sources import sinks, tables
from sensorlake.streaming import intake, partition_watermark

FOLDERS = ["sf0.01", "odd"]
MINUTE, DELAY = dt.timedelta(minutes=1), dt.timedelta(seconds=5)
FLOATS = {i: 1e-9 for i in range(12)}


def readings(data_dir: str) -> list[tuple]:
    """(partition, broker time, id, window end, event time, temperature, humidity) of every valid entry."""
    found = rows(data_dir, "SELECT kafka_partition, broker_ts, id, event_time, temperature, humidity FROM strict_readings")[1]
    return [(p, b, i, e.replace(second=0, microsecond=0) + MINUTE, e, t, h) for p, b, i, e, t, h in found]


def type_names(data_dir: str) -> dict[int, list[str]]:
    names = defaultdict(list)
    for type_id, name in duckdb_rows(data_dir, "SELECT id, type_name FROM device_types")[1]:
        names[type_id].append(name)
    return names


def by_window(found: list[tuple]) -> dict[tuple, list[tuple]]:
    windows = defaultdict(list)
    for r in found:
        windows[r[2], r[3]].append(r)
    return windows


def stats(window: list[tuple]) -> tuple:
    return fmean(r[5] for r in window), median(r[6] for r in window)


def slowest_partition_replay(data_dir: str) -> tuple[list[tuple], int]:
    parts = defaultdict(list)
    for r in readings(data_dir):
        parts[r[1].replace(minute=0, second=0, microsecond=0)].append(r)
    kept, dropped, newest, mark, marks = [], 0, {}, None, []
    for start, part in sorted(parts.items()):
        on_time = [r for r in part if mark is None or r[3] > mark]
        kept, dropped = kept + on_time, dropped + len(part) - len(on_time)
        for r in part:
            newest[r[0]] = max(r[4], newest.get(r[0], r[4]))
        low = min(newest[p] for p in {r[0] for r in part}) - DELAY
        mark = low if mark is None else max(mark, low)
        marks.append((mark, start))
    names, expected = type_names(data_dir), []
    for (type_id, end), window in by_window(kept).items():
        closed_in = next((start for m, start in marks if m >= end), None)
        if closed_in:
            expected += [(type_id, end, closed_in, name, len(window), *stats(window)) for name in names[type_id]]
    return expected, dropped


@pytest.mark.parametrize("folder", FOLDERS)
def test_watermark_waits_for_the_slowest_partition(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    expected, _ = slowest_partition_replay(data)
    got = [tuple(r) for r in partition_watermark.partition_watermark_stream(spark, data).collect()]
    assert_same_rows(got, expected, FLOATS, "windows")


def test_crashes_and_other_parts_publish_the_same(spark, data_root, scratch_dir, monkeypatch):
    data = os.path.join(data_root, "sf0.001")
    write, crash_at = sinks.write_once, {("decoded", 0), ("progress", 1), ("readings", 1), ("windows", 2), ("results", 2)}

    def crashing(df, path, *args, **options):
        step = os.path.basename(os.path.dirname(path)), int(path.rsplit("=", 1)[1])
        if step in crash_at:
            crash_at.discard(step)
            raise RuntimeError("made-up crash")
        write(df, path, *args, **options)

    monkeypatch.setattr(sinks, "write_once", crashing)
    output, crashes = os.path.join(scratch_dir, "out"), 0
    for part in intake.timed_parts(tables.topic(spark, data), os.path.join(scratch_dir, "parts"), 11 * 3600):
        while True:
            job = partition_watermark.start(part, lambda: tables.device_types(spark, data), output, os.path.join(scratch_dir, "checkpoint"))
            try:
                job.awaitTermination()
                break
            except Exception as error:
                assert "made-up crash" in str(error)
                crashes += 1
    assert crashes == 5
    expected, dropped = slowest_partition_replay(data)
    windows = partition_watermark.stored(spark, output, "windows").drop("batch")
    assert_same_rows([tuple(r) for r in windows.collect()], expected, FLOATS, "windows")
    assert partition_watermark.dropped_readings(spark, output).count() == dropped
    assert intake.read_results(spark, output).count() == len(expected)
    rejected = rows(data, "SELECT count(*) FROM strict_quarantine")[1][0][0]
    assert partition_watermark.quarantined(spark, output).count() == rejected > 0


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("outage", [(repairs.STOPPED_AT, repairs.RESTARTED_AT), (repairs.STOPPED_AT, repairs.STOPPED_AT + 40 * dt.timedelta(days=1))])
def test_outage_backfill(spark, data_root, folder, outage):
    data = os.path.join(data_root, folder)
    found, names, expected = readings(data), type_names(data), []
    runs = [[r for r in found if r[1] < outage[0]], [r for r in found if r[1] >= outage[1]]]
    marks = [max((r[4] for r in run), default=None) for run in runs]
    read = [by_window(run) for run in runs]
    for (type_id, end), window in by_window(found).items():
        published = [len(w[type_id, end]) for w, m in zip(read, marks) if (type_id, end) in w and end <= m - DELAY]
        if marks[1] and end <= marks[1] - DELAY and len(window) not in published:
            expected += [(type_id, end, name, len(published), len(window), *stats(window)) for name in names[type_id]]
    got = [tuple(r) for r in repairs.outage_backfill(spark, data, *outage).collect()]
    assert bool(expected) == bool(runs[1])
    assert_same_rows(got, expected, FLOATS, "backfill")


@pytest.mark.parametrize("folder", FOLDERS)
def test_filled_minute_series(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    windows = defaultdict(dict)
    for (type_id, end), window in by_window(readings(data)).items():
        windows[type_id][end] = stats(window)
    (low, high), = duckdb_rows(data, "SELECT min(broker_ts), max(broker_ts) FROM sensor_messages")[1]
    low, high = (t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t.astimezone(dt.timezone.utc) for t in (low, high))
    start = low.replace(second=0, microsecond=0)
    start += MINUTE * (start < low)
    expected = []
    for type_id in type_names(data):
        ends, latest, minute = sorted(windows[type_id], reverse=True), None, start
        while minute <= high:
            while ends and ends[-1] <= minute:
                latest = ends.pop()
            values = (*windows[type_id][latest], (minute - latest) // MINUTE) if latest else (None,) * 3
            expected.append((type_id, minute, *values))
            minute += MINUTE
    assert_same_rows([tuple(r) for r in series.filled_minute_series(spark, data).collect()], expected, {2: 1e-9, 3: 1e-9}, "series")


@pytest.mark.parametrize("folder", FOLDERS)
def test_archive_partials_repair(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    stored = defaultdict(list)
    for *key, count, total, humidities in duckdb_rows(
        data, "SELECT seq_from, seq_to, id, window_start, window_end, reading_count, sum_temperature, humidities FROM archive_partials"
    )[1]:
        stored[tuple(key)].append((count, total, humidities))
    right = duckdb_rows(
        data,
        """SELECT seq_from, seq_to, id, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start, window_start + INTERVAL 1 MINUTE,
                  count(*), coalesce(sum(temperature), 0.0), list(humidity ORDER BY seq)
           FROM reading_archive JOIN (SELECT DISTINCT seq_from, seq_to FROM archive_partials) ON seq BETWEEN seq_from AND seq_to
           WHERE event_time IS NOT NULL GROUP BY ALL""",
    )[1]
    expected = []
    for *key, count, total, humidities in right:
        versions = stored[tuple(key)]
        same = any(n == count and h == humidities and abs(s - total) <= 1e-3 for n, s, h in versions)
        expected.append((*key, count, total, humidities, len(versions), "kept" if same else "replaced" if versions else "added"))
    assert {r[-1] for r in expected} == {"kept", "replaced", "added"}
    got = repairs.archive_partials_repair(spark, data)
    assert_same_rows([tuple(r) for r in got.collect()], expected, {6: 1e-6}, "partials")


def test_a_repaired_store_needs_no_repair(spark, odd):
    archive, stored = tables.archive(spark, odd), tables.read_table(spark, odd, "archive_partials")
    repaired = repairs.repaired_partials(stored, archive)
    removed = repairs.removed_partials(stored, repaired)
    kept = repaired.where("action = 'kept'").count()
    assert removed.count() == stored.count() - kept > 0
    again = repaired.withColumn("partial_id", F.monotonically_increasing_id())
    assert {r.action for r in repairs.repaired_partials(again, archive).select("action").distinct().collect()} == {"kept"}
