"""Topic jobs against a brute-force reference built from plain-Python decoding."""

from __future__ import annotations

import datetime as dt
import json

import pytest

import topic_reference as ref
from compare import assert_same_rows
from sensorlake.plans import archive_jobs, lateness_jobs, replay, topic_audit
from sensorlake.streaming import jobs as streaming

FOLDERS = ["sf0.01", "odd"]
HALF_UP = "floor({x} * 100 + 0.5) / 100"
# Sums of doubles depend on their order, so a mean this near a tie can be rounded either way.
NEAR = 1e-9
MEAN_HALF_UP = f"[{HALF_UP.format(x=f'(m - {NEAR})')}, {HALF_UP.format(x=f'(m + {NEAR})')}]"


def _check(df, data_dir, sql, label, either=()):
    cols, want = ref.rows(data_dir, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    tol = {i: 1e-9 for i in range(len(cols))}
    assert_same_rows([tuple(r) for r in df.collect()], want, tol, label, tuple(map(cols.index, either)))


def _lookup_sql(seconds: int) -> str:
    return f"""
    WITH s AS (
      SELECT id, {ref.window_end('event_time', seconds)} AS window_end,
             avg(temperature) AS m, {ref.median('humidity')} AS med
      FROM strict_readings GROUP BY 1, 2)
    SELECT strftime(window_end, '%H:%M') AS "time", d.type_name,
           {MEAN_HALF_UP} AS avg_temperature, {HALF_UP.format(x='med')} AS median_humidity
    FROM s JOIN device_types d ON s.id = d.id"""


SNAPSHOT_SQL = f"""
    WITH s AS (
      SELECT id, {ref.window_end('event_time')} AS window_end,
             avg(temperature) AS m, {ref.median('humidity')} AS med
      FROM lenient_readings GROUP BY 1, 2)
    SELECT strftime(window_end, '%H:%M') AS window_time, d.type_name,
           [printf('%.2f', coalesce(m - {NEAR}, 0.0))::DOUBLE, printf('%.2f', coalesce(m + {NEAR}, 0.0))::DOUBLE] AS avg_temperature,
           printf('%.2f', coalesce(med, 0.0))::DOUBLE AS median_humidity
    FROM s LEFT JOIN device_types d ON s.id = d.id"""


@pytest.mark.parametrize("folder", FOLDERS)
def test_topic_replays(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    _check(replay.lookup_topic_replay(spark, d), d, _lookup_sql(60), "lookup_topic_replay", ["avg_temperature"])
    _check(replay.hourly_lookup_report(spark, d), d, _lookup_sql(3600), "hourly_lookup_report", ["avg_temperature"])
    _check(replay.snapshot_topic_replay(spark, d), d, SNAPSHOT_SQL, "snapshot_topic_replay", ["avg_temperature"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_streams_emit_closed_windows(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    lookup = _lookup_sql(60) + " WHERE s.window_end <= (SELECT max(event_time) FROM strict_readings) - INTERVAL 5 SECOND"
    _check(streaming.lookup_stream(spark, d), d, lookup, "lookup_stream", ["avg_temperature"])
    snapshot = SNAPSHOT_SQL + " WHERE s.window_end <= (SELECT max(event_time) FROM lenient_readings)"
    _check(streaming.snapshot_stream(spark, d), d, snapshot, "snapshot_stream", ["avg_temperature"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_topic_audits(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    _check(
        topic_audit.unknown_type_ids(spark, d),
        d,
        """SELECT id, count(*) AS reading_count, min(event_time) AS first_event_time, max(event_time) AS last_event_time
           FROM strict_readings WHERE id NOT IN (SELECT id FROM device_types) GROUP BY id""",
        "unknown_type_ids",
    )
    _check(
        topic_audit.arrival_delay_profile(spark, d),
        d,
        f"""WITH r AS (SELECT id, to_timestamp(floor(epoch(broker_ts) / 3600) * 3600) AS hour,
                              (epoch_us(broker_ts) - epoch_us(event_time)) / 1e6 AS delay FROM strict_readings)
            SELECT id, hour, count(*) AS reading_count, {ref.median('delay')} AS median_delay, max(delay) AS max_delay,
                   count(*) FILTER (WHERE delay > 5) AS over_5s, count(*) FILTER (WHERE delay < 0) AS ahead
            FROM r GROUP BY 1, 2""",
        "arrival_delay_profile",
    )
    _check(
        topic_audit.partition_event_time_skew(spark, d),
        d,
        """WITH p AS (SELECT kafka_partition, count(*) AS reading_count, max(event_time) AS max_event_time,
                             max(broker_ts) AS max_broker_ts FROM strict_readings GROUP BY 1)
           SELECT *, (epoch_us((SELECT max(max_event_time) FROM p)) - epoch_us(max_event_time)) / 1e6 AS behind_seconds FROM p""",
        "partition_event_time_skew",
    )
    _check(
        topic_audit.topic_throughput_hourly(spark, d),
        d,
        """WITH e AS (SELECT DISTINCT kafka_partition, kafka_offset, broker_ts, msg_value FROM sensor_messages)
           SELECT e.kafka_partition, to_timestamp(floor(epoch(broker_ts) / 3600) * 3600) AS hour, count(*) AS entry_count,
                  CAST(sum(coalesce(octet_length(msg_value), 0)) AS BIGINT) AS total_bytes,
                  CAST(max(coalesce(octet_length(msg_value), 0)) AS BIGINT) AS max_bytes,
                  count(q.reason) AS invalid_strict
           FROM e LEFT JOIN strict_quarantine q USING (kafka_partition, kafka_offset) GROUP BY 1, 2""",
        "topic_throughput_hourly",
    )


@pytest.mark.parametrize("folder", FOLDERS)
def test_sensor_fault_report(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    sql = """
      WITH r AS (SELECT *, coalesce(temperature < -90 OR temperature > 100 OR humidity < 0 OR humidity > 100, false) AS f
                 FROM strict_readings)
      SELECT id, CAST(event_time AS DATE) AS day, count(*) AS reading_count, count(*) FILTER (WHERE f) AS fault_count,
             min(temperature) FILTER (WHERE f) AS min_fault_temperature, max(temperature) FILTER (WHERE f) AS max_fault_temperature,
             min(event_time) FILTER (WHERE f) AS first_fault_time, max(event_time) FILTER (WHERE f) AS last_fault_time
      FROM r GROUP BY 1, 2"""
    _check(topic_audit.sensor_fault_report(spark, d), d, sql, "sensor_fault_report")


def _field_names(raw):
    if raw is None:
        return None
    try:
        obj = json.loads(raw.decode("utf-8"), object_pairs_hook=lambda p: ("obj", p))
    except (UnicodeDecodeError, ValueError):
        return None
    if not (isinstance(obj, tuple) and obj[0] == "obj"):
        return None
    return ",".join(sorted({k for k, _ in obj[1]}))


@pytest.mark.parametrize("folder", FOLDERS)
def test_payload_schema_audit(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    entries = ref.reference(d).execute(
        "SELECT DISTINCT kafka_partition, kafka_offset, broker_ts, msg_value FROM sensor_messages"
    ).fetchall()
    groups = {}
    for _, _, b, v in entries:
        key = _field_names(v)
        n, lo, hi = groups.get(key, (0, b, b))
        groups[key] = (n + 1, min(lo, b), max(hi, b))
    want = [(k, n, lo, hi) for k, (n, lo, hi) in groups.items()]
    got = [tuple(r) for r in topic_audit.payload_schema_audit(spark, d).collect()]
    assert_same_rows(got, want, label="payload_schema_audit")


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_type_summary(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    sql = f"""
      WITH r AS (
        SELECT id, event_time, temperature, humidity FROM reading_archive
        UNION ALL SELECT id, event_time, temperature, humidity FROM lenient_readings)
      SELECT id, CAST(event_time AS DATE) AS day, count(*) AS reading_count, count(temperature) AS temperature_count,
             avg(temperature) AS avg_temperature, {ref.median('humidity')} AS median_humidity
      FROM r WHERE event_time IS NOT NULL GROUP BY 1, 2"""
    _check(archive_jobs.daily_type_summary(spark, d), d, sql, "daily_type_summary")


def _strict_in_arrival_order(d):
    return ref.reference(d).execute(
        "SELECT kafka_partition, kafka_offset, broker_ts, id, event_time, temperature, humidity "
        "FROM strict_readings ORDER BY broker_ts, kafka_partition, kafka_offset"
    ).fetchall()


def _window_end(ts, seconds=60):
    epoch = int(ts.timestamp() // seconds) * seconds + seconds
    return dt.datetime.fromtimestamp(epoch, tz=dt.timezone.utc)


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_readings(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    want, prior = [], None
    for p, o, _, _, t, _, _ in _strict_in_arrival_order(d):
        end = _window_end(t)
        late5 = prior is not None and end <= prior - dt.timedelta(seconds=5)
        late0 = prior is not None and end <= prior
        want.append((p, o, t, end, prior, late5, late0))
        prior = t if prior is None else max(prior, t)
    got = [tuple(r) for r in lateness_jobs.late_readings(spark, d).collect()]
    assert_same_rows(got, want, label="late_readings")


def _median(values):
    v = sorted(values)
    n = len(v)
    return (v[(n - 1) // 2] + v[n // 2]) / 2.0 if n else None


def _half_up(x):
    import math

    return None if x is None else math.floor(x * 100 + 0.5) / 100


def _mean_half_up(values):
    """Right roundings of the mean of ``values``."""
    if not values:
        return [None]
    mean = sum(values) / len(values)
    return [_half_up(mean - NEAR), _half_up(mean + NEAR)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_delay_tuning(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    hours, prior = {}, None
    for _, _, b, _, t, _, _ in _strict_in_arrival_order(d):
        hour = dt.datetime.fromtimestamp(int(b.timestamp() // 3600) * 3600, tz=dt.timezone.utc)
        row = hours.setdefault(hour, [0, 0, 0, 0, 0])
        row[0] += 1
        end = _window_end(t)
        for k, delay in enumerate((0, 5, 30, 60)):
            if prior is not None and end <= prior - dt.timedelta(seconds=delay):
                row[k + 1] += 1
        prior = t if prior is None else max(prior, t)
    want = [(h, *v) for h, v in hours.items()]
    got = [tuple(r) for r in lateness_jobs.late_delay_tuning(spark, d).collect()]
    assert_same_rows(got, want, label="late_delay_tuning")


@pytest.mark.parametrize("folder", FOLDERS)
def test_microbatch_replay_and_watermarks(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    batches = {}
    for r in _strict_in_arrival_order(d):
        b = int(r[2].timestamp() // 10) * 10
        batches.setdefault(b, []).append(r)
    wm, newest, emitted, open_windows = None, None, [], {}
    progress = []
    for b in sorted(batches):
        rows_in, dropped = len(batches[b]), 0
        for _, _, _, i, t, temp, hum in batches[b]:
            end = _window_end(t)
            if wm is not None and end <= wm:
                dropped += 1
                continue
            open_windows.setdefault((i, end), []).append((temp, hum))
        for _, _, _, _, t, _, _ in batches[b]:
            newest = t if newest is None else max(newest, t)
        before, wm = wm, newest - dt.timedelta(seconds=5)
        start = dt.datetime.fromtimestamp(b, tz=dt.timezone.utc)
        closed = [k for k in open_windows if k[1] <= wm]
        for k in closed:
            vals = open_windows.pop(k)
            emitted.append(
                (start, k[0], k[1], len(vals), _mean_half_up([v[0] for v in vals]), _half_up(_median([v[1] for v in vals])))
            )
        progress.append((start, rows_in, dropped, before, wm, len(closed)))
    got = [tuple(r) for r in lateness_jobs.microbatch_replay(spark, d).collect()]
    assert_same_rows(got, emitted, label="microbatch_replay", either=(4,))
    got = [tuple(r) for r in lateness_jobs.watermark_progress(spark, d).collect()]
    assert_same_rows(got, progress, label="watermark_progress")


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_corrections(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    windows, prior = {}, None
    for _, _, _, i, t, temp, hum in _strict_in_arrival_order(d):
        end = _window_end(t)
        late = prior is not None and end <= prior - dt.timedelta(seconds=5)
        windows.setdefault((i, end), []).append((late, temp, hum))
        prior = t if prior is None else max(prior, t)
    want = []
    for (i, end), vals in windows.items():
        late = [v for v in vals if v[0]]
        if not late:
            continue
        on = [v for v in vals if not v[0]]
        want.append(
            (
                i,
                end,
                len(late),
                len(on),
                _mean_half_up([v[1] for v in on]),
                _half_up(_median([v[2] for v in on])),
                len(vals),
                _mean_half_up([v[1] for v in vals]),
                _half_up(_median([v[2] for v in vals])),
            )
        )
    got = [tuple(r) for r in lateness_jobs.late_corrections(spark, d).collect()]
    assert_same_rows(got, want, label="late_corrections", either=(4, 7))
