"""Laws the jobs promise, round trips, rank bounds and plan shape."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from sensorlake.functions.payload import LENIENT, decode_payload
from sensorlake.operators import apply as window_functions
from sensorlake.operators import partials as partial_ops
from sensorlake.operators.windows import window_stats, zero_defaults
from sensorlake.plans import archive_jobs, backfill, lateness_jobs, publish, replay
from sensorlake.profiles import LOOKUP, SNAPSHOT
from sensorlake.sources import tables

UTC = dt.timezone.utc


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_merge_partials_ignores_order(spark, sf001):
    parts = tables.partials(spark, sf001)
    shuffled = parts.select(
        *[c for c in parts.columns if c != "humidities"], F.shuffle("humidities").alias("humidities")
    ).orderBy(F.rand(3)).repartition(5)
    a = _rows(partial_ops.merge_partials(parts))
    b = _rows(partial_ops.merge_partials(shuffled))
    assert sorted(a, key=repr) == sorted(b, key=repr)


def test_split_and_merge_equals_direct(spark, sf001):
    """Window statistics of all readings equal merged partials of any split."""
    readings = zero_defaults(tables.archive(spark, sf001).filter(F.col("event_time").isNotNull()))
    w = F.window("event_time", "60 seconds")

    def partials(part):
        return part.groupBy("id", w.alias("w")).agg(
            F.count(F.lit(1)).alias("reading_count"),
            F.sum("temperature").alias("sum_temperature"),
            F.collect_list("humidity").alias("humidities"),
        ).select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "reading_count", "sum_temperature", "humidities")

    split = partials(readings.filter(F.col("seq") % 3 == 0)).unionByName(partials(readings.filter(F.col("seq") % 3 != 0)))
    merged = partial_ops.merge_partials(split).select("id", "window_start", "reading_count", "avg_temperature", "median_humidity")
    direct = window_stats(readings).select("id", "window_start", "reading_count", "avg_temperature", "median_humidity")
    assert_same_rows(_rows(merged), _rows(direct), {3: 1e-9}, "split and merge")


def test_rollup_equals_merging_minutes(spark, sf001):
    parts = tables.partials(spark, sf001)
    hourly = partial_ops.rollup_partials(parts).select("id", "hour_start", "reading_count", "median_humidity")
    by_minute = parts.withColumn("hour_start", F.date_trunc("hour", "window_start"))
    direct = by_minute.groupBy("id", "hour_start").agg(F.sum("reading_count").alias("reading_count"))
    got = {(r[0], r[1]): r[2] for r in _rows(hourly)}
    want = {(r[0], r[1]): r[2] for r in _rows(direct)}
    assert got == want


def _rank_ok(values, value, q, n):
    s = sorted(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(s) if v == value]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_bounds(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    arch = tables.archive(spark, sf001).toPandas()
    arch = arch[arch.event_time.notna()]
    med = archive_jobs.approx_window_median(spark, sf001).toPandas()
    hum = arch[arch.humidity.notna()].copy()
    hum["ws"] = hum.event_time.dt.floor("h")
    groups = {(None if pd.isna(k[0]) else int(k[0]), k[1]): g.humidity.tolist() for k, g in hum.groupby(["id", "ws"], dropna=False)}
    assert len(med) == len(groups)
    for r in med.itertuples():
        vals = groups[(None if pd.isna(r.id) else int(r.id), r.window_start)]
        assert r.humidity_count == len(vals)
        assert _rank_ok(vals, r.approx_median_humidity, 0.5, len(vals))
    q = archive_jobs.approx_daily_quantiles(spark, sf001).toPandas()
    temp = arch[arch.temperature.notna()].copy()
    temp["day"] = temp.event_time.dt.date
    groups = {(None if pd.isna(k[0]) else int(k[0]), k[1]): g.temperature.tolist() for k, g in temp.groupby(["id", "day"], dropna=False)}
    assert len(q) == len(groups)
    for r in q.itertuples():
        vals = groups[(None if pd.isna(r.id) else int(r.id), r.day)]
        assert r.temperature_count == len(vals)
        assert r.p05 <= r.p50 <= r.p95
        for col, quant in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert _rank_ok(vals, getattr(r, col), quant, len(vals))


def test_window_apply_matches_brute_force(spark, sf001):
    got = archive_jobs.window_apply(spark, sf001).toPandas()
    arch = tables.archive(spark, sf001).toPandas()
    arch = arch[arch.event_time.notna()].copy()
    arch["ws"] = arch.event_time.dt.floor("min")
    want = {}
    for (i, ws), g in arch.groupby(["id", "ws"], dropna=False):
        t = g.dropna(subset=["temperature"]).sort_values(["event_time", "temperature"])
        h = sorted(g.humidity.dropna())
        n = len(h)
        want[(None if pd.isna(i) else int(i), ws)] = (
            len(g),
            t.temperature.min() if len(t) else None,
            t.temperature.std(ddof=0) if len(t) else None,
            (h[(n - 1) // 2] + h[n // 2]) / 2 if n else None,
            t.temperature.iloc[-1] if len(t) else None,
        )
    assert len(got) == len(want)
    for r in got.itertuples():
        w = want[(None if pd.isna(r.id) else int(r.id), r.window_start)]
        assert r.reading_count == w[0]
        for a, b in zip((r.temperature_min, r.temperature_stddev, r.humidity_median, r.last_temperature), w[1:]):
            assert (b is None and pd.isna(a)) or abs(a - b) <= 1e-9 * max(1.0, abs(b))


def test_window_function_on_closed_stream_windows(spark):
    rows = [
        (1, dt.datetime(2026, 6, 6, 15, 5, 1, tzinfo=UTC), 20.0, 40.0),
        (1, dt.datetime(2026, 6, 6, 15, 5, 30, tzinfo=UTC), 22.0, None),
        (2, dt.datetime(2026, 6, 6, 15, 6, 0, tzinfo=UTC), None, 70.0),
    ]
    readings = spark.createDataFrame(rows, "id int, event_time timestamp, temperature double, humidity double")
    collected = window_functions.collect_windows(readings)
    out = window_functions.apply_to_collected(collected, window_functions.window_profile, window_functions.WINDOW_PROFILE_SCHEMA)
    direct = window_functions.apply_to_windows(readings, window_functions.window_profile, window_functions.WINDOW_PROFILE_SCHEMA)
    assert sorted(_rows(out), key=repr) == sorted(_rows(direct), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_publish_readings_round_trip(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    messages = publish.publish_readings(spark, sf001)
    assert messages.filter(F.col("msg_key").isNotNull()).count() == 0
    decoded = decode_payload(
        messages.withColumn("msg_value", F.col("msg_value").cast("binary")), LENIENT, keep=["seq", "msg_value"]
    )
    archive = tables.archive(spark, sf001).filter(F.col("event_time").isNotNull())
    joined = decoded.join(archive.withColumnRenamed("id", "a_id"), "seq")
    bad = joined.filter(
        F.col("reason").isNotNull()
        | ~F.col("id").eqNullSafe(F.col("a_id"))
        | ~decoded["event_time"].eqNullSafe(archive["event_time"])
        | ~decoded["temperature"].eqNullSafe(archive["temperature"])
        | ~decoded["humidity"].eqNullSafe(archive["humidity"])
    )
    assert bad.count() == 0
    assert joined.count() == archive.count()
    keys = {tuple(sorted(json.loads(r[0]).keys())) for r in messages.select("msg_value").collect()}
    assert keys == {("event_time", "humidity", "id", "temperature")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_results_json_parses_to_snapshot_rows(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    exported = [json.loads(r[0]) for r in publish.export_results_json(spark, sf001).collect()]
    assert all(set(o) == {"window_time", "type_name", "avg_temperature", "median_humidity"} for o in exported)
    got = [(o["window_time"], o["type_name"], o["avg_temperature"], o["median_humidity"]) for o in exported]
    want = _rows(backfill.snapshot_backfill(spark, sf001))
    assert_same_rows(got, want, {2: 1e-9, 3: 1e-9}, "export_results_json")


def test_late_5s_implies_late_0s(spark, sf001):
    marked = lateness_jobs.late_readings(spark, sf001)
    assert marked.filter(F.col("late_5s") & ~F.col("late_0s")).count() == 0
    assert marked.filter(F.col("late_0s")).count() > 0


def test_watermark_progress_laws(spark, sf001):
    rows = sorted(_rows(lateness_jobs.watermark_progress(spark, sf001)))
    for prev, cur in zip(rows, rows[1:]):
        assert cur[4] >= prev[4]
        assert cur[3] == prev[4]
    assert sum(r[5] for r in rows) == lateness_jobs.microbatch_replay(spark, sf001).count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("profile", [LOOKUP, SNAPSHOT])
def test_pipelines_stay_in_the_jvm(spark, sf001, profile):
    plans = [
        _plan(replay.replay_results(tables.topic(spark, sf001), tables.device_types(spark, sf001), profile)),
        _plan(backfill.backfill_results(tables.archive(spark, sf001), tables.device_types(spark, sf001), profile)),
    ]
    for plan in plans:
        assert "EvalPython" not in plan
        assert "SinglePartition" not in plan
        assert "BroadcastExchange" in plan or "BroadcastHashJoin" in plan


def test_topic_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(replay.replay_results(tables.topic(spark, sf001), tables.device_types(spark, sf001), LOOKUP))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert "struct<kafka_partition:int,kafka_offset:bigint,msg_value:binary>" in schemas


def test_two_pass_median_matches_sorting(spark):
    import random

    from sensorlake.operators.median import two_pass_median

    rng = random.Random(11)
    rows = []
    for g in [None, 1, 2, 3]:
        for _ in range(rng.choice([1, 2, 7, 40, 301])):
            rows.append((g, rng.choice([rng.uniform(-50, 50), float(rng.randint(0, 3)), None])))
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: r.median for r in two_pass_median(df, ["g"], "v", F.floor(F.col("v") / 4)).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        vals = sorted(v for k, v in rows if k == g and v is not None)
        if vals:
            n = len(vals)
            want[g] = (vals[(n - 1) // 2] + vals[n // 2]) / 2.0
    assert got == want


def test_window_apply_across_batch_boundaries(spark):
    """Windows split over many Arrow batches, null ids included, still give
    one call per window."""
    import random

    rng = random.Random(5)
    base = dt.datetime(2026, 6, 6, 15, 0, tzinfo=UTC)
    rows = [
        (rng.choice([None, 1, 2, 7]), base + dt.timedelta(seconds=rng.randint(0, 400)), rng.uniform(10, 30), rng.choice([None, rng.uniform(30, 80)]))
        for _ in range(300)
    ]
    readings = spark.createDataFrame(rows, "id int, event_time timestamp, temperature double, humidity double")
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        got = window_functions.apply_to_windows(readings, window_functions.window_profile, window_functions.WINDOW_PROFILE_SCHEMA)
        got_counts = {(r.id, r.window_start): r.reading_count for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    want = {}
    for i, t, _, _ in rows:
        start = t.replace(second=0, microsecond=0).astimezone(UTC).replace(tzinfo=None)
        want[(i, start)] = want.get((i, start), 0) + 1
    assert got_counts == want


@pytest.mark.parametrize("parts", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, sf001, parts):
    archive = tables.archive(spark, sf001)
    shuffled = archive.orderBy(F.rand(parts)).repartition(parts)
    a = _rows(window_stats(archive))
    b = _rows(window_stats(shuffled))
    assert_same_rows(a, b, {5: 1e-9}, "window_stats partitioning")
    dim_df = tables.device_types(spark, sf001)
    c = _rows(backfill.backfill_results(archive, dim_df, SNAPSHOT))
    d = _rows(backfill.backfill_results(shuffled, dim_df, SNAPSHOT))
    assert_same_rows(c, d, {2: 0.0100001}, "snapshot results partitioning")


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    def run():
        labels = sorted(_rows(backfill.backfill_results(tables.archive(spark, sf001), tables.device_types(spark, sf001), LOOKUP)), key=repr)
        days = archive_jobs.daily_type_summary(spark, sf001).select("id", F.col("day").cast("string"), "reading_count")
        return labels, sorted(_rows(days), key=repr)

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = run()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        elsewhere = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert in_utc == elsewhere


def _simulate_microbatches(rows, batch_seconds=10, delay=5, window=60):
    def end_of(t):
        return dt.datetime.fromtimestamp(int(t.timestamp() // window) * window + window, tz=UTC)

    batches = {}
    for r in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        batches.setdefault(int(r[2].timestamp() // batch_seconds) * batch_seconds, []).append(r)
    wm, newest, open_windows, emitted = None, None, {}, []
    for b in sorted(batches):
        for _, _, _, i, t, temp, hum in batches[b]:
            if wm is None or end_of(t) > wm:
                open_windows.setdefault((i, end_of(t)), []).append(temp)
            newest = t if newest is None else max(newest, t)
        wm = newest - dt.timedelta(seconds=delay)
        for k in [k for k in open_windows if k[1] <= wm]:
            emitted.append((dt.datetime.fromtimestamp(b, tz=UTC), k[0], k[1], len(open_windows.pop(k))))
    return emitted


def test_microbatch_replay_with_outlying_event_times(spark):
    from sensorlake.operators import microbatch

    base = dt.datetime(2026, 6, 6, 12, 0, tzinfo=UTC)
    # Invented readings; two carry event times at the ends of the calendar.
    rows = []
    for n in range(60):
        arrival = base + dt.timedelta(seconds=7 * n)
        event = arrival - dt.timedelta(seconds=n % 4)
        if n == 20:
            event = dt.datetime(9999, 1, 1, tzinfo=UTC)
        if n == 30:
            event = dt.datetime(1, 1, 2, tzinfo=UTC)
        rows.append((0, n, arrival, n % 3, event, float(n), 50.0))
    df = spark.createDataFrame(
        rows,
        "kafka_partition int, kafka_offset long, broker_ts timestamp, id int, event_time timestamp, temperature double, humidity double",
    )
    got = [(r.batch_start, r.id, r.window_end, r.reading_count) for r in microbatch.replay(df).windows.collect()]
    assert_same_rows(got, _simulate_microbatches(rows), label="outlying event times")


def test_archive_filter_reaches_the_scan(spark, sf001):
    plan = _plan(backfill.backfill_results(tables.archive(spark, sf001), tables.device_types(spark, sf001), SNAPSHOT))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("IsNotNull(event_time)" in p for p in pushed)
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert "struct<id:int,event_time:timestamp,temperature:double,humidity:double>" in schemas


def test_text_after_a_payload_and_repeats_inside_extra_fields(spark):
    from sensorlake.functions.payload import LENIENT, STRICT, decode_payload

    good = '{"id": 7, "event_time": "2026-06-06 09:41:17", "temperature": 21.83, "humidity": 57.4%s}'
    # Deliberately broken or odd payloads, made up for the test.
    texts = [good % "", good % "" + "] junk", good % "" + "],[1", good % ', "x": {"a": 1, "a": 2}']
    rows = spark.createDataFrame([(i, bytearray(t.encode())) for i, t in enumerate(texts)], "n int, msg_value binary")
    reasons = {r.name: [x.reason for x in decode_payload(rows, r, keep=["n"]).orderBy("n").collect()] for r in (STRICT, LENIENT)}
    assert reasons == {"strict": [None, "not_json", "not_json", "unknown_field"], "lenient": [None, "not_json", "not_json", None]}
