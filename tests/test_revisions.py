"""Published revisions of window results against a plain replay, also when batches are repeated."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict
from statistics import median

from compare import assert_same_rows
from pyspark.sql import functions as F
from topic_reference import rows

from sensorlake.sources import tables
from sensorlake.streaming import intake, revisions

UTC = dt.timezone.utc
PART = 6 * 3600


def expected(spark, data_dir: str) -> list[tuple]:
    names, parts = defaultdict(list), defaultdict(list)
    for r in tables.device_types(spark, data_dir).collect():
        names[r.id].append(r.type_name)
    for b, i, e, t, h in rows(data_dir, "SELECT broker_ts, id, event_time, temperature, humidity FROM strict_readings")[1]:
        end = e.replace(second=0) + dt.timedelta(minutes=1)
        parts[int(b.timestamp()) // PART].append((i, end, e, t, h))
    windows, revision, newest, found = defaultdict(list), Counter(), None, []
    for part, readings in sorted(parts.items()):
        changed = set()
        for i, end, _, t, h in readings:
            windows[i, end].append((t, h))
            changed.add((i, end))
        newest = max([r[2] for r in readings] + ([newest] if newest else []))
        for (i, end), values in windows.items():
            if end <= newest - dt.timedelta(seconds=5) and ((i, end) in changed or not revision[i, end]):
                mean, middle = sum(t for t, _ in values) / len(values), median(h for _, h in values)
                start = dt.datetime.fromtimestamp(part * PART, UTC)
                found += [(i, end, revision[i, end], start, name, len(values), mean, middle) for name in names[i]]
                revision[i, end] += 1
    return found


def test_revisions_equal_a_replay(spark, data_root):
    data = os.path.join(data_root, "odd")
    want = expected(spark, data)
    assert any(r[2] for r in want)
    got = [tuple(r) for r in revisions.publish_result_revisions(spark, data).collect()]
    assert_same_rows(got, want, {6: 1e-7, 7: 1e-7}, label="revisions")


def test_nothing_is_sent_twice_after_a_crash(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "sf0.001")

    class Failing(revisions.MessageFolder):
        """A made-up destination that takes half of some batches and then fails."""

        failed = 0

        def send(self, messages):
            if self.failed < 4 and not messages.isEmpty():
                self.failed += 1
                super().send(messages.where(F.col("number") % 2 == self.failed % 2))
                raise RuntimeError("made-up crash")
            super().send(messages)

    topic = Failing(os.path.join(scratch_dir, "messages"))
    output, checkpoint = os.path.join(scratch_dir, "output"), os.path.join(scratch_dir, "checkpoint")
    for part in intake.timed_parts(tables.topic(spark, data), os.path.join(scratch_dir, "parts")):
        for _ in range(6):
            try:
                revisions.start_revisions(part, lambda: tables.device_types(spark, data), topic, output, checkpoint).awaitTermination()
                break
            except Exception as error:
                assert "made-up crash" in str(error)
    assert topic.failed == 4
    sent = spark.read.schema(revisions.MESSAGE).parquet(topic.path).collect()
    want = expected(spark, data)
    assert len({(r.batch, r.number) for r in sent}) == len(sent) == len(want)
    labels = Counter((r[1].strftime("%H:%M"), r[4]) for r in want)
    assert Counter((m["time"], m["type_name"]) for m in (json.loads(r.value) for r in sent)) == labels
