"""Window functions on a stream, with readings in keyed state and a timer per window.

``jobs.start_window_function`` gathers a window in one growing list, which is
rewritten with every batch that reaches the window. Here each reading is
appended to the window's state on its own, and a timer at the window's end runs
the function once. It suits long or busy windows; for many small ones the list
is faster. The session must keep state in RocksDB: set
``spark.sql.streaming.stateStore.providerClass`` to ``ROCKSDB``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from sensorlake.operators.apply import WindowFunction

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_READING = "event_time long, temperature double, humidity double"
_TIME = pa.timestamp("us", tz="UTC")


class WindowReadings(StatefulProcessor):
    """Keeps the readings of one (id, start, end) until the watermark passes its end."""

    def __init__(self, fn: WindowFunction):
        self.fn = fn

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.readings = handle.getListState("readings", _READING)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        if not self.readings.exists():
            self.handle.registerTimer(key[2] // 1000)
        for row in rows:
            self.readings.appendValue((row.at, row.temperature, row.humidity))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        times, temperatures, humidities = zip(*self.readings.get())
        type_id, start, end = key
        window = pa.table(
            {
                "id": pa.array([type_id] * len(times), pa.int32()),
                "window_start": pa.array([start] * len(times), _TIME),
                "window_end": pa.array([end] * len(times), _TIME),
                "event_time": pa.array(times, _TIME),
                "temperature": pa.array(temperatures, pa.float64()),
                "humidity": pa.array(humidities, pa.float64()),
            }
        )
        self.readings.clear()
        return (Row(**row) for row in self.fn(window).to_pylist())


def apply_to_closed_windows(readings: DataFrame, fn: WindowFunction, schema: str) -> DataFrame:
    """``fn`` on every window of a stream of ``jobs.windowed_readings``, once the watermark closes it."""
    keyed = readings.select(
        "id",
        F.unix_micros("w.start").alias("start"),
        F.unix_micros("w.end").alias("end"),
        F.unix_micros("event_time").alias("at"),
        "temperature",
        "humidity",
        "w",
    )
    return keyed.groupBy("id", "start", "end").transformWithState(WindowReadings(fn), schema, "Append", "EventTime")
