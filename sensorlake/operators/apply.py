"""Run caller-supplied code over whole windows.

Some window logic cannot be written with built-in aggregates. The caller
passes a function from one window's readings (an Arrow table with ``id,
window_start, window_end, event_time, temperature, humidity``) to an Arrow
table of result rows.

* Batch: rows are clustered by (id, window) and streamed through
  ``mapInArrow``; each window reaches the function as an Arrow table, with
  no per-window pandas conversion or JVM round trip, which otherwise dominate
  the cost of small windows. A window is bounded by its length in time.
* Streaming: the aggregation collects each window's readings in the state
  store and emits them once the watermark closes the window; the function
  then runs on the closed windows of each micro-batch with ``mapInArrow``.

``pandas_window_function`` adapts a function written for pandas DataFrames.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.windows import add_window, duration

# Ship this module's functions to Python workers by value, so the window
# functions defined here run wherever the library is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW_COLUMNS = ["id", "window_start", "window_end", "event_time", "temperature", "humidity"]

WindowFunction = Callable[[pa.Table], pa.Table]

# Arrow type Spark expects for timestamp results.
UTC_MICROS = pa.timestamp("us", tz="UTC")

WINDOW_PROFILE_SCHEMA = (
    "id int, window_start timestamp, window_end timestamp, reading_count bigint, "
    "temperature_min double, temperature_max double, temperature_stddev double, "
    "humidity_median double, last_temperature double"
)


def _floats(column: pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype("float64")


def window_profile(window: pa.Table) -> pa.Table:
    """Example window function: spread and trend of one window's readings.

    ``temperature_stddev`` is the population standard deviation; the median
    of humidity is the mean of the two middle values for an even count;
    ``last_temperature`` is the temperature of the latest reading (ties by
    the larger temperature, so the result does not depend on row order).
    """
    temp = _floats(window.column("temperature"))
    hum = _floats(window.column("humidity"))
    times = window.column("event_time").cast(pa.int64()).to_numpy(zero_copy_only=False)
    has_temp = ~np.isnan(temp)
    temps = temp[has_temp]
    hums = np.sort(hum[~np.isnan(hum)])
    n = hums.size
    if temps.size:
        last = float(temps[np.lexsort((temps, times[has_temp]))[-1]])
        t_min, t_max, t_std = float(temps.min()), float(temps.max()), float(temps.std())
    else:
        last = t_min = t_max = t_std = None
    return pa.table(
        {
            "id": window.column("id").slice(0, 1),
            "window_start": window.column("window_start").slice(0, 1).cast(UTC_MICROS),
            "window_end": window.column("window_end").slice(0, 1).cast(UTC_MICROS),
            "reading_count": pa.array([window.num_rows], pa.int64()),
            "temperature_min": pa.array([t_min], pa.float64()),
            "temperature_max": pa.array([t_max], pa.float64()),
            "temperature_stddev": pa.array([t_std], pa.float64()),
            "humidity_median": pa.array([float(hums[(n - 1) // 2] + hums[n // 2]) / 2.0 if n else None], pa.float64()),
            "last_temperature": pa.array([last], pa.float64()),
        }
    )


def pandas_window_function(fn: Callable[[pd.DataFrame], pd.DataFrame]) -> WindowFunction:
    """Adapt a pandas window function (slower: converts every window)."""

    def run(window: pa.Table) -> pa.Table:
        return pa.Table.from_pandas(fn(window.to_pandas()), preserve_index=False)

    return run


def apply_to_windows(readings: DataFrame, fn: WindowFunction, schema: str, seconds: int = 60) -> DataFrame:
    """Batch: ``fn`` over the readings of every (id, window) with a reading.

    Rows are hash-partitioned on (id, window) and sorted inside each
    partition, so a window's rows are contiguous; ``mapInArrow`` then streams
    each partition through Python in Arrow batches and cuts them at window
    boundaries (a window that straddles two batches is carried over). This is
    the grouping ``applyInArrow`` performs, without its per-group round trip
    between the JVM and Python, which dominates for small windows.
    """
    windowed = add_window(readings.filter(F.col("event_time").isNotNull()), seconds).select(*WINDOW_COLUMNS)
    clustered = windowed.repartition("id", "window_start").sortWithinPartitions("id", "window_start")
    return clustered.mapInArrow(lambda batches: _each_window(batches, fn), schema)


def _window_starts(table: pa.Table) -> np.ndarray:
    """Row positions where a new (id, window_start) begins, after row 0."""
    ids = table.column("id")
    valid = ids.is_valid().to_numpy(zero_copy_only=False)
    filled = ids.fill_null(0).to_numpy(zero_copy_only=False)
    starts = table.column("window_start").cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False)
    changed = (filled[1:] != filled[:-1]) | (valid[1:] != valid[:-1]) | (starts[1:] != starts[:-1])
    return np.flatnonzero(changed) + 1


def _window_key(table: pa.Table, row: int) -> tuple:
    return table.column("id")[row].as_py(), table.column("window_start")[row].as_py()


def _each_window(batches: Iterator[pa.RecordBatch], fn: WindowFunction) -> Iterator[pa.RecordBatch]:
    # Pieces of the window still open; put together once, when it ends.
    pieces: list[pa.Table] = []
    key = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not table.num_rows:
            continue
        cuts = [0, *_window_starts(table).tolist(), table.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            if begin or _window_key(table, 0) != key:
                if pieces:
                    yield from fn(pa.concat_tables(pieces)).to_batches()
                pieces = []
            pieces.append(table.slice(begin, end - begin))
        key = _window_key(table, table.num_rows - 1)
    if pieces:
        yield from fn(pa.concat_tables(pieces)).to_batches()


def collect_windows(readings: DataFrame, seconds: int = 60, window_column: str | None = None) -> DataFrame:
    """Streaming-safe: each (id, window) with its readings as a list of structs.

    With a watermark on ``event_time`` and append output, a window's list is
    emitted once, when the window closes. ``window_column`` names a window
    already derived from ``event_time`` (a stream allows one event-time
    column, so the window must not be derived twice).
    """
    w = F.col(window_column) if window_column else F.window(F.col("event_time"), duration(seconds))
    return readings.groupBy(F.col("id"), w.alias("w")).agg(
        F.collect_list(F.struct("event_time", "temperature", "humidity")).alias("readings")
    ).select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "readings")


def apply_to_collected(collected: DataFrame, fn: WindowFunction, schema: str) -> DataFrame:
    """Run ``fn`` on windows produced by :func:`collect_windows`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                readings = batch.column("readings")[i].values
                n = len(readings)
                window = pa.table(
                    {
                        "id": pa.repeat(batch.column("id")[i], n) if n else pa.array([], pa.int32()),
                        "window_start": pa.repeat(batch.column("window_start")[i], n),
                        "window_end": pa.repeat(batch.column("window_end")[i], n),
                        "event_time": readings.field("event_time"),
                        "temperature": readings.field("temperature"),
                        "humidity": readings.field("humidity"),
                    }
                )
                yield from fn(window).to_batches()

    return collected.mapInArrow(run, schema)
