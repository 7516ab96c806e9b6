"""Compare Spark results with reference results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "sensor_messages",
    "reading_archive",
    "window_partials",
    "archive_partials",
    "consumer_offsets",
    "device_types",
    "device_type_log",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, "" if math.isnan(v) else f"{v:.4f}")
        return (2, repr(v))

    return tuple(k(v) for v in row)


def _close(a, b, tol: float) -> bool:
    if (a is None or b is None) and not isinstance(b, tuple):
        return a is None and b is None
    if isinstance(b, tuple) and not isinstance(a, tuple):
        return any(_close(a, x, tol) for x in b)
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return abs(float(a) - float(b)) <= tol + 1e-9 * abs(float(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(
    got: list[tuple], want: list[tuple], tolerances: dict[int, float] | None = None, label: str = "", either: tuple[int, ...] = ()
):
    """Multiset equality; column ``i`` may differ by ``tolerances[i]``.

    Columns in ``either`` hold a list of right values in ``want``: a mean within
    rounding error of a tie may be rounded up or down, any other only one way.
    """
    tolerances = tolerances or {}
    loose = {i for i, t in tolerances.items() if t > 1e-6} | set(either)

    def key(row):
        exact = [v for i, v in enumerate(row) if i not in loose]
        rest = [v[0] if isinstance(v, tuple) else v for i, v in enumerate(row) if i in loose]
        return _sort_key(tuple(exact) + tuple(rest))

    g = sorted((tuple(_norm(v) for v in r) for r in got), key=key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=key)
    assert len(g) == len(w), f"{label}: {len(g)} rows, expected {len(w)}"
    bad = []
    for a, b in zip(g, w):
        if not all(_close(x, y, tolerances.get(i, 0.0)) for i, (x, y) in enumerate(zip(a, b))):
            bad.append((a, b))
    assert not bad, f"{label}: {len(bad)} rows differ, e.g. {bad[:3]}"
