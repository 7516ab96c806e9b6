"""Brute-force reference for jobs over the landed topic.

Every distinct entry is decoded in plain Python by ``payload_rules``; the
decoded readings are loaded into DuckDB next to the raw tables, where test
SQL (or plain Python loops) states what each job returns.
"""

from __future__ import annotations

import datetime as dt
import functools

import duckdb
import pandas as pd

import payload_rules
from compare import TABLES

UTC = dt.timezone.utc


def _utc(ts):
    if ts is None:
        return None
    if ts.tzinfo is None:
        return ts.replace(tzinfo=UTC)
    return ts.astimezone(UTC)


@functools.lru_cache(maxsize=8)
def reference(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    entries = con.execute(
        "SELECT DISTINCT kafka_partition, kafka_offset, broker_ts, msg_value FROM sensor_messages"
    ).fetchall()
    for profile, strict in (("strict", True), ("lenient", False)):
        readings, rejects = [], []
        for p, o, b, v in entries:
            reason, r = payload_rules.decode(v, strict)
            if reason is None:
                readings.append((p, o, _utc(b), r["id"], r["event_time"], r["temperature"], r["humidity"]))
            else:
                text = None
                if v is not None and reason != "not_utf8":
                    text = v.decode("utf-8")
                rejects.append((profile, p, o, reason, text))
        rdf = pd.DataFrame(
            readings,
            columns=["kafka_partition", "kafka_offset", "broker_ts", "id", "event_time", "temperature", "humidity"],
        ).astype({"id": "Int32", "kafka_partition": "int32", "kafka_offset": "int64"})
        qdf = pd.DataFrame(rejects, columns=["profile", "kafka_partition", "kafka_offset", "reason", "msg_text"]).astype(
            {"kafka_partition": "int32", "kafka_offset": "int64"}
        )
        con.register(f"_{profile}_readings_df", rdf)
        con.execute(
            f"CREATE TABLE {profile}_readings AS SELECT kafka_partition, kafka_offset, "
            f"broker_ts::TIMESTAMPTZ AS broker_ts, id, event_time::TIMESTAMPTZ AS event_time, "
            f"temperature::DOUBLE AS temperature, humidity::DOUBLE AS humidity FROM _{profile}_readings_df"
        )
        con.register(f"_{profile}_rejects_df", qdf)
        con.execute(f"CREATE TABLE {profile}_quarantine AS SELECT * FROM _{profile}_rejects_df")
    return con


def rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    cur = reference(data_dir).execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


MEDIAN = "(quantile_disc({x}, 0.5) - quantile_disc(-({x}), 0.5)) / 2"


def median(x: str) -> str:
    return MEDIAN.format(x=x)


def window_end(ts: str, seconds: int = 60) -> str:
    return f"to_timestamp(floor(epoch({ts}) / {seconds}) * {seconds} + {seconds})"
