"""Parse landed topic entries into typed readings and a quarantine.

Parsing is a narrow, shuffle-free projection. Copies of one entry (same
partition and offset, written twice by landing restarts) are removed *after*
parsing, on the narrow typed rows, so the shuffle never carries raw payload
bytes of valid entries. Producer retries (same bytes at another offset) are
separate entries and are kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.payload import LENIENT, STRICT, PayloadRules, decode_payload

ENTRY_KEY = ["kafka_partition", "kafka_offset"]
# Columns of a window statistic's input: entry key and reading.
WINDOW_INPUT = ["kafka_partition", "kafka_offset", "id", "event_time", "temperature", "humidity"]
READING_COLUMNS = [
    "kafka_partition",
    "kafka_offset",
    "broker_ts",
    "id",
    "event_time",
    "temperature",
    "humidity",
]

PROFILES = {"strict": STRICT, "lenient": LENIENT}


def rules_for(profile: str | PayloadRules) -> PayloadRules:
    if isinstance(profile, PayloadRules):
        return profile
    return PROFILES[profile]


def decode_entries(
    entries: DataFrame,
    profile: str | PayloadRules,
    keep_text: bool = False,
    keep: Sequence[str] = ("kafka_partition", "kafka_offset", "broker_ts"),
) -> DataFrame:
    """Decode every entry (copies not yet removed).

    Output: partition, offset, broker_ts, the reading columns and ``reason``;
    with ``keep_text`` also ``msg_text`` (the payload as UTF-8 text, only for
    rejected entries that are valid UTF-8).
    """
    rules = rules_for(profile)
    keep = list(keep) + (["msg_value"] if keep_text else [])
    decoded = decode_payload(entries, rules, keep=keep)
    if not keep_text:
        return decoded
    reason = F.col("reason")
    text = F.when(reason.isNotNull() & (reason != F.lit("not_utf8")), F.col("msg_value").cast("string"))
    return decoded.withColumn("msg_text", text).drop("msg_value")


def rows_where(df: DataFrame, condition: Column, columns: Sequence[str]) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, projected to ``columns``.

    Rows are selected by a generator (``inline`` of a one-element array, or
    of null) rather than by a filter. A filter on the decoded ``reason`` would
    be pushed below the decoding projections with every column reference
    replaced by its definition, repeating the JSON parse many times per row;
    a generator keeps the decoding evaluated once.
    """
    packed = F.when(condition, F.array(F.struct(*[F.col(c) for c in columns])))
    return df.select(F.inline(packed))


def dedupe_entries(df: DataFrame, cluster_by: Sequence[str] = ()) -> DataFrame:
    """Keep one row per (kafka_partition, kafka_offset).

    With ``cluster_by``, rows are first hash-partitioned on those columns and
    copies are removed inside each partition. Copies are identical rows, so
    they share the cluster columns; a later aggregation on ``cluster_by``
    then needs no second shuffle.
    """
    if cluster_by:
        keys = list(cluster_by) + [k for k in ENTRY_KEY if k not in cluster_by]
        return df.repartition(*cluster_by).dropDuplicates(keys)
    return df.dropDuplicates(ENTRY_KEY)


def parsed_readings(entries: DataFrame, profile: str | PayloadRules, columns: Sequence[str] = READING_COLUMNS) -> DataFrame:
    """Accepted readings of the topic, copies not yet removed.

    ``columns`` names the output columns; naming only what a job needs keeps
    unused entry columns out of the scan.
    """
    entry_columns = [c for c in ("kafka_partition", "kafka_offset", "broker_ts") if c in columns]
    decoded = decode_entries(entries, profile, keep=entry_columns)
    return rows_where(decoded, F.col("reason").isNull(), list(columns))


def topic_readings(entries: DataFrame, profile: str | PayloadRules) -> DataFrame:
    """Accepted readings of the topic, one row per entry."""
    return dedupe_entries(parsed_readings(entries, profile))


@dataclass
class DecodedTopic:
    """A topic decoded once and written as a typed table.

    ``readings``: accepted entries (copies not yet removed) with the reading
    columns; ``quarantine``: one row per rejected entry.
    """

    path: str
    readings: DataFrame
    quarantine: DataFrame


def decode_to_table(entries: DataFrame, profile: str | PayloadRules, path: str) -> DecodedTopic:
    """Decode every entry once, write the result under ``path`` and expose
    accepted readings and rejects from the written table. Jobs that need both
    read the narrow typed table instead of parsing the payloads twice, and
    the write cuts the lineage back to the raw topic."""
    rules = rules_for(profile)
    decode_entries(entries, rules, keep_text=True).write.mode("errorifexists").parquet(path)
    decoded = entries.sparkSession.read.parquet(path)
    readings = decoded.filter(F.col("reason").isNull()).select(*READING_COLUMNS)
    rejected = dedupe_entries(decoded.filter(F.col("reason").isNotNull()).select(*ENTRY_KEY, "reason", "msg_text"))
    quarantine_rows = rejected.select(F.lit(rules.name).alias("profile"), *ENTRY_KEY, "reason", "msg_text")
    return DecodedTopic(path, readings, quarantine_rows)


def quarantine(entries: DataFrame, profile: str | PayloadRules) -> DataFrame:
    """Rejected entries of one profile with the first reason that applies."""
    rules = rules_for(profile)
    decoded = decode_entries(entries, rules, keep_text=True, keep=ENTRY_KEY)
    rejected = rows_where(decoded, F.col("reason").isNotNull(), ENTRY_KEY + ["reason", "msg_text"])
    return dedupe_entries(rejected).select(
        F.lit(rules.name).alias("profile"),
        "kafka_partition",
        "kafka_offset",
        "reason",
        "msg_text",
    )
