"""Consumer-group positions on the topic: rewinds, lag and pending entries.

A group's position in a partition is the offset of its latest commit
(greatest ``committed_at``, ties broken by the greater offset); rewinds
count. The commit log is small next to the topic; joins of the topic to
per-group tables are left to adaptive execution, which broadcasts a side
whose shuffle output is small at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.timefmt import floor_to
from sensorlake.operators.sequences import range_bucket
from sensorlake.operators.windows import DAY

# Offsets per range bucket when counting entries after a position.
OFFSET_BUCKET = 1_000_000


def rewinds(commits: DataFrame) -> DataFrame:
    """Commits that move a partition's position backwards.

    Commits of one (group, partition) are ordered by time, then offset.
    Identical repeated commits never count as a rewind. Only the commits of one
    day are ordered together; the first commit of a day follows the last one of
    the day before it that has any.
    """
    keys = ["group_id", "kafka_partition"]
    commit = F.struct("committed_at", "committed_offset")
    daily = commits.select(*keys, commit.alias("commit"), floor_to(F.col("committed_at"), DAY).alias("day"))
    in_day = Window.partitionBy(*keys, "day").orderBy("commit")
    inside = daily.select(*keys, "commit", F.lag("commit").over(in_day).alias("previous"))
    ends = daily.groupBy(*keys, "day").agg(F.min("commit").alias("commit"), F.max("commit").alias("last"))
    across = ends.select(*keys, "commit", F.lag("last").over(Window.partitionBy(*keys).orderBy("day")).alias("previous"))
    return (
        inside.unionByName(across)
        .select(*keys, "commit.*", F.col("previous.committed_offset").alias("previous_offset"))
        .filter(F.col("committed_offset") < F.col("previous_offset"))
        .withColumn("rewound", F.col("previous_offset") - F.col("committed_offset"))
    )


def positions(commits: DataFrame) -> DataFrame:
    """Latest commit per (group_id, kafka_partition)."""
    latest = commits.groupBy("group_id", "kafka_partition").agg(
        F.max(F.struct("committed_at", "committed_offset")).alias("_latest")
    )
    return latest.select(
        "group_id",
        "kafka_partition",
        F.col("_latest.committed_offset").alias("committed_offset"),
        F.col("_latest.committed_at").alias("last_commit_at"),
    )


def lag_report(commits: DataFrame, entries: DataFrame, bucket_width: int = OFFSET_BUCKET) -> DataFrame:
    """Per (group, partition): position, log end and unread distinct offsets.

    Positions are sorted in among the distinct offsets of their (partition,
    range bucket), highest first: a position's lag is the number of offsets
    met before it, plus the offsets of all higher buckets. The topic is read
    once, and no offset is repeated per group.
    """
    bucket = ["kafka_partition", "bucket"]
    offsets = entries.select("kafka_partition", F.col("kafka_offset").alias("at"), F.lit(None).alias("position"))
    held = positions(commits)
    position = F.struct("group_id", "committed_offset", "last_commit_at")
    marks = held.select("kafka_partition", F.col("committed_offset").alias("at"), position.alias("position"))
    is_offset = F.col("position").isNull().cast("int")
    both = offsets.unionByName(marks).withColumn("bucket", range_bucket(F.col("at"), bucket_width)).repartition(*bucket)
    both = both.dropDuplicates([*bucket, "at", "position"]).withColumn("is_offset", is_offset)

    downwards = Window.partitionBy(*bucket).orderBy(F.desc("at"), F.desc("is_offset"))
    unread = F.sum("is_offset").over(downwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    buckets = both.withColumn("unread", unread).groupBy(*bucket).agg(
        F.sum("is_offset").alias("n"),
        F.max(F.when(F.col("is_offset") == 1, F.col("at"))).alias("newest"),
        # One per consumer group at most.
        F.collect_list(F.when(F.col("is_offset") == 0, F.struct("position", "unread"))).alias("found"),
    )
    partition = Window.partitionBy("kafka_partition")
    higher = partition.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    placed = buckets.select(
        "kafka_partition",
        F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("above"),
        (F.max("newest").over(partition) + 1).alias("end_offset"),
        "found",
    )
    return placed.select("kafka_partition", "above", "end_offset", F.inline("found")).select(
        "position.group_id",
        "kafka_partition",
        "position.committed_offset",
        "position.last_commit_at",
        "end_offset",
        (F.col("above") + F.col("unread")).cast("bigint").alias("lag"),
    )


def pending_entries(commits: DataFrame, entries: DataFrame, group_id: str) -> DataFrame:
    """Topic entries ``group_id`` must still read, one per distinct entry.

    Partitions the group never committed start at the latest offset and give
    no rows.
    """
    pos = positions(commits.filter(F.col("group_id") == F.lit(group_id))).select(
        "kafka_partition", F.col("committed_offset").alias("_from")
    )
    return (
        entries.select("kafka_partition", "kafka_offset", "broker_ts")
        .join(pos, on="kafka_partition")
        .filter(F.col("kafka_offset") >= F.col("_from"))
        .dropDuplicates(["kafka_partition", "kafka_offset"])
        .select("kafka_partition", "kafka_offset", "broker_ts")
    )


def next_positions(processed: DataFrame, group_id: str) -> DataFrame:
    """Commit rows that move ``group_id`` past the processed entries."""
    return processed.groupBy("kafka_partition").agg(
        F.lit(group_id).alias("group_id"),
        (F.max("kafka_offset") + F.lit(1)).alias("committed_offset"),
        F.current_timestamp().alias("committed_at"),
        F.lit(None).cast("string").alias("metadata"),
    ).select("group_id", "kafka_partition", "committed_offset", "committed_at", "metadata")
