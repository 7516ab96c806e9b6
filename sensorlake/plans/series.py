"""Regular series of window results, for charts and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.operators.windows import MINUTE
from sensorlake.plans.results import topic_window_stats
from sensorlake.profiles import LOOKUP
from sensorlake.sources import tables
from sensorlake.sources.topic import WINDOW_INPUT, parsed_readings


def fill_minutes(results: DataFrame, ids: DataFrame, first: int, last: int) -> DataFrame:
    """A row per id and minute from ``first`` to ``last`` (whole minutes since the epoch, both included).

    Each minute takes the id's latest result up to then, however old. A result
    is stretched to the minute before the next one, so only results are ordered,
    not minutes; an id has at most one result per minute. Every id also
    starts with an empty result before all others, which covers its minutes
    without any.
    """
    minute = F.floor(F.unix_seconds("window_end") / MINUTE)
    found = results.join(ids, "id", "left_semi").select("id", minute.alias("at"), "avg_temperature", "median_humidity")
    nothing = ids.select("id", F.lit(None).cast("long").alias("at"))
    following = F.lead("at").over(Window.partitionBy("id").orderBy(F.col("at").asc_nulls_first()))
    stretched = found.unionByName(nothing, allowMissingColumns=True).select(
        "*",
        F.greatest(F.col("at"), F.lit(first)).alias("from"),
        F.least(following - 1, F.lit(last)).alias("to"),
    )
    minutes = stretched.where(F.col("from") <= F.col("to")).withColumn("minute", F.explode(F.sequence("from", "to")))
    return minutes.select(
        "id",
        F.timestamp_seconds(F.col("minute") * MINUTE).alias("window_end"),
        "avg_temperature",
        "median_humidity",
        (F.col("minute") - F.col("at")).alias("age_minutes"),
    )


def filled_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every device type and minute of the topic's broker time, the latest lookup result and its age."""
    entries = tables.topic(spark, data_dir)
    size = MINUTE * 1_000_000
    first, last = entries.agg(
        F.ceil(F.unix_micros(F.min("broker_ts")) / size), F.floor(F.unix_micros(F.max("broker_ts")) / size)
    ).first()
    stats = topic_window_stats(parsed_readings(entries, LOOKUP.rules, WINDOW_INPUT), MINUTE)
    ids = tables.device_types(spark, data_dir).select("id").distinct()
    # Without entries there are no minutes.
    return fill_minutes(stats, ids, *((0, -1) if first is None else (first, last)))
