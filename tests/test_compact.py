"""Compact partials give what the stored lists give, bit for bit."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import assert_same_rows
from sensorlake.operators import compact
from sensorlake.operators.partials import merge_partials, rollup_partials
from sensorlake.operators.windows import DAY, HOUR, MINUTE
from sensorlake.sources import tables


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_statistics_equal_merging_the_lists(spark, odd):
    parts = tables.partials(spark, odd)
    minutes = compact.compact_partials(parts, MINUTE).cache()
    merged = rows(merge_partials(parts))
    assert_same_rows(rows(compact.compact_statistics(minutes, MINUTE)), merged, label="minutes")
    # The exact sum does not change when partials are merged in steps.
    by_hour = {r[:2]: r for r in rows(rollup_partials(parts))}
    assert {r[:2]: r for r in rows(compact.compact_statistics(minutes, HOUR))} == by_hour
    direct = rows(compact.compact_statistics(compact.compact_partials(parts, HOUR), DAY))
    stepped = rows(compact.compact_statistics(compact.merge_compact(minutes, HOUR), DAY))
    assert_same_rows(stepped, direct, label="days")


def test_values_are_stored_once_with_their_count(spark):
    parts = spark.sql(
        """SELECT * FROM VALUES
        (1, TIMESTAMP '2024-01-01 00:00:00', 3L, 30.3D, array(50.5D, null, 50.5D)),
        (1, TIMESTAMP '2024-01-01 00:00:00', 2L, 0.1D, array(40.0D, 50.5D)),
        (1, TIMESTAMP '2024-01-01 00:59:00', 0L, 0.0D, array()),
        (null, TIMESTAMP '2024-01-01 01:00:00', 1L, 7.0D, array(null))
        AS t(id, window_start, reading_count, sum_temperature, humidities)"""
    )
    got = compact.compact_partials(parts.select("*", F.col("window_start").alias("window_end")), HOUR)
    found = {r.id: (r.partial_count, r.reading_count, [tuple(h) for h in r.humidities]) for r in got.collect()}
    assert found == {1: (3, 5, [(40.0, 1), (50.5, 3)]), None: (1, 1, [])}
    assert compact.compact_partials(parts.limit(0).withColumn("window_end", F.col("window_start"))).count() == 0
