"""Event-time lateness of topic readings, replayed deterministically in batch.

A per-record watermark is the greatest event time among readings that
arrived strictly earlier (arrival order: broker time, then partition, then
offset), minus the allowed delay. A reading is dropped as late when its
window has already closed, i.e. its window end is at or before that
watermark; a reading behind the watermark still counts while its window is
open.

The running maximum is computed in levels so no task orders more than one
arrival bucket: the maximum of every fine (one-second) bucket, prefix maxima
of fine buckets inside each coarse (one-hour) bucket, prefix maxima over the
coarse buckets, then a running maximum inside each fine bucket. The bucket
tables are joined back plainly: adaptive execution sees their real size at
run time and broadcasts them when small, without computing them twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.rounding import half_up_2
from sensorlake.functions.timefmt import floor_to
from sensorlake.operators.exact_sum import exact_mean
from sensorlake.operators.windows import add_window
from sensorlake.sources.topic import dedupe_entries

# Arrival buckets of broker time: rows are ordered only inside a fine bucket;
# fine-bucket maxima are ordered inside a coarse bucket; only the coarse
# table (one row per coarse bucket) is ordered as a whole.
FINE_BUCKET_SECONDS = 1
COARSE_BUCKET_SECONDS = 3600


def mark_late(
    readings: DataFrame,
    delays: Sequence[int] = (5, 0),
    window_seconds: int = 60,
    fine_seconds: int = FINE_BUCKET_SECONDS,
    coarse_seconds: int = COARSE_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``window_end``, ``prior_max`` and ``late_<d>s`` for each delay.

    ``readings`` are topic readings that may still hold copies of an entry;
    copies are removed while the rows are partitioned by arrival bucket.
    """
    keys = ["_coarse", "_fine"]
    bucketed = add_window(readings, window_seconds).withColumns(
        {"_coarse": floor_to(F.col("broker_ts"), coarse_seconds), "_fine": floor_to(F.col("broker_ts"), fine_seconds)}
    )
    base = dedupe_entries(bucketed, cluster_by=keys)

    fine_max = base.groupBy(*keys).agg(F.max("event_time").alias("_fmax"))
    coarse_max = fine_max.groupBy("_coarse").agg(F.max("_fmax").alias("_cmax"))
    earlier_coarse = Window.orderBy("_coarse").rowsBetween(Window.unboundedPreceding, -1)
    coarse_before = coarse_max.select("_coarse", F.max("_cmax").over(earlier_coarse).alias("_cbefore"))
    earlier_fine = Window.partitionBy("_coarse").orderBy("_fine").rowsBetween(Window.unboundedPreceding, -1)
    fine_before = fine_max.select(*keys, F.max("_fmax").over(earlier_fine).alias("_fbefore"))
    before = fine_before.join(coarse_before, on="_coarse", how="left").select(
        *keys, F.greatest(F.col("_cbefore"), F.col("_fbefore")).alias("_before")
    )

    arrival = Window.partitionBy(*keys).orderBy("broker_ts", "kafka_partition", "kafka_offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    marked = base.join(before, on=keys, how="left").withColumn(
        "prior_max", F.greatest(F.col("_before"), F.max("event_time").over(arrival))
    )
    for d in delays:
        marked = marked.withColumn(
            f"late_{d}s",
            F.coalesce(F.col("window_end") <= F.col("prior_max") - F.expr(f"INTERVAL {int(d)} SECONDS"), F.lit(False)),
        )
    return marked.drop(*keys, "_before")


def window_corrections(marked: DataFrame, delay: int = 5, round2=None) -> DataFrame:
    """Per (id, window) that lost late readings: what a stream emitted (its
    on-time readings) next to the full result.

    ``marked`` is read twice, so that only windows with late readings are
    aggregated; pass a written table."""
    r = round2 or half_up_2
    late = F.col(f"late_{delay}s")
    lost = marked.filter(late).select("id", "window_end").distinct()
    prepared = marked.join(lost, ["id", "window_end"], "left_semi").withColumns(
        {
            "_t_on": F.when(~late, F.col("temperature")),
            "_h_on": F.when(~late, F.col("humidity")),
        }
    )
    stats = prepared.groupBy("id", "window_end").agg(
        F.count(F.when(late, F.lit(1))).alias("late_count"),
        F.count(F.when(~late, F.lit(1))).alias("emitted_count"),
        exact_mean(F.col("_t_on")).alias("_e_avg"),
        F.median("_h_on").alias("_e_med"),
        F.count(F.lit(1)).alias("full_count"),
        exact_mean(F.col("temperature")).alias("_f_avg"),
        F.median("humidity").alias("_f_med"),
    )
    return stats.select(
        "id",
        "window_end",
        "late_count",
        "emitted_count",
        r(F.col("_e_avg")).alias("emitted_avg_temperature"),
        r(F.col("_e_med")).alias("emitted_median_humidity"),
        "full_count",
        r(F.col("_f_avg")).alias("full_avg_temperature"),
        r(F.col("_f_med")).alias("full_median_humidity"),
    )

