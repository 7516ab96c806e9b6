"""The lookup result step written in Spark SQL over temporary views.

Window statistics are exposed as the view ``window_stats`` and the dimension
as ``device_types``; the published records are then one SQL statement, the
same plan Catalyst builds for the DataFrame path in ``plans.results``.
Streaming DataFrames can be registered the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOOKUP_RESULTS_SQL = """
SELECT format_string('%02d:%02d',
                     CAST(pmod(unix_seconds(ws.window_end), 86400) / 3600 AS INT),
                     CAST(pmod(unix_seconds(ws.window_end), 3600) / 60 AS INT)) AS `time`,
       dt.type_name,
       CAST(floor(ws.avg_temperature * 100d + 0.5d) AS DOUBLE) / 100d AS avg_temperature,
       CAST(floor(ws.median_humidity * 100d + 0.5d) AS DOUBLE) / 100d AS median_humidity
FROM window_stats ws
JOIN device_types dt ON ws.id = dt.id
"""


def register_views(stats: DataFrame, dimension: DataFrame) -> None:
    """Expose window statistics and the dimension to SQL (batch or stream)."""
    stats.createOrReplaceTempView("window_stats")
    dimension.select("id", "type_name").createOrReplaceTempView("device_types")


def lookup_results_sql(spark: SparkSession, stats: DataFrame, dimension: DataFrame) -> DataFrame:
    """Lookup result records computed by SQL over the registered views."""
    register_views(stats, dimension)
    return spark.sql(LOOKUP_RESULTS_SQL)
