"""Joining window results to the device-type dimension.

Joins come after aggregation, so the fact side is already one row per
(id, window). Whether the dimension is broadcast is the optimizer's choice, by
its size in bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def enrich(stats: DataFrame, dimension: DataFrame, how: str = "inner") -> DataFrame:
    """Attach ``type_name`` by id. An id listed twice gives two rows; with
    ``how="left"`` unmatched and null ids keep a null name."""
    return stats.join(dimension.select("id", "type_name"), on="id", how=how)
