"""Sums that do not depend on the order of rows, against Python's exact sum."""

from __future__ import annotations

import math
import random
from fractions import Fraction

from pyspark.sql import functions as F

from sensorlake.operators.exact_sum import exact_mean, exact_parts, exact_sum, merged_parts, parts_total


def groups() -> dict[int, list[float | None]]:
    rng = random.Random(6)
    return {
        0: [round(rng.uniform(-40, 60), 2) for _ in range(3000)],
        1: [rng.uniform(-1, 1) for _ in range(999)] + [None],
        2: [1e15, 0.01, -1e15, 0.02],
        3: [-0.01],
        4: [None, None],
        5: [0.1] * 10 + [-0.1] * 9,
        6: [850.0, -273.15, 2.0**59, -(2.0**59)],
        7: [-0.1, -0.2, -0.3, -12345.67],
    }


def test_sums_are_exact_in_any_partitioning(spark):
    rows = [(k, v) for k, values in groups().items() for v in values]
    want = {k: [v for v in values if v is not None] for k, values in groups().items()}
    seen = set()
    for seed, parts in ((1, 1), (2, 3), (3, 13)):
        random.Random(seed).shuffle(rows)
        df = spark.createDataFrame(rows, "k int, x double").repartition(parts)
        got = {k: (s, m) for k, s, m in df.groupBy("k").agg(exact_sum(F.col("x")), exact_mean(F.col("x"))).collect()}
        seen.add(repr(sorted(got.items())))
        for k, values in want.items():
            assert got[k][0] == (math.fsum(values) if values else None), k
            assert got[k][1] == (math.fsum(values) / len(values) if values else None), k
    assert len(seen) == 1


def test_stored_parts_add_up_to_the_same_sum(spark):
    df = spark.createDataFrame([(i % 7, v) for i, v in enumerate(groups()[0])], "task int, x double")
    stored = df.groupBy("task").agg(exact_parts(F.col("x")).alias("parts"))
    merged = stored.agg(merged_parts(F.col("parts")).alias("parts")).select(parts_total(F.col("parts"))).first()[0]
    assert merged == math.fsum(groups()[0]) == float(sum(map(Fraction, groups()[0])))


def test_values_off_the_grid(spark):
    def total(*values):
        return spark.createDataFrame([(v,) for v in values], "x double").agg(exact_sum(F.col("x"))).first()[0]

    assert total(1e300, 1.5) == 1e300
    assert total(math.inf, 1.0) == math.inf
    assert math.isnan(total(math.nan, 1.0))
    assert total(1e-300) == 0.0
