"""Quality rules: fixed limits, then robust multivariate outliers.

Each text gets a few counts. Texts that pass the fixed limits are compared with
the others of their language and source: a minimum-covariance-determinant
estimate describes the bulk of each group, and texts far from it are rejected.
The estimate is refined over all texts of a group by grouped aggregation, so no
group is ever gathered in one place.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.tables import documents, keep, text_rows

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WHITE_SPACE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Components of the statistic vector, each with the spread (one standard
#: deviation) below which differences between texts mean nothing. The root of
#: the repeated share sets texts with many repeats apart from those with a few.
VECTOR = {
    "log_words": 0.5,
    "word_length": 0.25,
    "symbols_per_word": 0.04,
    "dup_lines_per_word": 0.02,
    "root_repeat_share": 0.1,
}
#: The bulk of a group that the estimate describes, and the factor that makes
#: the covariance of that bulk right for normally distributed data.
BULK = 0.75
BULK_FACTOR = 1.41
#: Squared distance that one in a million texts exceeds by chance.
MAX_DISTANCE = 36.0
#: Sources with fewer texts are judged together with other small ones.
MIN_GROUP = 100
#: The group of texts whose language has too few, and what they are not judged
#: by: lengths that are odd among all texts may be normal in their language.
REST = "rest"
BY_LANGUAGE = ("log_words", "word_length")
STEPS = 3


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, and words in repeated three-word windows."""
    words = text.encode().split()
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen, covered = Counter(windows), 0
        for at, window in enumerate(windows):
            if seen[window] > 1:
                repeated += at + 3 - max(covered, at)
                covered = at + 3
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
    )


def document_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source, counts) of every whole text; a null text has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_rows(batches):
            counts = [pa.array(c, pa.int64()) for c in zip(*map(text_counts, texts))]
            fixed = [part.column(0), part.column(2), part.column(3)]
            yield pa.RecordBatch.from_arrays([*fixed, *counts], names=["doc_id", "lang", "source", *COUNTS])

    narrow = docs.select(F.col("doc_id").cast("long"), *(F.col(c).cast("string") for c in ("text", "lang", "source")))
    return narrow.mapInArrow(run, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def _distance() -> Column:
    """Squared Mahalanobis distance of the row's vector from its group's centre."""
    away = [F.col(c) - F.col("centre")[i] for i, c in enumerate(VECTOR)]
    terms = [
        away[i] * away[j] * F.col("precision")[i * len(VECTOR) + j] * (1 if i == j else 2)
        for i in range(len(VECTOR))
        for j in range(i, len(VECTOR))
    ]
    return reduce(lambda a, b: a + b, terms)


def _in_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    return rows.join(groups, rows["group"].eqNullSafe(groups["group"])).drop(groups["group"])


def _precision(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Invert each group's covariance, the meaningless spread added to its diagonal."""
    least = np.diag(np.square(list(VECTOR.values())))
    for groups in batches:
        spread = np.array(groups["spread"].tolist(), float).reshape(len(groups), len(VECTOR), len(VECTOR))
        groups["precision"] = list(np.linalg.inv(spread + least).reshape(len(groups), -1))
        yield groups[["group", "centre", "precision"]]


def bulk_estimates(rows: DataFrame, steps: int = STEPS) -> DataFrame:
    """(group, centre, precision) of each group's bulk.

    Starts from medians and quartiles; each step keeps the ``BULK`` nearest
    texts of a group and takes their mean and covariance, which never raises
    the covariance's determinant.
    """
    schema = "group string, centre array<double>, precision array<double>"
    zero = F.lit(0.0)
    quartiles = {c: F.percentile_approx(c, [0.25, 0.5, 0.75], 1000) for c in VECTOR}
    first = rows.groupBy("group").agg(*(q.alias(c) for c, q in quartiles.items()))
    sizes = {c: F.pow((F.col(c)[2] - F.col(c)[0]) / 1.349, 2) for c in VECTOR}
    estimates = first.select(
        "group",
        F.array(*(F.col(c)[1] for c in VECTOR)).alias("centre"),
        F.array(*(sizes[a] if a == b else zero for a in VECTOR for b in VECTOR)).alias("spread"),
    ).mapInPandas(_precision, schema)
    for _ in range(steps):
        near = _in_group(rows, keep(estimates, "quality-estimates")).withColumn("distance", _distance())
        limits = keep(near.groupBy("group").agg(F.percentile_approx("distance", BULK, 1000).alias("limit")), "quality-limits")
        bulk = _in_group(near, limits).where("distance <= limit")
        moments = bulk.groupBy("group").agg(
            F.array(*(F.avg(c) for c in VECTOR)).alias("centre"),
            F.array(*(F.covar_pop(a, b) * BULK_FACTOR for a in VECTOR for b in VECTOR)).alias("spread"),
        )
        estimates = moments.mapInPandas(_precision, schema)
    return keep(estimates, "quality-estimates")


def rate_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every document.

    Returns (doc_id, counts, base_failed, distance, kept). ``base_failed``
    marks texts under 50 words or with over half their words in repeated
    three-word windows; null and empty texts are among them. Others are kept
    unless their squared distance from the bulk of their language and source
    exceeds the limit. Groups under ``MIN_GROUP`` texts are pooled by language;
    where that is still too small, texts are compared with the bulk of all
    texts, by symbols and repeats only. Null languages and sources form groups of their own.
    Repeated rows each get a result.
    """
    counted = keep(document_counts(docs), "quality-counts")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed)
    passed = counted.where("not base_failed")
    by_source = passed.groupBy("lang", "source").agg(F.count("*").alias("n"))
    small = F.col("n") < MIN_GROUP
    pool = by_source.withColumn("pooled", F.sum(F.when(small, F.col("n"))).over(Window.partitionBy("lang")))
    names = keep(
        pool.select(
            F.col("lang").alias("of_lang"),
            F.col("source").alias("of_source"),
            F.when(~small, F.to_json(F.struct("lang", "source")))
            .when(F.col("pooled") >= MIN_GROUP, F.to_json(F.struct("lang")))
            .otherwise(REST)
            .alias("group"),
        ),
        "quality-groups",
    )
    grouped = counted.join(
        names, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left"
    ).drop("of_lang", "of_source")
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    rows = grouped.withColumns(
        {
            "log_words": F.log(words),
            "word_length": F.col("word_chars") / words,
            "symbols_per_word": F.col("n_symbols") / words,
            "dup_lines_per_word": F.col("n_dup_lines") / words,
            "root_repeat_share": F.sqrt(F.col("n_repeat_words") / words),
        }
    )
    judged, no_lengths = rows.where("not base_failed"), {c: F.lit(0.0) for c in BY_LANGUAGE}
    compared = judged.where(F.col("group") != REST)
    if not names.where(F.col("group") == REST).isEmpty():
        compared = compared.union(judged.withColumns({"group": F.lit(REST), **no_lengths}))
        rows = rows.withColumns({c: F.when(F.col("group") == REST, zero).otherwise(F.col(c)) for c, zero in no_lengths.items()})
    estimates = bulk_estimates(compared)
    rated = rows.join(estimates, "group", "left").withColumn("distance", F.when(~F.col("base_failed"), _distance()))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE)
    return rated.select("doc_id", *COUNTS, "base_failed", kept.alias("kept"), "distance")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether it stays in the corpus."""
    return rate_quality(documents(spark, data_dir))
