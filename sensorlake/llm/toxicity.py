"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

A linear classifier on the presence of words is trained with the non-negative
positive-unlabelled risk: toxic examples give the positive part of the risk,
and the toxic share of all text (the class prior) corrects what unlabelled text
says about the negative part, which is never allowed below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.tables import corpus_table, documents, keep, text_rows

#: At most about this many toxic and unlabelled documents train the classifier,
#: on at most this many words.
SAMPLE_TOXIC = 10_000
SAMPLE_UNLABELLED = 20_000
MAX_WORDS = 2000
#: A word counts as evidence from this many toxic examples on, if they exceed
#: their likely number by so many standard deviations.
MIN_EXAMPLES = 3
MIN_EXCESS = 4
TOXIC_FROM = 0.3
PASSES = 400

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def distinct_words(text: str) -> set[bytes]:
    """Lower-cased runs of letters; any non-ASCII character counts as a letter."""
    return set(text.encode().translate(_LETTERS).split())


@dataclass
class Classifier:
    weights: dict[bytes, float]
    bias: float

    def score(self, text: str) -> float:
        """Probability that the text is toxic; a text without known words gets the base rate."""
        known = self.weights
        total = self.bias + sum(sorted(known[w] for w in known.keys() & distinct_words(text)))
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], n_words: int, prior: float, passes: int = PASSES) -> tuple[np.ndarray, float]:
    """Weights and bias from word numbers per document, by gradient steps on the corrected risk."""
    rows = [*toxic, *unlabelled]
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    words = np.concatenate([np.zeros(0, np.int64), *rows]).astype(np.int64)
    positive = np.arange(len(rows)) < len(toxic)
    share = np.where(positive, prior / max(len(toxic), 1), 1 / max(len(unlabelled), 1))
    weights, bias = np.zeros(n_words), float(np.log(prior / (1 - prior)))
    mean, square = np.zeros(n_words + 1), np.zeros(n_words + 1)
    for step in range(1, passes + 1):
        score = bias + np.bincount(owner, weights[words], len(rows))
        chance = 1 / (1 + np.exp(-np.clip(score, -50, 50)))
        loss = np.logaddexp(0, score)  # of calling a document clean
        negative_risk = share[~positive] @ loss[~positive] - share[positive] @ loss[positive]
        slope = np.where(positive, -share * chance, share * chance)
        if negative_risk < 0:  # step back from over-fitting the unlabelled text
            slope = -slope
        else:
            slope += np.where(positive, share * (chance - 1), 0)
        gradient = np.append(np.bincount(words, slope[owner], n_words) + 1e-4 * weights, slope.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, bias


def _sampled(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows at most, the same ones in every run."""
    n = rows.count()
    return rows if n <= most else rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(n)) < most)


def train(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit a classifier on documents that ``labels`` (doc_id, toxic) marks as toxic.

    All of ``docs``, read without labels, is the unlabelled text. The class prior
    is the toxic share among labelled documents. Without toxic examples the
    classifier finds nothing toxic.
    """
    marks = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    marks = keep(marks, "toxicity-labels")
    shares = marks.agg(F.avg("toxic"), F.sum("toxic")).first()
    if not shares[1]:
        return Classifier({}, -10.0)
    prior = min(max(shares[0], 1e-6), 0.5)
    toxic_ids = _sampled(marks.where("toxic = 1").select("doc_id"), SAMPLE_TOXIC)
    any_ids = _sampled(docs.select("doc_id"), SAMPLE_UNLABELLED)
    chosen = toxic_ids.withColumn("toxic", F.lit(True)).union(any_ids.withColumn("toxic", F.lit(False)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_rows(batches):
            words = pa.array([sorted(distinct_words(t)) for t in texts], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([part.column(0), words], names=["toxic", "words"])

    # The sample's size is bounded by constants, so its ids go to the texts, not the texts to them.
    sample = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    sample = keep(sample.mapInArrow(run, "toxic boolean, words array<binary>"), "toxicity-sample")
    sizes = dict(sample.groupBy("toxic").count().collect())
    n_toxic, n_other = sizes.get(True, 0), sizes.get(False, 0)
    if not n_toxic:
        return Classifier({}, -10.0)
    seen = sample.select("toxic", F.explode("words").alias("word")).groupBy("word")
    seen = seen.agg(F.sum(F.col("toxic").cast("int")).alias("t"), F.sum((~F.col("toxic")).cast("int")).alias("o"))
    # How far a word's toxic examples exceed what unlabelled text makes likely, in standard deviations.
    likely = F.col("o") * n_toxic / max(n_other, 1)
    telling = seen.where(F.col("t") >= MIN_EXAMPLES).select("word", ((F.col("t") - likely) / F.sqrt(likely + 1)).alias("excess"))
    chosen_words = telling.where(F.col("excess") > MIN_EXCESS).orderBy(F.desc("excess"), "word").limit(MAX_WORDS).collect()
    number = {bytes(r.word): i for i, r in enumerate(chosen_words)}

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[number[w] for w in words if w in number] for words in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.int32()))], names=["toxic", "words"])

    found: dict[bool, list[np.ndarray]] = {True: [], False: []}
    for row in sample.select("toxic", "words").mapInArrow(numbered, "toxic boolean, words array<int>").collect():
        found[row.toxic].append(np.array(row.words, np.int64))
    weights, bias = fit(found[True], found[False], len(number), prior)
    return Classifier({w: float(weights[i]) for w, i in number.items()}, float(bias))


def score_texts(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """(doc_id, score) for every row; a null text scores like an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_rows(batches):
            scores = pa.array([classifier.score(t) for t in texts], pa.float64())
            yield pa.RecordBatch.from_arrays([part.column(0), scores], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")


def without_toxic(docs: DataFrame, classifier: Classifier, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """``docs`` without the rows whose text scores ``toxic_from`` or more."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([classifier.score(t or "") for t in texts], dtype=float)

    return docs.where(score(F.col("text").cast("string")) < toxic_from)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, whose labels are only for measuring."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and verdict for every document, learned without the held-out quarter."""
    docs = documents(spark, data_dir)
    learn = ~held_out(F.col("doc_id"))
    classifier = train(docs.where(learn), corpus_table(spark, data_dir, "labels").where(learn))
    return score_texts(docs, classifier).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
