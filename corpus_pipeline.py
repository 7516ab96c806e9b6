"""From a raw corpus to token ids, in stages that each keep what the next needs.

Toxic documents go, one document of every near-duplicate group stays, live
secrets are masked, sources are brought to their target shares, and the result
is encoded. Every stage is written as Parquet and read again, so a failed stage
restarts from the one before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import bpe, mixing, secrets, simhash, toxicity
from sensorlake.llm.tables import corpus_table, documents, keep


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, trained on this corpus and its labels, finds clean."""
    learn = ~toxicity.held_out(F.col("doc_id"))
    classifier = toxicity.train(docs.where(learn), corpus_table(spark, data_dir, "labels").where(learn))
    return toxicity.without_toxic(docs, classifier)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the lowest doc_id of every near-duplicate group."""
    return simhash.one_per_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets of a single owner masked and copied examples left as they are."""
    return secrets.redact_secrets(docs, F.struct("source", "lang"), F.col("source"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, so that sources meet their targets."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document (little-endian, 32 bits), and whether they decode to its text."""
    return bpe.encode_documents(docs, bpe.default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``; returns the last one's table."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
