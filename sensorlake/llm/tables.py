"""Reading the corpus tables and keeping intermediate results.

Intermediate tables are written to the shared folder that the session names
(``spark.checkpoint.dir``), so a lost executor costs a re-read, not a re-run.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sensorlake.session import output_dir

LIBRARY = str(Path(__file__).resolve().parents[2])


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    # Python workers look for this library where the driver has it, unless told otherwise.
    spark.sparkContext.environment.setdefault("PYTHONPATH", LIBRARY)
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_table(spark, data_dir, "documents")


def keep(df: DataFrame, step: str, rows_a_file: int = 0) -> DataFrame:
    """Write ``df`` once to the shared folder and return it as read back.

    A reader holds thousands of rows of a file at once, unpacked. For rows of
    megabytes, ``rows_a_file`` limits the rows of a file and so a task's memory.
    """
    path = output_dir(df.sparkSession, step)
    df.write.option("maxRecordsPerFile", rows_a_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_rows(batches: Iterator[pa.RecordBatch], column: int = 1) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Arrow batches cut to a few megabytes of text each, null texts as ''.

    Keeps a worker's memory bounded by the longest text, not by the number of
    rows that Spark puts into one batch.
    """
    for batch in batches:
        step = max(1, min(batch.num_rows, int(batch.num_rows * 4_000_000 / max(batch.nbytes, 1)) or 1))
        for start in range(0, batch.num_rows, step):
            part = batch.slice(start, step)
            yield part, [t or "" for t in part.column(column).to_pylist()]
