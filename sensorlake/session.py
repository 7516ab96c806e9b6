"""Where jobs keep their outputs and lineage cuts.

Jobs write into the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session with no such setting gets a
private scratch folder, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for outputs: the session's checkpoint folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # A session without a local SparkContext can only name the folder.
        if configured:
            return configured
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors") from None
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sensorlake-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work root."""
    return posixpath.join(work_root(spark), "sensorlake", job, uuid.uuid4().hex)
