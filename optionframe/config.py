"""Where jobs keep their files.

Jobs that write tables, files or streaming checkpoints put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), never under a
machine-local temporary folder, so they survive the loss of an executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; an error when unset."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write files need a shared folder")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/optionframe/{label}-{uuid.uuid4().hex}"
