"""Where a job keeps its stored tables and stream checkpoints.

Every stored table and checkpoint lives under the shared folder the cluster
names in ``spark.checkpoint.dir``.  A job never invents a machine-local folder:
if the setting is missing it stops with an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's tables and checkpoints, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/strata-runs/{label}-{uuid.uuid4().hex[:12]}"
