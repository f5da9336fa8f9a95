"""Session helpers: where jobs put the tables they write.

Jobs that store a stage write under the session's checkpoint folder
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``), which on a
cluster names shared storage. Only a local session without one gets a fresh
temporary folder, so a single-machine run works out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only for local runs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "stored stages survive the loss of an executor"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="metroflux-"))
    return sc.getCheckpointDir()


def stage_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one stored stage of one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/stages/{name}-{uuid.uuid4().hex[:12]}"
