"""Session helpers: where jobs write their working files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    The cluster names it in ``spark.checkpoint.dir``; only a local session without one gets a
    fresh local folder. On a cluster executors would not see each other's files there, so a
    missing setting is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quotelake-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def warehouse_path(spark: SparkSession, table: str) -> str:
    """The stable location of a warehouse table under the work root."""
    return f"{work_root(spark)}/quotelake/warehouse/{table}"


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the work root for one run of a job."""
    return f"{work_root(spark)}/quotelake/{name}-{uuid.uuid4().hex[:12]}"
