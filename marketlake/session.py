"""Session-level helpers: shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables, checkpoints and cut lineage.

    Uses the cluster's ``spark.checkpoint.dir``.  Only a local session without
    that setting gets a private temporary folder, which is then registered as
    its checkpoint folder too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="marketlake-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the work root, unique to this run."""
    return f"{work_root(spark)}/marketlake/{label}-{uuid.uuid4().hex[:12]}"
