"""Where jobs keep the tables they write.

Jobs write under the shared folder that the cluster names in
``spark.checkpoint.dir``; it is read from the session. Only a local session
without that setting gets a private temporary folder, which is then set as
the checkpoint folder too.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a folder on shared storage"
        )
    root = tempfile.mkdtemp(prefix="shopfloor-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/shopfloor/{purpose}-{uuid.uuid4().hex[:12]}"
