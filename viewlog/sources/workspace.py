"""The shared folder where jobs keep their tables, state and checkpoints.

On a cluster every executor must see the folder, and a lost executor must not
take written data with it, so jobs never use a machine-local temporary
folder.  The folder is the one the cluster names in ``spark.checkpoint.dir``.
Only when that setting is absent and Spark runs in local mode (tests, a
laptop) does the library pick a local folder and register it as the
checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Root of the shared work folder, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="viewlog-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/viewlog/{name}-{uuid.uuid4().hex[:12]}"
