"""Where jobs put the folders and tables they write.

A job's outputs must land in storage every executor and the driver share.
The cluster names that place in ``spark.checkpoint.dir``; jobs read it from
the session and never fall back to a machine-local folder on a cluster. Only
a local-mode session with no setting (a test or a laptop run) gets a fresh
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set for local runs only)."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="countyscope-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, under the shared root: ``<root>/countyscope/<job>/<id>``."""
    return f"{shared_root(spark)}/countyscope/{job}/{uuid.uuid4().hex}"
