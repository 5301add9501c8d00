"""Fresh work folders under the cluster's shared checkpoint folder.

Jobs that write intermediate tables, stream checkpoints or report files take a
new folder per run below ``spark.checkpoint.dir``, so every executor sees it and
no run ever reuses another's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session running in local mode without the setting gets a private
    temporary folder, since its single machine is the whole cluster; any other
    session must name a folder every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set: point it at a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="staylens-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A path below the shared root that no earlier run has used."""
    return f"{shared_root(spark)}/staylens/{name}-{uuid.uuid4().hex}"
